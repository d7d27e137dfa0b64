"""Load, refresh and daily jobs, each returning the data it wrote."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null
from touchline.operators.form import format_form
from touchline.operators.reports import summarise_competitions, summarise_lookups
from touchline.plans import refresh
from touchline.plans.daily import run_daily
from touchline.plans.load import LOADED_TABLES, load_responses, open_load
from touchline.queries.payloads import (
    COMPETITION_RECORDS,
    MATCH_RECORDS,
    STANDING_RECORDS,
    TEAM_RECORDS,
)
from touchline.queries.quality import LAST_SYNC_AT
from touchline.queries.teams import TEAM_STATS_SQL, team_form_sql, team_stats_sql
from touchline.queries.workspace import Workspace
from touchline.schemas import (
    COMPETITIONS,
    MATCHES,
    REJECTED_RECORDS,
    STANDING_VALUE_COLUMNS,
    STANDINGS,
    TEAM_FORM,
    TEAM_STATS,
    TEAMS,
    TableSpec,
)
from touchline.session import run_concurrently
from touchline.sources.store import Store

_SNAPSHOT_COLUMNS = (
    "competition_id",
    "team_id",
    "season_year",
    *STANDING_VALUE_COLUMNS,
)

_INCOMING_TEAM_IDS = f"SELECT id FROM ({TEAM_RECORDS}) WHERE reason IS NULL"
_KNOWN_TEAM_IDS = f"SELECT id FROM teams UNION {_INCOMING_TEAM_IDS}"


def _validate_teams_sql(records_sql: str, team_ids_sql: str, *columns: str) -> str:
    is_unknown = " OR ".join(
        f"({name} IS NOT NULL AND {name} NOT IN ({team_ids_sql}))" for name in columns
    )
    reason = f"coalesce(reason, if({is_unknown}, 'unknown_team', NULL))"
    return f"SELECT * REPLACE ({reason} AS reason) FROM ({records_sql})"


def _upsert_sql(
    stored: str, records_sql: str, spec: TableSpec, *update_columns: str
) -> str:
    def build_merge_expr(column: str) -> str:
        if column in update_columns:
            return (
                f"if(newest.id IS NULL, stored.{column}, newest.{column}) AS {column}"
            )
        return f"if(stored.id IS NULL, oldest.{column}, stored.{column}) AS {column}"

    return f"""
    WITH incoming AS (
        SELECT *, fetched_at AS created_at, count(*) OVER (PARTITION BY id) AS sightings,
               row_number() OVER (PARTITION BY id ORDER BY sync_id, response_id, element_index) AS n
        FROM ({records_sql}) WHERE reason IS NULL
    )
    SELECT {", ".join(map(build_merge_expr, spec.columns))}
    FROM (SELECT * FROM incoming WHERE n = 1) oldest
    JOIN (SELECT * FROM incoming WHERE n = sightings) newest ON newest.id = oldest.id
    FULL JOIN {stored} AS stored ON stored.id = oldest.id
    """


def _derived_tables_sql(matches: str) -> str:
    return f"""
    SELECT s.*, last_5_form FROM ({team_stats_sql(matches)}) s
    JOIN ({team_form_sql(matches)}) f ON s.team_id IS NOT DISTINCT FROM f.team_id
    """


_CHECKED_MATCHES = _validate_teams_sql(
    MATCH_RECORDS, _KNOWN_TEAM_IDS, "home_team_id", "away_team_id"
)
_CHECKED_STANDINGS = _validate_teams_sql(STANDING_RECORDS, _KNOWN_TEAM_IDS, "team_id")


def _read_derived_tables(store: Store) -> DataFrame:
    form_df = store.read(TEAM_FORM).select(
        F.col("team_id").alias("form_of"),
        format_form("last_5_form").alias("last_5_form"),
    )
    join_condition = F.col("team_id").eqNullSafe(F.col("form_of"))
    return store.read(TEAM_STATS).join(form_df, join_condition, "left").drop("form_of")


def upsert_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert competitions from the responses, updating names and countries, and return the table."""
    workspace = Workspace(spark, data_dir)
    store = workspace.new_store(COMPETITIONS)
    with open_load(store, workspace.responses, workspace.tracked) as loader:
        loader.upsert_competitions()
    return store.read(COMPETITIONS)


UPSERT_COMPETITIONS_SQL = _upsert_sql(
    "competitions", COMPETITION_RECORDS, COMPETITIONS, "name", "country"
)


def upsert_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert teams from the responses, updating names and abbreviations, and return the table."""
    workspace = Workspace(spark, data_dir)
    store = workspace.new_store(TEAMS)
    with open_load(store, workspace.responses, workspace.tracked) as loader:
        loader.upsert_teams()
    return store.read(TEAMS)


UPSERT_TEAMS_SQL = _upsert_sql("teams", TEAM_RECORDS, TEAMS, "name", "tla")


def upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert matches from the responses, updating results, and return the table."""
    workspace = Workspace(spark, data_dir)
    store = workspace.new_store(TEAMS, MATCHES)
    with open_load(store, workspace.responses, workspace.tracked) as loader:
        loader.upsert_matches()
        loader.quarantine("matches")
    return store.read(MATCHES)


UPSERT_MATCHES_SQL = _upsert_sql(
    "stored_matches",
    _CHECKED_MATCHES,
    MATCHES,
    "status",
    "home_goals",
    "away_goals",
    "winner",
)


def append_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append standings snapshots and return the table, with `stored_id` set only on pre-existing rows."""
    workspace = Workspace(spark, data_dir)
    store = workspace.new_store(TEAMS, STANDINGS)
    with open_load(store, workspace.responses, workspace.tracked) as loader:
        loader.append_standings()
        loader.quarantine("standings")
    stored_id = F.when(F.isnull("sync_id"), F.col("id")).alias("stored_id")
    return store.read(STANDINGS).select(
        stored_id, "sync_id", *_SNAPSHOT_COLUMNS, "updated_at"
    )


APPEND_STANDINGS_SQL = f"""
SELECT id AS stored_id, NULL::BIGINT AS sync_id, {", ".join(_SNAPSHOT_COLUMNS)}, updated_at
FROM standings
UNION ALL
SELECT NULL, sync_id, {", ".join(_SNAPSHOT_COLUMNS)}, fetched_at
FROM ({_CHECKED_STANDINGS}) WHERE reason IS NULL
"""


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid input and return the rejected records, excluding response-level rejects."""
    workspace = Workspace(spark, data_dir)
    store = workspace.new_store(TEAMS)
    with open_load(store, workspace.responses, workspace.tracked) as loader:
        loader.quarantine()
    rejected_df = store.read(REJECTED_RECORDS).where(all_not_null("element_index"))
    return rejected_df.select(
        "response_id", "kind", "block_index", "element_index", "reason"
    )


PAYLOAD_REJECTS_SQL = " UNION ALL ".join(
    f"""
    SELECT response_id, kind, block_index, element_index, reason
    FROM ({records_sql}) WHERE reason IS NOT NULL
    """
    for records_sql in (
        COMPETITION_RECORDS,
        TEAM_RECORDS,
        _CHECKED_MATCHES,
        _CHECKED_STANDINGS,
    )
)


def sync_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses on top of the exported tables and return row and change counts per table."""
    workspace = Workspace(spark, data_dir)
    store = workspace.new_store(*LOADED_TABLES)
    change_counts = load_responses(store, workspace.responses, workspace.tracked)
    summary_dfs = (
        store.read(spec).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(workspace.read(spec).count()).cast("bigint").alias("rows_before"),
            F.lit(change_counts[spec.name].inserted).cast("bigint").alias("inserted"),
            F.lit(change_counts[spec.name].changed).cast("bigint").alias("changed"),
            F.count("*").alias("rows_after"),
        )
        for spec in LOADED_TABLES
    )
    return reduce(DataFrame.union, summary_dfs)


SYNC_COMPETITIONS_SQL = " UNION ALL ".join(
    f"""
    (WITH earlier AS ({before_sql}), later AS ({after_sql})
     SELECT '{name}' AS table_name, (SELECT count(*) FROM earlier) AS rows_before,
            count(*) - (SELECT count(*) FROM earlier) AS inserted,
            (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later)) AS changed,
            count(*) AS rows_after
     FROM later)
    """
    for name, before_sql, after_sql in [
        ("competitions", "FROM competitions", UPSERT_COMPETITIONS_SQL),
        ("teams", "FROM teams", UPSERT_TEAMS_SQL),
        ("matches", "FROM stored_matches", UPSERT_MATCHES_SQL),
        (
            "standings",
            "SELECT id FROM standings",
            f"SELECT stored_id FROM ({APPEND_STANDINGS_SQL})",
        ),
    ]
)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses into an empty store and return a summary per competition."""
    workspace = Workspace(spark, data_dir)
    store = workspace.new_store()
    load_responses(store, workspace.responses, workspace.tracked)
    return summarise_competitions(
        store.read(COMPETITIONS), store.read(MATCHES), store.read(STANDINGS)
    )


_FIRST_MATCHES = _validate_teams_sql(
    MATCH_RECORDS, _INCOMING_TEAM_IDS, "home_team_id", "away_team_id"
)

FIRST_LOAD_SQL = f"""
WITH c AS (
    {_upsert_sql("(FROM competitions LIMIT 0)", COMPETITION_RECORDS, COMPETITIONS, "name", "country")}
), m AS (
    {_upsert_sql("(FROM stored_matches LIMIT 0)", _FIRST_MATCHES, MATCHES, "status")}
), s AS (
    {_validate_teams_sql(STANDING_RECORDS, _INCOMING_TEAM_IDS, "team_id")}
), sides AS (
    SELECT competition_id, unnest([home_team_id, away_team_id]) AS team_id FROM m
)
SELECT id AS competition_id, name, code, country,
       (SELECT count(*) FROM m WHERE m.competition_id = c.id) AS num_matches,
       (SELECT count(*) FROM m WHERE m.competition_id = c.id AND status = 'FINISHED')
           AS finished_matches,
       (SELECT count(DISTINCT team_id) FROM sides WHERE sides.competition_id = c.id) AS num_teams,
       (SELECT count(*) FROM s WHERE s.competition_id = c.id AND reason IS NULL) AS standings_rows
FROM c
"""


def indexed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write matches and standings for lookups by competition and date, and summarise each lookup."""
    store = Workspace(spark, data_dir).new_store(MATCHES, STANDINGS)
    run_concurrently(spark, store.table(MATCHES).create, store.table(STANDINGS).create)
    return summarise_lookups(store.read(MATCHES), store.read(STANDINGS))


INDEXED_STORE_SQL = """
WITH sides AS (
    SELECT *, unnest([home_team_id, away_team_id]) AS team_id FROM stored_matches
), found AS (
    SELECT 'matches_by_competition' AS lookup, competition_id, NULL::DATE AS match_day, id, team_id FROM sides
    UNION ALL SELECT 'matches_by_date', NULL, match_date::DATE, id, team_id FROM sides
    UNION ALL SELECT 'standings_by_competition', competition_id, NULL, id, team_id FROM standings
)
SELECT lookup, competition_id, match_day, count(DISTINCT id) AS num_rows, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT team_id) AS num_teams
FROM found GROUP BY ALL
"""


def refresh_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the team statistics and form tables and return them joined on team id."""
    store = Workspace(spark, data_dir).new_store(MATCHES)
    refresh.refresh_derived(store)
    return _read_derived_tables(store)


REFRESH_DERIVED_SQL = _derived_tables_sql("stored_matches")


def daily_run(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_SYNC_AT
) -> DataFrame:
    """Run the daily job and return the derived tables with the job's data quality metrics."""
    workspace = Workspace(spark, data_dir)
    store = workspace.new_store(*LOADED_TABLES)
    metrics = run_daily(
        store,
        workspace.responses,
        workspace.tracked,
        as_of,
        retry_delay=timedelta(seconds=1),
    )
    return _read_derived_tables(store).withColumns(
        {name: F.lit(value).cast("bigint") for name, value in vars(metrics).items()}
    )


DAILY_RUN_SQL = f"""
WITH merged AS MATERIALIZED ({UPSERT_MATCHES_SQL})
SELECT *,
       (SELECT count(*) FROM merged WHERE match_date > TIMESTAMP '{LAST_SYNC_AT}' - INTERVAL 7 DAY)
           AS recent_matches,
       count(*) OVER () AS teams_computed
FROM ({_derived_tables_sql("merged")})
"""


def incremental_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team statistics, upsert matches from the responses, and update only the affected teams."""
    workspace = Workspace(spark, data_dir)
    store = workspace.new_store(TEAMS, MATCHES)
    store.table(MATCHES).create()
    refresh.refresh_team_stats(store)
    with open_load(store, workspace.responses, workspace.tracked) as loader:
        loader.upsert_matches()
    return refresh.update_team_stats(store)


INCREMENTAL_TEAM_STATS_SQL = f"""
WITH merged AS MATERIALIZED ({UPSERT_MATCHES_SQL})
SELECT coalesce(earlier.team_id, later.team_id) AS team_id,
       CASE WHEN earlier.games_played IS NULL THEN 'insert'
            WHEN later.games_played IS NULL THEN 'delete' ELSE 'update' END AS change,
       later.* EXCLUDE (team_id)
FROM ({TEAM_STATS_SQL}) earlier
FULL JOIN ({team_stats_sql("merged")}) later ON earlier.team_id IS NOT DISTINCT FROM later.team_id
WHERE earlier IS DISTINCT FROM later
"""
