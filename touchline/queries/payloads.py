"""What the provider's saved responses hold, without loading them."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import drift, match_history, payloads
from touchline.queries.workspace import Workspace
from touchline.schemas import MATCHES, STANDING_VALUE_COLUMNS

_MATCH_COLUMNS = [column for column in MATCHES.columns if column != "created_at"]
_STANDING_COLUMNS = [
    "competition_id",
    "team_id",
    "season_year",
    *STANDING_VALUE_COLUMNS,
]
_STANDING_PATHS = {field.column: field.path for field in payloads.STANDING_FIELDS}


def integer_sql(path: str, sql_type: str) -> str:
    """Build SQL that parses a JSON integer or a string of digits from the `item` column."""
    return f"""
    CASE WHEN json_type(item, '$.{path}') IN ('BIGINT', 'UBIGINT')
           OR regexp_full_match((item->'$.{path}')::VARCHAR, '"[0-9]+"')
         THEN try_cast(item->>'$.{path}' AS {sql_type}) END
    """


def time_sql(path: str) -> str:
    """Build SQL that parses an ISO-8601 timestamp from the `item` column, ignoring any time zone."""
    pattern = r"^(\d{4}-\d\d-\d\d([T ][0-9:.]+)?)(Z|[+-][0-9:]+)?$"
    return f"try_cast(regexp_extract(item->>'$.{path}', '{pattern}', 1) AS TIMESTAMP)"


def is_unreadable_sql(**paths: str) -> str:
    """Build a SQL predicate for parse failures: any column is null although `item` has a value at its path."""
    conditions = (
        f"({name} IS NULL AND json_type(item, '$.{path}') <> 'NULL')"
        for name, path in paths.items()
    )
    return " OR ".join(conditions)


_OPENED = """
SELECT *, CASE WHEN tracked_name IS NULL
                 OR kind NOT IN ('competition', 'teams', 'matches', 'standings') THEN 'untracked'
               WHEN http_status <> 200 THEN 'http_error'
               WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
               WHEN kind = 'competition' AND NOT regexp_full_match(
                   coalesce((document->'id')::VARCHAR, ''), '-?[0-9]+|"[0-9]+"') THEN 'missing_key'
               WHEN kind IN ('teams', 'matches')
                AND json_type(document, kind) IS DISTINCT FROM 'ARRAY' THEN 'missing_key'
          END AS problem
FROM (SELECT r.*, t.name AS tracked_name, (CASE WHEN json_valid(body) THEN body END)::JSON AS document
      FROM api_responses r LEFT JOIN tracked_competitions t USING (code))
"""


def _items_sql(kind: str) -> str:
    return f"""
    SELECT response_id, sync_id, code, kind, fetched_at, 0 AS block_index, start_date,
           (generate_subscripts(items, 1) - 1)::INT AS element_index, unnest(items) AS item
    FROM (SELECT *, document->'$.{kind}[*]' AS items, document->>'$.season.startDate' AS start_date
          FROM ({_OPENED}) WHERE kind = '{kind}' AND problem IS NULL)
    """


COMPETITION_RECORDS = f"""
SELECT *, 0 AS block_index, 0 AS element_index, try_cast(document->>'id' AS BIGINT) AS id,
       tracked_name AS name, document->>'$.area.name' AS country,
       CASE WHEN id IS NULL THEN 'bad_value'
            WHEN length(country) > 100 OR length(name) > 100 OR length(code) > 20 THEN 'too_long'
       END AS reason
FROM ({_OPENED}) WHERE kind = 'competition' AND problem IS NULL
"""

_COMPETITION_IDS = f"""
SELECT sync_id, code, arg_max(id, response_id) AS competition_id
FROM ({COMPETITION_RECORDS}) WHERE reason IS NULL GROUP BY sync_id, code
"""

TEAM_RECORDS = f"""
SELECT *, {integer_sql("id", "BIGINT")} AS id, item->>'name' AS name,
       item->>'shortName' AS short_name, item->>'tla' AS tla, item->>'crest' AS crest_url,
       CASE WHEN (item->>'id') IS NULL OR name IS NULL THEN 'missing_key'
            WHEN id IS NULL THEN 'bad_value'
            WHEN length(name) > 150 OR length(short_name) > 50 OR length(tla) > 10 THEN 'too_long'
       END AS reason
FROM ({_items_sql("teams")})
"""

MATCH_RECORDS = f"""
SELECT *, {integer_sql("id", "BIGINT")} AS id,
       {integer_sql("homeTeam.id", "BIGINT")} AS home_team_id,
       {integer_sql("awayTeam.id", "BIGINT")} AS away_team_id,
       {integer_sql("matchday", "INT")} AS matchday, item->>'status' AS status,
       {time_sql("utcDate")} AS match_date,
       {integer_sql("score.fullTime.home", "INT")} AS home_goals,
       {integer_sql("score.fullTime.away", "INT")} AS away_goals, item->>'$.score.winner' AS winner,
       CASE WHEN (item->>'id') IS NULL OR NOT json_exists(item, '$.homeTeam.id')
              OR NOT json_exists(item, '$.awayTeam.id') THEN 'missing_key'
            WHEN {is_unreadable_sql(id="id", matchday="matchday", match_date="utcDate")}
              OR {is_unreadable_sql(home_team_id="homeTeam.id", away_team_id="awayTeam.id")}
              OR {is_unreadable_sql(home_goals="score.fullTime.home")}
              OR {is_unreadable_sql(away_goals="score.fullTime.away")} THEN 'bad_value'
            WHEN length(status) > 30 OR length(winner) > 30 THEN 'too_long'
       END AS flaw,
       if(competition_id IS NULL, 'no_competition', flaw) AS reason
FROM ({_items_sql("matches")}) LEFT JOIN ({_COMPETITION_IDS}) USING (sync_id, code)
"""

STANDING_RECORDS = f"""
SELECT *, {integer_sql("team.id", "BIGINT")} AS team_id,
       {", ".join(f"{integer_sql(_STANDING_PATHS[name], 'INT')} AS {name}" for name in STANDING_VALUE_COLUMNS)},
       CASE WHEN competition_id IS NULL THEN 'no_competition'
            WHEN {" OR ".join(f"NOT json_exists(item, '$.{path}')" for path in _STANDING_PATHS.values())}
                THEN 'missing_key'
            WHEN season_year IS NULL OR {is_unreadable_sql(**_STANDING_PATHS)} THEN 'bad_value'
       END AS reason
FROM (
    SELECT response_id, sync_id, code, kind, fetched_at, element_index AS block_index,
           try_cast(regexp_extract(left(coalesce(start_date, '2024'), 4), '^[0-9]+$') AS INT)
               AS season_year,
           (generate_subscripts(entries, 1) - 1)::INT AS element_index, unnest(entries) AS item
    FROM (SELECT *, item->'$.table[*]' AS entries FROM ({_items_sql("standings")})
          WHERE (item->>'type') = 'TOTAL'))
LEFT JOIN ({_COMPETITION_IDS}) USING (sync_id, code)
"""


def _read_valid_records(data: Workspace, parse_records) -> DataFrame:
    """Parse the responses with `parse_records` and return the valid records with their competition IDs."""
    responses, tracked = data.responses, data.tracked
    id_mappings = payloads.get_competition_id_mappings(
        payloads.parse_competition_records(responses, tracked)
    )
    return payloads.filter_valid_records(
        payloads.with_competition(parse_records(responses, tracked), id_mappings)
    )


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which saved responses can be loaded and how much they hold, and what is wrong with the rest."""
    data = Workspace(spark, data_dir)
    return payloads.scan_responses(data.responses, data.tracked)


SCAN_PAYLOADS_SQL = f"""
SELECT response_id, sync_id, code, kind, problem,
       CASE WHEN problem IS NOT NULL THEN NULL WHEN kind = 'competition' THEN 1
            ELSE coalesce(json_array_length(document, kind), 0) END::INT AS elements
FROM ({_OPENED})
"""


def flatten_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid competition records from the responses."""
    data = Workspace(spark, data_dir)
    records = payloads.filter_valid_records(
        payloads.parse_competition_records(data.responses, data.tracked)
    )
    return records.select("response_id", "sync_id", "id", "name", "code", "country")


FLATTEN_COMPETITIONS_SQL = f"""
SELECT response_id, sync_id, id, name, code, country FROM ({COMPETITION_RECORDS}) WHERE reason IS NULL
"""


def flatten_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid team records from the responses."""
    data = Workspace(spark, data_dir)
    return payloads.filter_valid_records(
        payloads.parse_team_records(data.responses, data.tracked)
    ).select(
        "response_id",
        "sync_id",
        "element_index",
        "id",
        "name",
        "short_name",
        "tla",
        "crest_url",
    )


FLATTEN_TEAMS_SQL = f"""
SELECT response_id, sync_id, element_index, id, name, short_name, tla, crest_url
FROM ({TEAM_RECORDS}) WHERE reason IS NULL
"""


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid match records from the responses, including those that reference unknown teams."""
    records = _read_valid_records(Workspace(spark, data_dir), payloads.match_records)
    return records.select("response_id", "sync_id", "element_index", *_MATCH_COLUMNS)


FLATTEN_MATCHES_SQL = f"""
SELECT response_id, sync_id, element_index, {", ".join(_MATCH_COLUMNS)}
FROM ({MATCH_RECORDS}) WHERE reason IS NULL
"""


def flatten_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid records of the overall (TOTAL) standings from the responses."""
    records = _read_valid_records(Workspace(spark, data_dir), payloads.standing_records)
    return records.select(
        "response_id", "sync_id", "block_index", "element_index", *_STANDING_COLUMNS
    )


FLATTEN_STANDINGS_SQL = f"""
SELECT response_id, sync_id, block_index, element_index, {", ".join(_STANDING_COLUMNS)}
FROM ({STANDING_RECORDS}) WHERE reason IS NULL
"""


def match_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of match inserts and status or score updates by replaying the responses in order."""
    data = Workspace(spark, data_dir)
    return match_history.build_match_change_log(
        data.matches, _read_valid_records(data, payloads.match_records)
    )


MATCH_CHANGE_LOG_SQL = f"""
SELECT response_id, element_index, sync_id, id AS match_id,
       if(lag(id) OVER in_order IS NULL, 'insert', 'update') AS change,
       lag(status) OVER in_order AS old_status, status AS new_status,
       lag(home_goals) OVER in_order AS old_home_goals, home_goals AS new_home_goals,
       lag(away_goals) OVER in_order AS old_away_goals, away_goals AS new_away_goals,
       lag(winner) OVER in_order AS old_winner, winner AS new_winner
FROM (SELECT * FROM stored_matches UNION ALL BY NAME {FLATTEN_MATCHES_SQL})
WINDOW in_order AS (PARTITION BY id ORDER BY sync_id NULLS FIRST, response_id, element_index)
QUALIFY sync_id IS NOT NULL AND (
    change = 'insert' OR (old_status, old_home_goals, old_away_goals, old_winner)
                         IS DISTINCT FROM (status, home_goals, away_goals, winner))
"""


def stale_match_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored matches whose competition, teams, matchday or date differ from the latest API record."""
    data = Workspace(spark, data_dir)
    return match_history.find_stale_match_fields(
        data.matches, _read_valid_records(data, payloads.match_records)
    )


STALE_MATCH_FIELDS_SQL = f"""
SELECT id AS match_id,
       concat_ws(',',
           if(s.competition_id IS DISTINCT FROM n.competition_id, 'competition_id', NULL),
           if(s.home_team_id IS DISTINCT FROM n.home_team_id, 'home_team_id', NULL),
           if(s.away_team_id IS DISTINCT FROM n.away_team_id, 'away_team_id', NULL),
           if(s.matchday IS DISTINCT FROM n.matchday, 'matchday', NULL),
           if(s.match_date IS DISTINCT FROM n.match_date, 'match_date', NULL)) AS stale_columns,
       s.match_date AS stored_date, n.match_date AS latest_date
FROM stored_matches s
JOIN (SELECT * FROM ({FLATTEN_MATCHES_SQL}) QUALIFY row_number() OVER (
          PARTITION BY id ORDER BY sync_id DESC, response_id DESC, element_index DESC) = 1) n USING (id)
WHERE stale_columns <> ''
"""


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each JSON key by value type and sync to detect schema drift."""
    return drift.compute_payload_key_drift(Workspace(spark, data_dir).responses)


PAYLOAD_KEY_DRIFT_SQL = """
WITH RECURSIVE nodes(kind, sync_id, path, is_member, node) AS (
    SELECT kind, sync_id, '', false, document
    FROM (SELECT kind, sync_id, (CASE WHEN json_valid(body) THEN body END)::JSON AS document
          FROM api_responses WHERE http_status = 200)
    WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT kind, sync_id, path || coalesce('.' || name, '[]'), name IS NOT NULL, child
    FROM (SELECT kind, sync_id, path, unnest(json_keys(node)) AS name,
                 unnest(list_concat(json_extract(node, '$.*'), json_extract(node, '$[*]'))) AS child
          FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
)
SELECT kind, sync_id, path[2:] AS path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS value_type,
       count(*) AS occurrences
FROM nodes WHERE is_member GROUP BY 1, 2, 3, 4
"""
