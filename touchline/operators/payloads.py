"""Parse the provider's saved JSON responses into validated records.

Each `*_records` function parses a body once and returns one row per record, with a null `reason` if
the record is valid. An invalid response yields a single row with null indexes and its error as the
reason. `filter_valid_records` and `get_rejected_records` split these rows without dropping any.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import any_of, all_not_null
from touchline.functions.json_fields import (
    BAD_JSON,
    BAD_VALUE,
    DIGITS_PATTERN,
    MISSING_KEY,
    JsonField,
    FieldRequirement,
    is_integer_sql,
    build_json_schema,
    with_parsed_json,
    with_validated_fields,
)
from touchline.operators.joins import skew_join
from touchline.schemas import (
    COMPETITIONS,
    MATCHES,
    RECORD_POSITION_COLUMNS,
    REJECTED_RECORDS,
    RESPONSE_KEY,
    TEAMS,
)

UNTRACKED, HTTP_ERROR = "untracked", "http_error"
NO_COMPETITION = "no_competition"
UNKNOWN_TEAM = "unknown_team"

# The provider's JSON fields for each kind of record. Other fields are ignored.
COMPETITION_FIELDS = (
    JsonField("id", "id", "bigint", FieldRequirement.VALUE),
    JsonField("country", "area.name"),
)
TEAM_FIELDS = (
    JsonField("id", "id", "bigint", FieldRequirement.VALUE),
    JsonField("name", "name", presence=FieldRequirement.VALUE),
    JsonField("short_name", "shortName"),
    JsonField("tla", "tla"),
    JsonField("crest_url", "crest"),
)
MATCH_FIELDS = (
    JsonField("id", "id", "bigint", FieldRequirement.VALUE),
    JsonField("home_team_id", "homeTeam.id", "bigint", FieldRequirement.KEY),
    JsonField("away_team_id", "awayTeam.id", "bigint", FieldRequirement.KEY),
    JsonField("matchday", "matchday", "int"),
    JsonField("status", "status"),
    JsonField("match_date", "utcDate", "timestamp_ntz"),
    JsonField("home_goals", "score.fullTime.home", "int"),
    JsonField("away_goals", "score.fullTime.away", "int"),
    JsonField("winner", "score.winner"),
)
STANDING_FIELDS = (
    JsonField("team_id", "team.id", "bigint", FieldRequirement.KEY),
    JsonField("position", "position", "int", FieldRequirement.KEY),
    JsonField("played_games", "playedGames", "int", FieldRequirement.KEY),
    JsonField("won", "won", "int", FieldRequirement.KEY),
    JsonField("draw", "draw", "int", FieldRequirement.KEY),
    JsonField("lost", "lost", "int", FieldRequirement.KEY),
    JsonField("goals_for", "goalsFor", "int", FieldRequirement.KEY),
    JsonField("goals_against", "goalsAgainst", "int", FieldRequirement.KEY),
    JsonField("goal_difference", "goalDifference", "int", FieldRequirement.KEY),
    JsonField("points", "points", "int", FieldRequirement.KEY),
)

# Body schema per response kind. Records stay variants so a malformed one does not affect the others.
BODY_SCHEMAS = {
    "competition": build_json_schema(COMPETITION_FIELDS),
    "teams": "teams: array<variant>",
    "matches": "matches: array<variant>",
    "standings": (
        "season: struct<startDate: string>, "
        "standings: array<struct<type: string, `table`: array<variant>>>"
    ),
}
KINDS = tuple(BODY_SCHEMAS)

# The type of the standings blocks that cover home and away games together.
OVERALL_TABLE = "TOTAL"

# Fallback season for standings without a start date.
DEFAULT_SEASON = "2024"

# The order in which records are applied.
LOAD_ORDER = tuple(RECORD_POSITION_COLUMNS)


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.where(F.isnull("reason"))


def with_json_text(records: DataFrame) -> DataFrame:
    """Replace the parsed `record` with `json_text`, which is populated only for rejected rows."""
    json_text = F.when(
        all_not_null("reason"), F.coalesce("unusable_body", F.to_json("record"))
    )
    return records.withColumn("json_text", json_text).drop("record", "unusable_body")


def get_rejected_records(*record_dfs: DataFrame) -> DataFrame:
    """Union the rejected rows for the quarantine table. Each input must already have `json_text`."""
    rejected_dfs = (
        df.where(all_not_null("reason")).select(*REJECTED_RECORDS.columns)
        for df in record_dfs
    )
    return reduce(DataFrame.unionByName, rejected_dfs)


def _parse_responses(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Add each response's parsed `document`, `elements` count and validation error (`problem`)."""
    is_tracked = all_not_null("tracked_name") & F.col("kind").isin(*KINDS)
    is_http_ok = F.col("http_status") == 200
    # An integer id that overflows invalidates the record, not the response.
    is_oversized_id_sql = "try_cast(document.id AS string) RLIKE '^-?[0-9]{19,}$'"
    element_count_sql = f"""
        CASE WHEN kind = 'competition' THEN if({is_integer_sql("document.id")} OR {is_oversized_id_sql}, 1, NULL)
             WHEN kind = 'teams' THEN array_size(document.teams)
             WHEN kind = 'matches' THEN array_size(document.matches)
             WHEN document IS NOT NULL THEN coalesce(array_size(document.standings), 0)
        END"""
    response_error = (
        F.when(~is_tracked, UNTRACKED)
        .when(~is_http_ok, HTTP_ERROR)
        .when(F.isnull("document"), BAD_JSON)
        .when(F.isnull("elements"), MISSING_KEY)
    )
    named_responses = skew_join(
        responses, tracked.selectExpr("code", "name AS tracked_name"), ["code"], "left"
    )
    body = F.when(is_tracked & is_http_ok, F.col("body"))
    return (
        with_parsed_json(
            named_responses, body, f"struct<{', '.join(BODY_SCHEMAS.values())}>"
        )
        .withColumn("elements", F.expr(element_count_sql))
        .withColumn("problem", response_error)
    )


def scan_responses(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return each response's validation error, or its top-level element count if it is valid."""
    return _parse_responses(responses, tracked).select(
        *RESPONSE_KEY, "problem", "elements"
    )


def _explode_records(
    responses: DataFrame,
    tracked: DataFrame,
    kind: str,
    blocks_sql: str,
    *extra_columns_sql: str,
) -> DataFrame:
    """Explode responses into one row per variant `record`, with a placeholder row per invalid response.

    `blocks_sql` evaluates to an array of arrays of records; `extra_columns_sql` selects additional columns.
    """
    return (
        _parse_responses(responses.where(F.col("kind") == kind), tracked)
        .selectExpr(
            *RESPONSE_KEY,
            "fetched_at",
            "problem",
            "if(problem IS NOT NULL, body, NULL) AS unusable_body",
            *extra_columns_sql,
            f"if(problem IS NULL, {blocks_sql}, NULL) AS blocks",
        )
        .selectExpr("*", "posexplode_outer(blocks) AS (block_index, block)")
        .selectExpr("*", "posexplode_outer(block) AS (element_index, record)")
        .where("problem IS NOT NULL OR element_index IS NOT NULL")
        .drop("blocks", "block")
    )


def _validate_records(
    records: DataFrame, fields: Sequence[JsonField], max_lengths: Mapping[str, int]
) -> DataFrame:
    return (
        with_validated_fields(records, "record", fields, max_lengths)
        .withColumn("reason", F.coalesce("problem", "reason"))
        .drop("problem")
    )


def parse_competition_records(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Parse one record per competition response. Name and code come from `tracked`, not the provider."""
    blocks_sql = "array(array(try_parse_json(body)))"
    records = _explode_records(
        responses, tracked, "competition", blocks_sql, "tracked_name AS name"
    )
    return _validate_records(records, COMPETITION_FIELDS, COMPETITIONS.max_lengths)


def parse_team_records(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Parse one record per element of the `teams` arrays."""
    records = _explode_records(responses, tracked, "teams", "array(document.teams)")
    return _validate_records(records, TEAM_FIELDS, TEAMS.max_lengths)


def match_records(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Parse one record per element of the `matches` arrays; `with_competition` adds the competition id."""
    records = _explode_records(responses, tracked, "matches", "array(document.matches)")
    return _validate_records(records, MATCH_FIELDS, MATCHES.max_lengths)


def standing_records(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Parse one record per overall standings entry; `with_competition` adds the competition id."""
    blocks_sql = f"transform(document.standings, b -> if(b.type = '{OVERALL_TABLE}', b.`table`, NULL))"
    year_sql = f"left(coalesce(document.season.startDate, '{DEFAULT_SEASON}'), 4)"
    season_sql = f"if({year_sql} RLIKE r'{DIGITS_PATTERN}', try_cast({year_sql} AS int), NULL) AS season_year"
    records = _explode_records(responses, tracked, "standings", blocks_sql, season_sql)
    return _validate_records(records, STANDING_FIELDS, {}).withColumn(
        "reason", F.coalesce("reason", F.when(F.isnull("season_year"), BAD_VALUE))
    )


def reject_unknown_responses(responses: DataFrame) -> DataFrame:
    """Return one rejected row per response with an unsupported `kind`."""
    null_index = F.lit(None).cast("int")
    return responses.where(~F.col("kind").isin(*KINDS)).withColumns(
        {
            "block_index": null_index,
            "element_index": null_index,
            "reason": F.lit(UNTRACKED),
            "json_text": F.col("body"),
        }
    )


def get_competition_id_mappings(competitions: DataFrame) -> DataFrame:
    """Map the sync and code of each valid competition record to its competition id."""
    return filter_valid_records(competitions).select(
        *RESPONSE_KEY, F.col("id").alias("competition_id")
    )


def with_competition(records: DataFrame, id_mappings: DataFrame) -> DataFrame:
    """Add the latest `competition_id` for each record's sync and code, rejecting unmatched records."""
    latest_ids = id_mappings.groupBy("sync_id", "code").agg(
        F.max_by("competition_id", "response_id").alias("competition_id")
    )
    is_unmatched = all_not_null("element_index") & F.isnull("competition_id")
    return skew_join(records, latest_ids, ["sync_id", "code"], "left").withColumn(
        "reason", F.when(is_unmatched, NO_COMPETITION).otherwise(F.col("reason"))
    )


def validate_team_references(records: DataFrame, teams: DataFrame) -> DataFrame:
    """Reject otherwise valid records that reference an `id` missing from `teams`. Nulls are allowed."""
    team_id_columns = [
        column for column in records.columns if column.endswith("team_id")
    ]
    joined = records
    for column in team_id_columns:
        known_teams = teams.select(
            F.col("id").alias(column), F.lit(True).alias(f"_known_{column}")
        )
        joined = skew_join(joined, known_teams, [column], "left")
    has_unknown_team = any_of(
        all_not_null(column) & F.isnull(f"_known_{column}")
        for column in team_id_columns
    )
    reason = F.coalesce("reason", F.when(has_unknown_team, UNKNOWN_TEAM))
    return joined.withColumn("reason", reason).select(*records.columns)
