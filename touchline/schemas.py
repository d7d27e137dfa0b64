"""Schemas and constraints for the input and stored tables.

All timestamps are UTC stored as `timestamp_ntz`, so results do not depend on the session time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        name: Table name, also used as its directory name in a store.
        columns: Spark SQL type by column name.
        key: Primary key columns.
        required: Columns that must not be null.
        max_lengths: Maximum length of each string column, in code points.
        references: Foreign key columns, each mapped to the parent table whose `id` it references.
        updatable: Columns that a load may update on an existing row.
        partition_by: SQL expression for a simple value, such as a number or date, that names a partition directory.
        sort_by: Columns used to sort a partition's rows and distribute them across its files.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)
    updatable: tuple[str, ...] = ()
    partition_by: str = ""
    sort_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def extended(self, **columns: str) -> "TableSpec":
        """Return a copy of this spec with `columns` appended."""
        return replace(self, columns={**self.columns, **columns})

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def no_rows(self, spark: SparkSession) -> DataFrame:
        return self.conformed(
            spark.range(1)
            .limit(0)
            .selectExpr(*(f"NULL AS `{name}`" for name in self.columns))
        )


def hash_bucket_sql(column: str) -> str:
    """Build a `partition_by` that hash-buckets an id using the shuffle partition count of the table's first write."""
    return f"pmod(xxhash64(bigint({column})), {{buckets}})"


TRACKED_COMPETITIONS = TableSpec(
    "tracked_competitions", {"code": "string", "name": "string"}, key=("code",)
)

# Columns that identify a saved API response from the data provider.
RESPONSE_KEY = {
    "response_id": "bigint",
    "sync_id": "bigint",
    "code": "string",
    "kind": "string",
}

# A record's position in the saved responses. Records are applied in the order of these columns.
RECORD_POSITION_COLUMNS = {
    "sync_id": "bigint",
    "response_id": "bigint",
    "block_index": "int",
    "element_index": "int",
}

RESPONSES = TableSpec(
    "api_responses",
    {
        **RESPONSE_KEY,
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)

# Partition, offset and broker timestamp of a message on the event topic.
MESSAGE_METADATA_COLUMNS = {
    "topic_partition": "bigint",
    "topic_offset": "bigint",
    "broker_time": "timestamp_ntz",
}

MESSAGES = TableSpec(
    "event_messages", {**MESSAGE_METADATA_COLUMNS, "payload": "binary"}
)

# Offsets committed by consumer groups. A null `next_offset` is a tombstone that deletes the offset.
CONSUMER_OFFSETS = TableSpec(
    "consumer_offsets",
    {
        "commit_id": "bigint",
        "group_name": "string",
        "topic_partition": "bigint",
        "next_offset": "bigint",
        "committed_at": "timestamp_ntz",
    },
    key=("commit_id",),
)

COMPETITIONS = TableSpec(
    "competitions",
    {
        "id": "bigint",
        "name": "string",
        "code": "string",
        "country": "string",
        "created_at": "timestamp_ntz",
    },
    key=("id",),
    required=("id", "name"),
    max_lengths={"name": 100, "code": 20, "country": 100},
    updatable=("name", "country"),
)

TEAMS = TableSpec(
    "teams",
    {
        "id": "bigint",
        "name": "string",
        "short_name": "string",
        "tla": "string",
        "crest_url": "string",
        "created_at": "timestamp_ntz",
    },
    key=("id",),
    required=("id", "name"),
    max_lengths={"name": 150, "short_name": 50, "tla": 10},
    updatable=("name", "tla"),
)

MATCHES = TableSpec(
    "matches",
    {
        "id": "bigint",
        "competition_id": "bigint",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "matchday": "int",
        "status": "string",
        "match_date": "timestamp_ntz",
        "home_goals": "int",
        "away_goals": "int",
        "winner": "string",
        "created_at": "timestamp_ntz",
    },
    key=("id",),
    required=("id",),
    max_lengths={"status": 30, "winner": 30},
    references={
        "competition_id": "competitions",
        "home_team_id": "teams",
        "away_team_id": "teams",
    },
    updatable=("status", "home_goals", "away_goals", "winner"),
    # `match_date` is never updated, so a match never moves between partitions.
    partition_by="trunc(date(match_date), 'month')",
    sort_by=("competition_id", "id"),
)

# Change data feed for each write to the matches table: `sign` is -1 for retracted rows and 1 for added rows.
MATCH_CHANGES = TableSpec(
    "match_changes",
    {**MATCHES.columns, "sign": "int", "version": "bigint"},
    partition_by="version",
    sort_by=("id",),
)

# A team's league position and its eight standings metrics.
STANDING_VALUE_COLUMNS = (
    "position",
    "played_games",
    "won",
    "draw",
    "lost",
    "goals_for",
    "goals_against",
    "goal_difference",
    "points",
)

STANDINGS = TableSpec(
    "standings",
    {
        "id": "bigint",
        "competition_id": "bigint",
        "team_id": "bigint",
        "season_year": "int",
        **dict.fromkeys(STANDING_VALUE_COLUMNS, "int"),
        "updated_at": "timestamp_ntz",
        "code": "string",
        **RECORD_POSITION_COLUMNS,
    },
    key=("id",),
    required=("id",),
    references={"competition_id": "competitions", "team_id": "teams"},
    partition_by=hash_bucket_sql("competition_id"),
    sort_by=("competition_id", "id"),
)

# Payload fields of a match event, as sent by the producer.
EVENT_VALUE_COLUMNS = {
    "match_id": "bigint",
    "home_team": "string",
    "away_team": "string",
    "event_type": "string",
    "team": "string",
    "minute": "int",
    "event_time": "timestamp_ntz",
}

LIVE_EVENTS = TableSpec(
    "live_events",
    {"id": "bigint", **EVENT_VALUE_COLUMNS, **MESSAGE_METADATA_COLUMNS},
    key=("id",),
    required=("id",),
    max_lengths={"home_team": 100, "away_team": 100, "event_type": 50, "team": 100},
)

TEAM_MEASURES = {
    "games_played": "bigint",
    "wins": "bigint",
    "draws": "bigint",
    "goals_scored": "bigint",
    "goals_conceded": "bigint",
    "clean_sheets": "bigint",
    "win_rate": "double",
    "goals_per_game": "double",
}

TEAM_STATS = TableSpec(
    "team_stats_agg", {"team_id": "bigint", **TEAM_MEASURES}, key=("team_id",)
)

# TEAM_STATS plus each sum's non-null game count, so incremental updates can distinguish a sum of 0 from null.
TEAM_AGGREGATES = TEAM_STATS.extended(
    with_winner="bigint", with_scored="bigint", with_conceded="bigint"
)

TEAM_FORM = TableSpec(
    "team_form", {"team_id": "bigint", "last_5_form": "array<string>"}, key=("team_id",)
)

STANDINGS_HISTORY = TableSpec(
    "standings_history",
    {
        "first_id": "bigint",
        "competition_id": "bigint",
        "season_year": "int",
        "team_id": "bigint",
        **dict.fromkeys(STANDING_VALUE_COLUMNS, "int"),
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "snapshots": "bigint",
        "places_gained": "int",
    },
    key=("first_id",),
)

# Daily distinct-count sketches of the match ids and team names in the event log.
FEED_COVERAGE = TableSpec(
    "feed_coverage",
    {
        "day": "date",
        "events": "bigint",
        "last_id": "bigint",
        "matches": "binary",
        "teams": "binary",
    },
    key=("day",),
)

# Responses that the load has already processed. `competition_id` is set for competition responses.
LOADED_RESPONSES = TableSpec(
    "loaded_responses",
    {**RESPONSE_KEY, "competition_id": "bigint"},
    partition_by="sync_id",
    sort_by=("response_id",),
)

# Records rejected by the load. Both indexes are null when the entire response was unusable.
REJECTED_RECORDS = TableSpec(
    "rejected_records",
    {
        **RESPONSE_KEY,
        "block_index": "int",
        "element_index": "int",
        "reason": "string",
        "json_text": "string",
    },
    partition_by="sync_id",
    sort_by=("response_id",),
)

REJECTED_MESSAGES = TableSpec(
    "rejected_messages", {**MESSAGES.columns, "reason": "string"}
)

BASE_TABLES = (COMPETITIONS, TEAMS, MATCHES, STANDINGS, LIVE_EVENTS)

STORE_TABLES = (
    *BASE_TABLES,
    MATCH_CHANGES,
    TEAM_STATS,
    TEAM_FORM,
    STANDINGS_HISTORY,
    FEED_COVERAGE,
    LOADED_RESPONSES,
    REJECTED_RECORDS,
    REJECTED_MESSAGES,
)
