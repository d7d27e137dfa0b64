"""Change history of the provider's match records, which the stored rows do not retain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import skew_join
from touchline.operators.ordered import build_ordered_groups, lag_struct
from touchline.operators.payloads import LOAD_ORDER
from touchline.schemas import MATCHES
from touchline.session import checkpointed

# Insert-only columns: written when a match is first loaded and never updated.
FIXTURE_COLUMNS = (
    "competition_id",
    "home_team_id",
    "away_team_id",
    "matchday",
    "match_date",
)


def build_match_change_log(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return a change log row for each incoming record that inserts a match or changes its result."""
    match_result = F.struct(*MATCHES.updatable)
    match_versions = checkpointed(
        incoming.select("id", *LOAD_ORDER, *MATCHES.updatable)
    )
    diff_columns = [
        F.col(version)[column].alias(f"{version}_{column}")
        for column in MATCHES.updatable
        for version in ("old", "new")
    ]
    changed_versions = (
        build_ordered_groups(match_versions, ["id"], LOAD_ORDER)
        .running(earlier=lag_struct(*MATCHES.updatable))
        .where(~match_result.eqNullSafe(F.col("earlier")))
        .rows()
    )
    return (
        skew_join(
            changed_versions,
            stored.select("id", match_result.alias("stored")),
            ["id"],
            "left",
        )
        .withColumns({"old": F.coalesce("earlier", "stored"), "new": match_result})
        .where(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            "response_id",
            "element_index",
            "sync_id",
            F.col("id").alias("match_id"),
            F.when(F.isnull("old"), "insert").otherwise("update").alias("change"),
            *diff_columns,
        )
    )


def find_stale_match_fields(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find stored matches whose fixture columns differ from the provider's latest record."""
    latest_fixtures = incoming.groupBy("id").agg(
        F.max_by(F.struct(*FIXTURE_COLUMNS), F.struct(*LOAD_ORDER)).alias("latest")
    )
    stale_columns = [
        F.when(~F.col("latest")[name].eqNullSafe(F.col(name)), name)
        for name in FIXTURE_COLUMNS
    ]
    return (
        stored.join(latest_fixtures, "id")
        .select(
            F.col("id").alias("match_id"),
            F.concat_ws(",", *stale_columns).alias("stale_columns"),
            F.col("match_date").alias("stored_date"),
            F.col("latest.match_date").alias("latest_date"),
        )
        .where(F.col("stale_columns") != "")
    )
