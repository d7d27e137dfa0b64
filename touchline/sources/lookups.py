"""Match and standings lookups that avoid a full table scan.

Matches are partitioned by month and standings by competition hash bucket, so lookups on those keys prune
partitions. Within a partition both are sorted by competition, so file statistics enable data skipping.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.times import to_naive_utc, timestamp_literal
from touchline.schemas import MATCHES, STANDINGS
from touchline.sources.store import Store


def read_competition_matches(store: Store, competition_id: int | None) -> DataFrame:
    """Read a competition's matches; None selects rows with a null `competition_id`."""
    return store.read(MATCHES).where(_is_competition(competition_id))


def read_competition_standings(store: Store, competition_id: int | None) -> DataFrame:
    """Read all standings snapshots for a competition; None selects rows with a null `competition_id`."""
    table = store.table(STANDINGS)
    key_df = store.spark.range(1, numPartitions=1).select(
        F.lit(competition_id).cast("bigint").alias("competition_id")
    )
    return table.read(table.partitions_of(key_df)).where(
        _is_competition(competition_id)
    )


def read_matches_between(
    store: Store, start: datetime, end: datetime = datetime.max
) -> DataFrame:
    """Read matches that kick off between `start` (inclusive) and `end` (exclusive)."""
    table = store.table(MATCHES)
    start_month, end_month = (
        to_naive_utc(ts).date().replace(day=1).isoformat() for ts in (start, end)
    )
    months = (
        [m for m in table.state().partitions if start_month <= m <= end_month]
        if table.exists()
        else None
    )
    kickoff = F.col("match_date")
    return table.read(months).where(
        (kickoff >= timestamp_literal(start)) & (kickoff < timestamp_literal(end))
    )


def _is_competition(competition_id: int | None) -> Column:
    return (
        F.isnull("competition_id")
        if competition_id is None
        else F.col("competition_id") == competition_id
    )
