"""Archive the event log, compacting many small daily files into a few large files per month.

    event_archive/event_month=2024-08-01/edition=<id>/...

Rewriting a month adds a new version (`edition`) under its partition. The `archived_months` manifest
table records the current edition and is updated last, so an interrupted run is invisible to readers.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import month_start
from touchline.functions.times import date_literal
from touchline.operators.joins import null_safe_anti_join
from touchline.schemas import LIVE_EVENTS, TableSpec
from touchline.session import checkpointed
from touchline.sources.folders import Folder
from touchline.sources.store import Store

ARCHIVED_MONTHS = TableSpec(
    "archived_months",
    {
        "event_month": "date",
        "events": "bigint",
        "checksum": "bigint",
        "edition": "string",
    },
    key=("event_month",),
)

_ARCHIVED_EVENTS = LIVE_EVENTS.extended(event_month="date", edition="string")

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_archive_path(store: Store) -> str:
    return f"{store.root}/event_archive"


def _is_in_months(months: Sequence[date | None]) -> Column:
    month = F.col("event_month")
    return month.isin([date_literal(m) for m in months if m]) | (
        month.isNull() & F.lit(None in months)
    )


def archive_events(
    store: Store, months: Sequence[date | None] | None = None
) -> list[date | None]:
    """Archive and return the months with events added or removed since the last run.

    If `months` is given, exactly those are written instead. A month is identified by its first day; None
    selects events with a null `event_time`.
    """
    events = store.read(LIVE_EVENTS).withColumn(
        "event_month", month_start("event_time")
    )
    manifest = store.table(ARCHIVED_MONTHS)
    month_checksums = events.groupBy("event_month").agg(
        F.count("*").alias("events"), F.bit_xor(F.xxhash64("id")).alias("checksum")
    )
    if months is None:
        manifest_updates = checkpointed(
            null_safe_anti_join(
                month_checksums, manifest.read(), month_checksums.columns
            )
        )
    else:
        manifest_updates = checkpointed(month_checksums.where(_is_in_months(months)))
    months_to_write = [row.event_month for row in manifest_updates.collect()]
    Folder(store.spark, get_archive_path(store)).create()
    if months_to_write:
        edition = F.lit(uuid.uuid4().hex)
        # Rebalance so each month is written by few tasks, while months too large for one task are split.
        (
            events.where(_is_in_months(months_to_write))
            .hint("rebalance", "event_month")
            .withColumn("edition", edition)
            .sortWithinPartitions("event_month", "edition", "id")
            .write.partitionBy("event_month", "edition")
            .parquet(get_archive_path(store), mode="append")
        )
        manifest.upsert(manifest_updates.withColumn("edition", edition))
    return months_to_write


def read_archive(store: Store) -> DataFrame:
    """Return the archived events with their `event_month`; filtering on it enables partition pruning."""
    current_partitions = (
        store.read(ARCHIVED_MONTHS)
        .selectExpr("concat_ws('/', event_month, edition)")
        .collect()
    )
    return (
        store.spark.read.schema(_ARCHIVED_EVENTS.ddl)
        .parquet(get_archive_path(store))
        .where(
            F.concat_ws("/", "event_month", "edition").isin(
                [name for (name,) in current_partitions]
            )
        )
        .drop("edition")
    )


def list_superseded_editions(store: Store) -> list[str]:
    """Return the paths of editions not in the manifest. Call only while no archive job is running."""
    current_partitions = {
        (f"event_month={row.event_month or _NULL_PARTITION}", f"edition={row.edition}")
        for row in store.read(ARCHIVED_MONTHS).collect()
    }
    root = Folder(store.spark, get_archive_path(store))
    return [
        f"{root.path}/{month_dir}/{edition_dir}"
        for month_dir in root.names()
        if month_dir.startswith("event_month=")
        for edition_dir in root.child(month_dir).names()
        if (month_dir, edition_dir) not in current_partitions
    ]


def summarise_archive(archive: DataFrame) -> DataFrame:
    """Summarise the archive by month for reconciliation with the event log."""
    return archive.groupBy("event_month").agg(
        F.count("*").alias("events"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count_distinct("match_id").alias("num_matches"),
    )
