"""Gap-based sessionisation of each match's events.

Spark's `session_window` emits a session only once the watermark has passed, which drops late events, and it
sorts all of a match's events in one task. Instead, each batch is pre-aggregated to one span per match and
gap-sized time bucket, and these spans are merged with the stored sessions that they could overlap or extend.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.columns import all_not_null
from touchline.functions.events import GOAL, is_event_type
from touchline.functions.times import interval_literal, time_bucket_start
from touchline.operators.merge import DELETED
from touchline.schemas import TableSpec
from touchline.sources.store import Store
from touchline.streaming.runner import cached, start_job

SESSION_GAP = timedelta(minutes=30)

SESSION_COLUMNS = {
    "match_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "events": "bigint",
    "goals": "bigint",
}

MATCH_SESSIONS = TableSpec(
    "match_sessions",
    SESSION_COLUMNS,
    key=("match_id", "session_start"),
    partition_by="date(session_end)",
    sort_by=("match_id",),
)


def compute_activity_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events per match and time bucket of length `gap`; events in one bucket always share a session."""
    return (
        events.where(all_not_null("match_id", "event_time"))
        .groupBy("match_id", time_bucket_start("event_time", gap))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("events"),
            F.count_if(is_event_type(GOAL)).alias("goals"),
        )
        .select(*SESSION_COLUMNS)
    )


def compute_session_changes(
    sessions: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions created or extended by new `spans`, plus the superseded sessions flagged as `DELETED`."""
    match_window = Window.partitionBy("match_id").orderBy("session_start", "is_new")
    max_previous_end = F.max("session_end").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("session_start")
    is_same_session = start <= F.col("reached") + interval_literal(gap)
    affected_spans = (
        sessions.select(*SESSION_COLUMNS, F.lit(False).alias("is_new"))
        .unionByName(spans.withColumn("is_new", F.lit(True)))
        .withColumn("reached", max_previous_end)
        .withColumn(
            "merged_start",
            F.max(F.when(is_same_session, None).otherwise(start)).over(match_window),
        )
        .withColumn(
            "has_grown",
            F.bool_or("is_new").over(Window.partitionBy("match_id", "merged_start")),
        )
        .where("has_grown")
    )
    merged = affected_spans.groupBy(
        "match_id", F.col("merged_start").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("goals").alias("goals"),
    )
    superseded = affected_spans.where(~F.col("is_new"))
    return merged.select(*SESSION_COLUMNS, F.lit(False).alias(DELETED)).unionByName(
        superseded.select(*SESSION_COLUMNS, F.lit(True).alias(DELETED))
    )


def start_match_sessions(
    events: DataFrame,
    store: Store,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Incrementally update `match_sessions`. Inactivity longer than `gap` ends a session."""
    table = store.table(MATCH_SESSIONS)

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(compute_activity_spans(batch, gap)) as spans:
            # A session that merges with a span ends no later than the span's end + `gap` + its own duration,
            # so the longest session duration bounds the partitions to read.
            max_session_days = table.state().notes.get("longest_days", 0)
            date_ranges = spans.select(
                F.to_date(F.col("session_start") - interval_literal(gap)).alias(
                    "first"
                ),
                F.date_add(
                    F.to_date(F.col("session_end") + interval_literal(gap)),
                    max_session_days,
                ).alias("last"),
            )
            lookup_dates = date_ranges.distinct().selectExpr(
                "explode(sequence(first, last)) AS session_end"
            )
            candidates = table.read(table.partitions_of(lookup_dates))
            with cached(
                compute_session_changes(
                    candidates.join(spans, "match_id", "left_semi"), spans, gap
                )
            ) as changes:
                batch_max_days = changes.agg(
                    F.max(F.date_diff("session_end", "session_start"))
                ).first()[0]
                if batch_max_days is not None:
                    table.upsert(
                        changes,
                        label,
                        longest_days=max(max_session_days, batch_max_days),
                    )

    projected = events.select("match_id", "event_type", "event_time")
    return start_job(projected, store, MATCH_SESSIONS.name, write_batch, every)
