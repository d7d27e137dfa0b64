"""Event topic consumers. Invalid messages are quarantined and never fail the stream."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.columns import all_not_null
from touchline.operators.joins import null_safe_semi_join, null_safe_anti_join
from touchline.operators.messages import decode_messages
from touchline.operators.payloads import filter_valid_records
from touchline.plans.live_page import LiveFeed
from touchline.schemas import (
    EVENT_VALUE_COLUMNS,
    LIVE_EVENTS,
    REJECTED_MESSAGES,
    TableSpec,
)
from touchline.session import ensure_parallelism
from touchline.sources.serial import append_with_serial_ids
from touchline.sources.store import Store
from touchline.sources.tables import Table
from touchline.sources.topics import Topic
from touchline.streaming.runner import cached, start_job

DEFAULT_GROUP = "touchline"
ARRIVAL_ORDER = ("broker_time", "topic_partition", "topic_offset")

UNIQUE_EVENTS = TableSpec(
    "unique_events",
    EVENT_VALUE_COLUMNS,
    partition_by="date(event_time)",
    sort_by=("event_time", "match_id", "team"),
)
UNIQUE_EVENT_REJECTS = replace(REJECTED_MESSAGES, name="unique_event_rejects")


@contextmanager
def _decode_and_quarantine(
    batch: DataFrame, rejects: Table, label: str
) -> Iterator[tuple[DataFrame, int]]:
    """Decode a batch once, append invalid messages to `rejects`, and yield the valid events and their count."""
    # `delivery` distinguishes duplicates of a message by the task that read them, so that ids are assigned in
    # parallel even under heavy duplication. Unlike a row's index within its task, it is stable on recomputation.
    derived_columns = {
        "delivery": F.spark_partition_id(),
        "payload": F.when(all_not_null("reason"), F.col("payload")),
    }
    with cached(
        decode_messages(ensure_parallelism(batch)).withColumns(derived_columns)
    ) as decoded:
        total_count, rejected_count = decoded.agg(
            F.count("*"), F.count("reason")
        ).first()
        if rejected_count:
            rejects.append(decoded.where(all_not_null("reason")), label)
        yield filter_valid_records(decoded), total_count - rejected_count


def start_event_consumer(
    messages: DataFrame,
    store: Store,
    every: str | None = None,
    group: str = DEFAULT_GROUP,
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Append every valid message to `live_events`, including duplicates and late arrivals.

    Events are assigned serial ids in arrival order, which is how the reports define "latest".
    """
    event_log = store.table(LIVE_EVENTS)
    rejects = store.table(REJECTED_MESSAGES)
    event_log.create()

    def write_batch(batch: DataFrame, label: str) -> None:
        with _decode_and_quarantine(batch, rejects, label) as (events, valid_count):
            if valid_count:
                append_with_serial_ids(
                    event_log, events, valid_count, (*ARRIVAL_ORDER, "delivery"), label
                )
                after_batch()

    return start_job(messages, store, f"{LIVE_EVENTS.name}-{group}", write_batch, every)


def start_live_run(
    topic: Topic,
    store: Store,
    every: str | None = None,
    group: str = DEFAULT_GROUP,
    from_latest: bool = False,
) -> StreamingQuery:
    """Ingest a topic into the event log, refreshing the live page at startup and after each batch of events."""
    store.table(LIVE_EVENTS).create()
    feed = LiveFeed(store)
    feed.refresh()
    return start_event_consumer(
        topic.subscribe(store, group, from_latest), store, every, group, feed.refresh
    )


def start_unique_events(
    messages: DataFrame,
    store: Store,
    every: str | None = None,
    group: str = DEFAULT_GROUP,
) -> StreamingQuery:
    """Append deduplicated events to `unique_events`, no matter how late the duplicates arrive.

    Deduplicating against the target table avoids keeping a second copy of every event in the
    state store. Each batch is compared only with the date partitions that its events fall in.
    """
    table = store.table(UNIQUE_EVENTS)
    rejects = store.table(UNIQUE_EVENT_REJECTS)

    def write_batch(batch: DataFrame, label: str) -> None:
        with _decode_and_quarantine(batch, rejects, label) as (events, valid_count):
            if valid_count:
                incoming = events.select(*EVENT_VALUE_COLUMNS)
                existing = null_safe_semi_join(
                    table.read(table.partitions_of(incoming)),
                    incoming,
                    incoming.columns,
                )
                table.append(
                    null_safe_anti_join(
                        incoming.distinct(), existing, incoming.columns
                    ),
                    label,
                )

    return start_job(
        messages, store, f"{UNIQUE_EVENTS.name}-{group}", write_batch, every
    )
