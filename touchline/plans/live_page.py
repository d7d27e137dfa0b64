"""Serve the latest events without a full scan of the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.reports import (
    LIVE_PAGE_COLUMNS,
    LIVE_PAGE_SIZE,
    compute_event_type_distribution,
    get_last_ingested_events,
)
from touchline.schemas import EVENT_VALUE_COLUMNS, LIVE_EVENTS, TableSpec
from touchline.sources.store import Store

LIVE_FEED = TableSpec(
    "live_feed",
    {"id": "bigint", **{name: EVENT_VALUE_COLUMNS[name] for name in LIVE_PAGE_COLUMNS}},
)
LIVE_FEED_TYPES = TableSpec(
    "live_feed_types", {"event_type": "string", "events": "bigint", "share": "double"}
)


def read_latest_events(store: Store, count: int = LIVE_PAGE_SIZE) -> DataFrame:
    """Return the `count` events with the highest ids.

    Combines `live_feed` with the events appended since its last refresh. If the feed is missing or unusable,
    falls back to the log's most recent versions, since ids increase with every write.
    """
    log_table = store.table(LIVE_EVENTS)
    feed_table = store.table(LIVE_FEED)
    log_state = log_table.state()
    feed_metadata = feed_table.state().notes
    if (
        feed_metadata.get("log_version", 0) >= log_state.since
        and feed_metadata["count"] >= count
    ):
        return get_last_ingested_events(
            feed_table.read().union(
                get_last_ingested_events(
                    log_table.read_appended(feed_metadata["log_version"]), count
                )
            ),
            count,
        )
    lookback_versions = 1
    while log_state.version - lookback_versions >= log_state.since:
        recent_df = log_table.read_appended(log_state.version - lookback_versions)
        if recent_df.limit(count).count() == count:
            return get_last_ingested_events(recent_df, count)
        lookback_versions *= 4
    return get_last_ingested_events(log_table.read(), count)


class LiveFeed:
    """Maintain the last `count` ingested events in `live_feed`, along with their event type distribution."""

    def __init__(self, store: Store, count: int = LIVE_PAGE_SIZE):
        self._store, self._count = store, count
        self._events = store.table(LIVE_FEED)
        self._types = store.table(LIVE_FEED_TYPES)

    def add(self, events_df: DataFrame) -> None:
        """Merge events into the feed. Events may arrive out of order, and duplicates are ignored."""
        candidates_df = (
            self._events.read()
            .union(get_last_ingested_events(events_df, self._count))
            .distinct()
        )
        self._replace(get_last_ingested_events(candidates_df, self._count))

    def refresh(self) -> None:
        """Refresh the feed from the store's event log. Only the log's writer should call this."""
        version = self._store.table(LIVE_EVENTS).state().version
        self._replace(
            read_latest_events(self._store, self._count),
            log_version=version,
            count=self._count,
        )

    def _replace(self, events_df: DataFrame, **metadata) -> None:
        self._events.replace(events_df, **metadata)
        self._types.replace(
            compute_event_type_distribution(self._events.read(), self._count)
        )


def read_live_page(store: Store) -> DataFrame:
    """Return the live feed events, each joined with the count and share of its event type."""
    types_df = store.read(LIVE_FEED_TYPES).toDF(
        "counted_type", "type_count", "type_share"
    )
    join_condition = F.col("event_type").eqNullSafe(F.col("counted_type"))
    return (
        store.read(LIVE_FEED)
        .join(types_df, join_condition, "left")
        .drop("counted_type")
    )
