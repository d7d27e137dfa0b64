"""Live views of the event log. None uses a watermark, so late events still update the results."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.columns import all_not_null
from touchline.functions.events import (
    GOAL,
    RED_CARD,
    YELLOW_CARD,
    event_team_side,
    is_event_type,
)
from touchline.functions.matches import AWAY, HOME
from touchline.functions.times import time_bucket_start
from touchline.operators.events import enrich_events
from touchline.operators.reports import LIVE_PAGE_SIZE
from touchline.plans.live_page import LIVE_FEED, LiveFeed
from touchline.schemas import COMPETITIONS, MATCHES, TableSpec
from touchline.session import staging
from touchline.sources.store import Store
from touchline.streaming.runner import build_pruning_predicate, start_job

RATE_WINDOW = timedelta(minutes=5)

SCOREBOARD = TableSpec(
    "scoreboard",
    {
        "match_id": "bigint",
        "events": "bigint",
        "home_goals": "bigint",
        "away_goals": "bigint",
        "yellow_cards": "bigint",
        "red_cards": "bigint",
        "latest_minute": "int",
        "last_event_type": "string",
        "first_day": "date",
    },
    key=("match_id",),
    partition_by="first_day",
    sort_by=("match_id",),
)
EVENT_RATES = TableSpec(
    "event_rates",
    {"window_start": "timestamp_ntz", "event_type": "string", "events": "bigint"},
    key=("window_start", "event_type"),
    partition_by="trunc(date(window_start), 'month')",
    sort_by=("window_start",),
)
ENRICHED_EVENTS = TableSpec(
    "enriched_events",
    {
        "id": "bigint",
        "match_id": "bigint",
        "event_type": "string",
        "known_match": "boolean",
        "competition_id": "bigint",
        "competition": "string",
        "matchday": "int",
        "team_id": "bigint",
    },
)


def start_live_feed(
    events: DataFrame,
    store: Store,
    every: str | None = None,
    count: int = LIVE_PAGE_SIZE,
) -> StreamingQuery:
    """Maintain the latest `count` events by arrival in `live_feed`, and their type breakdown in `live_feed_types`."""
    feed = LiveFeed(store, count)
    return start_job(
        events.select(*LIVE_FEED.columns),
        store,
        LIVE_FEED.name,
        lambda batch, _: feed.add(batch),
        every,
    )


def _start_upsert_stream(
    aggregates: DataFrame, store: Store, spec: TableSpec, every: str | None
) -> StreamingQuery:
    """Upsert the aggregates updated by each batch. Replays are idempotent because they write the same values."""
    table = store.table(spec)

    def write_batch(updates: DataFrame, _: str) -> None:
        with staging(store.spark) as stage:
            table.upsert(stage(updates))

    return start_job(
        aggregates, store, spec.name, write_batch, every, output_mode="update"
    )


def start_scoreboard(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each match's score, card counts and latest event in `scoreboard`.

    The partition key `first_day` is a match's earliest event date in the first batch that contains it, and never
    changes. A batch therefore rewrites only the partitions of active matches, regardless of table size.
    """
    arrival = F.struct(
        F.current_timestamp().alias("batch_time"), F.to_date("event_time").alias("day")
    )
    aggregates = (
        events.where(all_not_null("match_id"))
        .withColumn("arrival", arrival)
        .groupBy("match_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event_type(GOAL) & (event_team_side() == HOME)).alias(
                "home_goals"
            ),
            F.count_if(is_event_type(GOAL) & (event_team_side() == AWAY)).alias(
                "away_goals"
            ),
            F.count_if(is_event_type(YELLOW_CARD)).alias("yellow_cards"),
            F.count_if(is_event_type(RED_CARD)).alias("red_cards"),
            F.max("minute").alias("latest_minute"),
            F.max_by("event_type", "id").alias("last_event_type"),
            F.min("arrival")["day"].alias("first_day"),
        )
    )
    return _start_upsert_stream(aggregates, store, SCOREBOARD, every)


def start_event_rates(
    events: DataFrame,
    store: Store,
    every: str | None = None,
    window: timedelta = RATE_WINDOW,
) -> StreamingQuery:
    """Maintain event counts per event type and tumbling event-time `window` in `event_rates`."""
    aggregates = (
        events.where(all_not_null("event_time"))
        .groupBy(
            time_bucket_start("event_time", window).alias("window_start"), "event_type"
        )
        .agg(F.count("*").alias("events"))
    )
    return _start_upsert_stream(aggregates, store, EVENT_RATES, every)


def start_event_enrichment(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Enrich each event with the match data available at processing time and append it to `enriched_events`."""

    def write_batch(batch: DataFrame, label: str) -> None:
        matches = store.read(MATCHES).where(
            build_pruning_predicate(batch.select("match_id"), "id")
        )
        store.table(ENRICHED_EVENTS).append(
            enrich_events(batch, matches, store.read(COMPETITIONS)), label
        )

    projected = events.select(
        "id", "match_id", "event_type", "team", "home_team", "away_team"
    )
    return start_job(projected, store, ENRICHED_EVENTS.name, write_batch, every)
