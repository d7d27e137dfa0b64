"""Alerts for goals that go to a video assistant referee (VAR) review.

A stream-stream join that never drops late events would hold every goal in the state store indefinitely. Instead,
goals and reviews are stored in a table, and each batch reads only the date partitions around its own events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.columns import all_not_null
from touchline.functions.events import GOAL, VAR_REVIEW, is_event_type
from touchline.functions.times import interval_literal, time_bucket_start
from touchline.schemas import LIVE_EVENTS, TableSpec
from touchline.sources.store import Store
from touchline.streaming.runner import cached, start_job

MAX_REVIEW_DELAY = timedelta(minutes=3)

GOAL_REVIEWS = TableSpec(
    "goal_reviews",
    {
        "goal_id": "bigint",
        "review_id": "bigint",
        "match_id": "bigint",
        "team": "string",
        "goal_time": "timestamp_ntz",
        "review_time": "timestamp_ntz",
    },
)

_RETAINED_COLUMNS = ("id", "match_id", "team", "event_type", "event_time")

GOALS_AND_REVIEWS = TableSpec(
    "goals_and_reviews",
    {name: LIVE_EVENTS.columns[name] for name in _RETAINED_COLUMNS},
    partition_by="date(event_time)",
    sort_by=("match_id", "id"),
)


def find_new_goal_reviews(
    existing: DataFrame, incoming: DataFrame, reach: timedelta
) -> DataFrame:
    """Join goals to the same team's reviews up to `reach` later, keeping pairs with at least one `incoming` event.

    The join key includes a time bucket of length `reach`. A review is matched only against its own bucket and the
    previous one, which avoids skew when a match id accumulates events for years.
    """
    events = existing.selectExpr(*_RETAINED_COLUMNS, "false AS is_new").union(
        incoming.selectExpr(*_RETAINED_COLUMNS, "true")
    )

    def build_join_side(
        event_type: str, prefix: str, *lookup_times: Column
    ) -> DataFrame:
        return (
            events.where(is_event_type(event_type))
            .withColumn("looks_at", F.explode(F.array(*lookup_times)))
            .select(
                "match_id",
                "team",
                time_bucket_start("looks_at", reach),
                "id",
                "event_time",
                "is_new",
            )
            .toDF(
                "match_id",
                "team",
                "slot",
                f"{prefix}_id",
                f"{prefix}_time",
                f"{prefix}_is_new",
            )
        )

    event_time = F.col("event_time")
    goal_time = F.col("goal_time")
    return (
        build_join_side(GOAL, "goal", event_time)
        .join(
            build_join_side(
                VAR_REVIEW, "review", event_time, event_time - interval_literal(reach)
            ),
            ["match_id", "team", "slot"],
        )
        .where(
            F.col("review_time").between(goal_time, goal_time + interval_literal(reach))
        )
        .where("goal_is_new OR review_is_new")
        .select(*GOAL_REVIEWS.columns)
    )


def start_goal_reviews(
    events: DataFrame,
    store: Store,
    every: str | None = None,
    reach: timedelta = MAX_REVIEW_DELAY,
) -> StreamingQuery:
    """Append each goal-review pair to `goal_reviews` exactly once, regardless of arrival order."""
    alerts = store.table(GOAL_REVIEWS)
    history = store.table(GOALS_AND_REVIEWS)
    event_time = F.col("event_time")
    lookup_dates = F.sequence(
        F.to_date(event_time - interval_literal(reach)),
        F.to_date(event_time + interval_literal(reach)),
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            partitions = history.partitions_of(
                batch.select(F.explode(lookup_dates).alias("event_time"))
            )
            # Write alerts first, so a replayed batch is never joined to its own events in the history table.
            alerts.append(
                find_new_goal_reviews(history.read(partitions), batch, reach), label
            )
            history.append(batch, label)

    goals_and_reviews = events.where(
        is_event_type(GOAL, VAR_REVIEW) & all_not_null("match_id", "team", "event_time")
    )
    return start_job(
        goals_and_reviews.select(*_RETAINED_COLUMNS),
        store,
        GOAL_REVIEWS.name,
        write_batch,
        every,
    )
