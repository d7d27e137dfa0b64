"""Compare approximate feed health metrics with exact values."""

from collections import defaultdict
from math import ceil, floor

from tests.support import row_multiset, create_df, read_rows, run_sql
from touchline.operators.feed_health import (
    estimate_coverage_by_period,
    build_daily_coverage_sketches,
)
from touchline.plans.refresh import update_feed_coverage
from touchline.queries import events
from touchline.schemas import FEED_COVERAGE, LIVE_EVENTS


def test_coverage_estimates_are_close_to_exact_counts(spark, export):
    events_by_period = defaultdict(list)
    for event in read_rows(export, LIVE_EVENTS):
        if event["event_time"]:
            day = event["event_time"].date()
            for period in [("day", day), ("month", day.replace(day=1)), ("all", None)]:
                events_by_period[period].append(event)

    rows = events.approx_live_coverage(spark, export).collect()
    assert len(rows) == len(events_by_period)
    for row in rows:
        period_events = events_by_period[row.level, row.period_start]
        assert row.events == len(period_events)
        for estimate, column in [
            (row.approx_matches, "match_id"),
            (row.approx_teams, "team"),
        ]:
            exact_count = len({event[column] for event in period_events} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(400_000).selectExpr(
        "id",
        "id % 250000 AS match_id",
        "CAST(NULL AS string) AS team",
        "timestamp_ntz'2024-01-31' + make_dt_interval(CAST(id % 3 AS int)) AS event_time",
    )
    sketches_df = build_daily_coverage_sketches(events_df)
    assert all(len(row.matches) < 17_000 for row in sketches_df.collect())
    overall = estimate_coverage_by_period(sketches_df).where("level = 'all'").first()
    assert (
        abs(overall.approx_matches - 250_000) < 0.05 * 250_000
        and overall.approx_teams == 0
    )


def test_new_events_are_merged_into_stored_sketches(spark, store, odd):
    event_rows = odd[LIVE_EVENTS.name]
    for batch in (event_rows[:200], event_rows[200:], []):
        store.table(LIVE_EVENTS).append(create_df(spark, LIVE_EVENTS, batch))
        update_feed_coverage(store)
    recomputed_df = build_daily_coverage_sketches(store.read(LIVE_EVENTS))
    assert row_multiset(
        estimate_coverage_by_period(store.read(FEED_COVERAGE))
    ) == row_multiset(estimate_coverage_by_period(recomputed_df))


def test_delay_quantiles_are_within_rank_error(spark, export):
    delays_by_day = defaultdict(list)
    for message in run_sql(export, events.DECODED_MESSAGES).to_pylist():
        if message["event_time"]:
            delay = message["broker_time"] - message["event_time"]
            delays_by_day[message["broker_time"].date()].append(delay.total_seconds())

    rows = events.approx_event_delay(spark, export).collect()
    assert len(rows) == len(delays_by_day)
    for row in rows:
        delays = sorted(delays_by_day[row.broker_day])
        count = len(delays)
        assert (row.messages, row.late_messages) == (
            count,
            sum(delay > 60 for delay in delays),
        )
        for estimate, quantile in [(row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)]:
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count), count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]
