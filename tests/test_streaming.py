"""Streaming job tests with shuffled input batches, a restart for each batch, and one replayed batch."""

import json
import os
import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_equals_sql,
    row_multiset,
    create_df,
    get_physical_plan,
    run_sql,
)
from touchline.operators.feed_health import audit_topic_offsets
from touchline.operators.form import format_form
from touchline.operators.messages import encode_events
from touchline.plans.live_page import LIVE_FEED, read_live_page
from touchline.plans.pages import live_page
from touchline.queries import streams
from touchline.schemas import (
    COMPETITIONS,
    EVENT_VALUE_COLUMNS,
    LIVE_EVENTS,
    MATCHES,
    MESSAGE_METADATA_COLUMNS,
    MESSAGES,
    REJECTED_MESSAGES,
    RESPONSES,
    TRACKED_COMPETITIONS,
)
from touchline.sources.store import Store
from touchline.sources.tables import Table
from touchline.sources.topics import (
    ExportedTopic,
    FolderTopic,
    KafkaTopic,
    normalise_kafka_records,
    open_topic,
    get_start_offsets_table,
)
from touchline.streaming import alerts, consumer, live, results, sessions
from touchline.streaming.runner import build_pruning_predicate

NUM_BATCHES = 3


@pytest.fixture
def store(spark, odd, tmp_path):
    initial_tables = {
        spec.name: create_df(spark, spec, odd[spec.name])
        for spec in (MATCHES, COMPETITIONS)
    }
    return Store(spark, tmp_path / "store", initial_tables)


@pytest.fixture
def feed(spark, odd, store, tmp_path):
    def run_batches(spec, start_query, batches=None):
        if batches is None:
            rows = random.Random(2).sample(odd[spec.name], len(odd[spec.name]))
            batches = [rows[n::NUM_BATCHES] for n in range(NUM_BATCHES)]
        source_dir = tmp_path / "source"
        source_dir.mkdir()
        for batch_id, batch in enumerate(batches):
            pq.write_table(
                create_arrow_table(spec, batch), source_dir / f"{batch_id}.parquet"
            )
            start_query(
                spark.readStream.schema(spec.ddl).parquet(str(source_dir)), store
            ).awaitTermination()
            if batch_id == 1:
                delete_checkpoint_commit(store, batch_id)
        start_query(
            spark.readStream.schema(spec.ddl).parquet(str(source_dir)), store
        ).awaitTermination()

    return run_batches


def delete_checkpoint_commit(store, batch_id):
    """Simulate a failure after a batch is written but before it is committed to the checkpoint."""
    [commits_dir] = Path(store.root).glob("checkpoints/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "start, table, sql",
    [
        (live.start_scoreboard, live.SCOREBOARD, streams.STREAM_SCOREBOARD_SQL),
        (live.start_event_rates, live.EVENT_RATES, streams.STREAM_EVENT_RATES_SQL),
        (
            live.start_event_enrichment,
            live.ENRICHED_EVENTS,
            streams.STREAM_ENRICH_EVENTS_SQL,
        ),
        (
            alerts.start_goal_reviews,
            alerts.GOAL_REVIEWS,
            streams.STREAM_GOAL_REVIEWS_SQL,
        ),
    ],
    ids=["scoreboard", "event_rates", "enriched_events", "goal_reviews"],
)
def test_live_views(feed, store, odd_export, start, table, sql):
    feed(LIVE_EVENTS, start)
    assert len(run_sql(odd_export, sql)) > 5
    assert_equals_sql(store.read(table).drop("first_day"), odd_export, sql)


def test_live_feed(feed, store, odd_export):
    feed(LIVE_EVENTS, live.start_live_feed)
    assert_equals_sql(read_live_page(store), odd_export, streams.STREAM_LIVE_FEED_SQL)


def test_sessions(feed, store, odd_export):
    feed(LIVE_EVENTS, sessions.start_match_sessions)
    sessions_df = store.read(sessions.MATCH_SESSIONS).select(*sessions.SESSION_COLUMNS)
    assert_equals_sql(sessions_df, odd_export, streams.STREAM_MATCH_SESSIONS_SQL)


def test_late_event_merges_sessions_across_midnight(feed, store):
    times = [
        datetime(2024, 5, 1, 23, 40),
        datetime(2024, 5, 2, 0, 40),
        datetime(2024, 5, 2, 0, 10),
    ]
    feed(
        LIVE_EVENTS,
        sessions.start_match_sessions,
        [[{"match_id": 1, "event_time": t}] for t in times],
    )
    sessions_df = store.read(sessions.MATCH_SESSIONS).select(*sessions.SESSION_COLUMNS)
    assert row_multiset(sessions_df) == row_multiset([(1, times[0], times[1], 3, 0)])


def test_team_form(feed, store, odd_export):
    feed(MATCHES, results.start_team_form)
    form_df = store.read(results.LIVE_TEAM_FORM).withColumn(
        "last_5_form", format_form("last_5_form")
    )
    assert_equals_sql(form_df.drop("games"), odd_export, streams.STREAM_TEAM_FORM_SQL)


def test_match_results(spark, feed, store, odd, odd_export):
    tracked_df = create_df(spark, TRACKED_COMPETITIONS, odd[TRACKED_COMPETITIONS.name])
    feed(
        RESPONSES,
        lambda responses_df, store: results.start_match_results(
            responses_df, tracked_df, store
        ),
    )
    results_df = store.read(results.MATCH_RESULTS).select(
        "id", *MATCHES.updatable, "sync_id"
    )
    assert_equals_sql(results_df, odd_export, streams.STREAM_MATCH_RESULTS_SQL)
    assert set(row_multiset(store.read(results.MATCH_RESULT_REJECTS)).values()) == {1}


def test_consumer_stores_or_quarantines_every_delivery(feed, store, odd, odd_export):
    feed(MESSAGES, consumer.start_event_consumer)
    events_df = store.read(LIVE_EVENTS)
    assert_equals_sql(
        events_df.select(*MESSAGE_METADATA_COLUMNS, *EVENT_VALUE_COLUMNS),
        odd_export,
        streams.STREAM_INGEST_EVENTS_SQL,
    )
    ids = sorted(row.id for row in events_df.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert len(ids) + store.read(REJECTED_MESSAGES).count() == len(odd[MESSAGES.name])


def test_ids_stay_sequential_after_fully_rejected_batch(spark, feed, store):
    [(payload,)] = encode_events(create_df(spark, LIVE_EVENTS, [{}])).collect()
    feed(
        MESSAGES,
        consumer.start_event_consumer,
        [[{"payload": p}] for p in (payload, None, payload)],
    )
    assert row_multiset(store.read(LIVE_EVENTS).select("id")) == row_multiset(
        [(1,), (2,)]
    )


def test_duplicate_messages_get_distinct_ids(spark, feed, store):
    [(payload,)] = encode_events(create_df(spark, LIVE_EVENTS, [{}])).collect()
    message = {
        "topic_partition": 0,
        "topic_offset": 7,
        "broker_time": datetime(2025, 1, 1),
        "payload": payload,
    }
    feed(MESSAGES, consumer.start_event_consumer, [[message] * 500])
    assert row_multiset(store.read(LIVE_EVENTS).select("id")) == row_multiset(
        (n,) for n in range(1, 501)
    )


def test_unique_events(feed, store, odd, odd_export):
    feed(MESSAGES, consumer.start_unique_events)
    events_df = store.read(consumer.UNIQUE_EVENTS).select(*EVENT_VALUE_COLUMNS)
    assert_equals_sql(events_df, odd_export, streams.STREAM_DEDUP_EVENTS_SQL)
    valid_count = len(run_sql(odd_export, streams.STREAM_INGEST_EVENTS_SQL))
    assert (
        store.read(consumer.UNIQUE_EVENT_REJECTS).count()
        == len(odd[MESSAGES.name]) - valid_count
    )


def test_new_group_consumes_from_latest_offset_without_gaps(spark, store, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))

    def publish_and_consume(*minutes):
        events = ({"match_id": 1, "minute": minute} for minute in minutes)
        topic.publish(encode_events(create_df(spark, LIVE_EVENTS, events)))
        consumer.start_event_consumer(
            topic.subscribe(store, "late"), store, group="late"
        ).awaitTermination()
        return sorted(row.minute for row in store.read(LIVE_EVENTS).collect())

    assert publish_and_consume(1, 2) == []
    assert publish_and_consume(3, 4, 5) == [3, 4, 5]
    assert publish_and_consume(6) == [3, 4, 5, 6]
    assert (
        audit_topic_offsets(topic.table(spark).read())
        .where("gaps > 0 OR deliveries > messages")
        .isEmpty()
    )

    live.start_scoreboard(
        store.table(LIVE_EVENTS).read_stream(), store
    ).awaitTermination()
    assert row_multiset(
        store.read(live.SCOREBOARD).select("events", "latest_minute")
    ) == row_multiset([(4, 6)])


def make_messages(spark, events, first_offset=0):
    encoded_rows = encode_events(create_df(spark, LIVE_EVENTS, events)).collect()
    metadata = {"topic_partition": 0, "broker_time": datetime(2025, 1, 1)}
    return [
        {**metadata, "topic_offset": offset, "payload": payload}
        for offset, (payload,) in enumerate(encoded_rows, first_offset)
    ]


def append_to_export(export_dir, messages):
    (export_dir / "event_messages.parquet").mkdir(exist_ok=True)
    filename = f"{messages[0]['topic_offset']}.parquet"
    pq.write_table(
        create_arrow_table(MESSAGES, messages),
        export_dir / "event_messages.parquet" / filename,
    )
    return ExportedTopic(str(export_dir))


def test_restarted_group_keeps_start_offsets_and_consumes_only_new_messages(
    spark, store, tmp_path
):
    for minutes, expected_minutes in [((1, 2), []), ((3, 4), [3, 4])]:
        topic = append_to_export(
            tmp_path, make_messages(spark, ({"minute": m} for m in minutes), minutes[0])
        )
        consumer.start_event_consumer(
            topic.subscribe(store, "late"), store, group="late"
        ).awaitTermination()
        assert (
            sorted(row.minute for row in store.read(LIVE_EVENTS).collect())
            == expected_minutes
        )
        assert get_start_offsets_table(store, "late").read().collect() == [(0, 3)]


@pytest.mark.parametrize("keeps_feed", [True, False])
def test_live_page_does_not_scan_old_event_log_files(spark, tmp_path, keeps_feed):
    store = Store(
        spark,
        tmp_path / "store",
        {LIVE_EVENTS.name: create_df(spark, LIVE_EVENTS, [{"id": 7}, {"id": 100}])},
    )
    for batch_id in range(2):
        topic = append_to_export(
            tmp_path, make_messages(spark, [{"event_type": "GOAL"}] * 55, 55 * batch_id)
        )
        for _ in range(2):
            if keeps_feed:
                consumer.start_live_run(topic, store).awaitTermination()
            else:
                consumer.start_event_consumer(
                    topic.subscribe(store, "plain", False), store
                ).awaitTermination()
            if batch_id:
                delete_checkpoint_commit(store, batch_id)
    latest_df, event_types_df = live_page(store).values()
    assert row_multiset(latest_df.select("id", "line")) == row_multiset(
        (210 - n, n + 1) for n in range(50)
    )
    assert (
        event_types_df.collect() == [("GOAL", 50, 1.0)]
        and store.read(LIVE_EVENTS).count() == 112
    )
    expected_dir = "/live_feed/" if keeps_feed else "/live_events/00000/00000003/"
    assert all(expected_dir in file for file in latest_df.inputFiles())


@pytest.mark.parametrize(
    "start, memory, result, size",
    [
        (
            consumer.start_unique_events,
            consumer.UNIQUE_EVENTS,
            consumer.UNIQUE_EVENTS,
            50,
        ),
        (alerts.start_goal_reviews, alerts.GOALS_AND_REVIEWS, alerts.GOAL_REVIEWS, 24),
        (
            sessions.start_match_sessions,
            sessions.MATCH_SESSIONS,
            sessions.MATCH_SESSIONS,
            26,
        ),
    ],
    ids=["unique_events", "goal_reviews", "sessions"],
)
def test_batch_reads_and_writes_only_affected_date_partitions(
    spark, store, tmp_path, monkeypatch, start, memory, result, size
):
    num_days = 25
    # Each batch has a review of the previous day's goal at 00:01 and a new goal at 23:58.
    midnights = [datetime(2024, 5, 1) + timedelta(day) for day in range(num_days + 1)]
    events = [
        {
            "id": 2 * day + (event_type == "GOAL"),
            "match_id": 1,
            "team": "A",
            "event_type": event_type,
            "event_time": event_time,
        }
        for day, (day_start, day_end) in enumerate(pairwise(midnights))
        for event_type, event_time in [
            ("VAR_REVIEW", day_start + timedelta(minutes=1)),
            ("GOAL", day_end - timedelta(minutes=2)),
        ]
    ]
    spec, rows = (
        (MESSAGES, make_messages(spark, events))
        if memory is consumer.UNIQUE_EVENTS
        else (LIVE_EVENTS, events)
    )
    partitions_per_read = []
    original_read = Table.read

    def spy_read(table, *args):
        df = original_read(table, *args)
        partitions_per_read.append({Path(file).parent.name for file in df.inputFiles()})
        return df

    (tmp_path / "source").mkdir()
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        for batch_ids in (range(10), range(10, num_days)):
            for day in batch_ids:
                path = tmp_path / "source" / f"{day}.parquet"
                pq.write_table(
                    create_arrow_table(spec, rows[2 * day : 2 * day + 2]), path
                )
                # Spark orders files by modification time; order within the same millisecond is nondeterministic.
                os.utime(path, (day, day))
            source_df = (
                spark.readStream.schema(spec.ddl)
                .option("maxFilesPerTrigger", 1)
                .parquet(str(tmp_path / "source"))
            )
            start(source_df, store).awaitTermination()
            delete_checkpoint_commit(store, batch_ids[-1])

    assert (
        len(partitions_per_read) >= num_days and max(map(len, partitions_per_read)) <= 4
    )
    assert all(
        len(list(part.glob("part=*"))) <= 2
        for part in Path(store.root).glob(f"{memory.name}/*/*")
    )
    assert list(row_multiset(store.read(result)).values()) == [1] * size


def get_unmodified_partitions(store, spec):
    return [
        name
        for name, parts in store.table(spec).state().partitions.items()
        if parts == [1]
    ]


def test_scoreboard_rewrites_only_affected_date_partitions(feed, store):
    past_events = [
        {"id": n, "match_id": n, "event_time": datetime(2024, 5, 1 + n % 10)}
        for n in range(50)
    ]
    new_events = [
        {"id": n, "match_id": n, "event_time": datetime(2024, 5, 11)}
        for n in range(50, 100)
    ]
    late_event = {"id": 100, "match_id": 9, "event_time": datetime(2024, 4, 1)}
    feed(LIVE_EVENTS, live.start_scoreboard, [past_events, [*new_events, late_event]])
    assert len(get_unmodified_partitions(store, live.SCOREBOARD)) == 9
    assert row_multiset(
        store.read(live.SCOREBOARD).select("match_id", "events")
    ) == row_multiset((n, 1 + (n == 9)) for n in range(100))


def test_match_results_rewrite_only_affected_season_partition(spark, feed, store):
    existing_matches = [
        {"id": n, "competition_id": 7, "match_date": datetime(2022 + n % 3, 9, 1)}
        for n in range(90)
    ]
    store.table(MATCHES).replace(create_df(spark, MATCHES, existing_matches))
    teams = {"homeTeam": {"id": 1}, "awayTeam": {"id": 2}}
    rescheduled_matches = [
        {"id": n, **teams, "status": "TIMED", "utcDate": "2030-01-01"}
        for n in range(0, 90, 3)
    ]
    response = {
        "code": "PL",
        "kind": "matches",
        "http_status": 200,
        "body": json.dumps({"matches": rescheduled_matches}),
    }
    batches = [[{**response, "sync_id": n, "response_id": n}] for n in range(2)]
    tracked_df = create_df(
        spark, TRACKED_COMPETITIONS, [{"code": "PL", "name": "League"}]
    )
    feed(
        RESPONSES,
        lambda responses_df, store: results.start_match_results(
            responses_df, tracked_df, store
        ),
        batches,
    )
    assert sorted(
        name[:4] for name in get_unmodified_partitions(store, results.MATCH_RESULTS)
    ) == ["2023", "2024"]
    assert row_multiset(store.read(results.MATCH_RESULTS).select("sync_id")) == {
        (1,): 30,
        (None,): 60,
    }


def test_team_form_rewrites_only_affected_buckets(feed, store):
    matches = [
        {"id": n, "home_team_id": n, "away_team_id": n + 1, "status": "FINISHED"}
        for n in range(30)
    ]
    feed(MATCHES, results.start_team_form, [matches[1:], matches[:1]])
    assert get_unmodified_partitions(store, results.LIVE_TEAM_FORM)
    assert store.read(results.LIVE_TEAM_FORM).count() == 31


@pytest.mark.parametrize(
    "keys, pushed", [(20, "In(id"), (3000, "GreaterThanOrEqual(id")]
)
def test_batch_key_predicate_is_pushed_down(spark, store, keys, pushed):
    store.table(MATCHES).create()
    filtered_df = store.read(MATCHES).where(
        build_pruning_predicate(spark.range(2**40 + 10 - keys, 2**40 + 10), "id")
    )
    assert filtered_df.count() == 10 and pushed in get_physical_plan(filtered_df)


def test_query_with_trigger_interval_stays_active(spark, store):
    event_log = store.table(LIVE_EVENTS)
    event_log.create()
    query = live.start_live_feed(
        event_log.read_stream(), store, every="100 milliseconds", count=2
    )
    try:
        event_log.append(create_df(spark, LIVE_EVENTS, ({"id": n} for n in range(3))))
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and row_multiset(
            store.read(LIVE_FEED).select("id")
        ) == row_multiset([(1,), (2,)])
    finally:
        query.stop()


def test_kafka_options_and_schema(spark):
    topic = open_topic("kafka://one:9092,two:9092")
    assert topic == KafkaTopic("one:9092,two:9092", "match-events")
    assert (
        topic.reader_options("group", from_latest=True)["startingOffsets"] == "latest"
    )
    assert topic.writer_options()["kafka.acks"] == "all"
    record = "(2, 9L, timestamp'2024-03-10 02:30:00.5Z', X'7B7D')"
    records_df = spark.sql(
        f"VALUES {record} AS records(partition, offset, timestamp, value)"
    )
    messages_df = normalise_kafka_records(records_df)
    assert messages_df.dtypes == list(MESSAGES.columns.items())
    assert row_multiset(messages_df) == row_multiset(
        [(2, 9, datetime(2024, 3, 10, 2, 30, 0, 500000), b"{}")]
    )
