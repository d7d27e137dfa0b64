from contextlib import nullcontext
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.failures import losing_shuffles
from tests.support import create_arrow_table, assert_equals_sql, row_multiset, create_df
from touchline.operators.messages import encode_events
from touchline.queries import jobs, streams, teams
from touchline.schemas import LIVE_EVENTS, MESSAGES
from touchline.streaming import consumer


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(teams.team_streaks, teams.TEAM_STREAKS_SQL, id="sliced windows"),
        pytest.param(
            jobs.upsert_matches, jobs.UPSERT_MATCHES_SQL, id="partitioned write"
        ),
        pytest.param(streams.live_run, streams.LIVE_RUN_SQL, id="serial ids"),
    ],
)
def test_query_recovers_from_lost_shuffle_output(spark, odd_export, query, statement):
    with losing_shuffles(spark) as lost_shuffles:
        assert_equals_sql(query(spark, odd_export), odd_export, statement)
    assert lost_shuffles


def test_duplicate_messages_get_gapless_ids_when_batch_is_recomputed(
    spark, store, tmp_path, monkeypatch
):
    payload = (
        encode_events(create_df(spark, LIVE_EVENTS, [{"id": 1, "match_id": 7}]))
        .first()
        .payload
    )
    message = {
        "topic_offset": 0,
        "topic_partition": 0,
        "broker_time": datetime(2025, 3, 1),
        "payload": payload,
    }
    (tmp_path / "topic").mkdir()
    pq.write_table(
        create_arrow_table(MESSAGES, [message] * 500), tmp_path / "topic" / "0.parquet"
    )
    monkeypatch.setattr(consumer, "cached", nullcontext)
    with losing_shuffles(spark) as lost_shuffles:
        messages_df = spark.readStream.schema(MESSAGES.ddl).parquet(
            str(tmp_path / "topic")
        )
        consumer.start_event_consumer(messages_df, store).awaitTermination()
    assert lost_shuffles
    assert row_multiset(
        store.read(LIVE_EVENTS).select("id", "match_id")
    ) == row_multiset((n, 7) for n in range(1, 501))
