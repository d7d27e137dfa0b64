"""Streaming publisher for the event topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.messages import encode_events
from touchline.sources.store import Store
from touchline.sources.topics import FolderTopic, KafkaTopic
from touchline.streaming.runner import start_job


def start_publisher(
    events: DataFrame,
    topic: KafkaTopic | FolderTopic,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Publish events with at-least-once delivery: the last batch may be resent after a restart."""

    def write_batch(batch: DataFrame, _: str) -> None:
        topic.publish(encode_events(batch))

    return start_job(events, store, "publisher", write_batch, every)
