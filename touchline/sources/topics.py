"""Event topic backends: Kafka, a file-based substitute, and an export. All produce the same schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.times import to_utc_ntz
from touchline.schemas import MESSAGES, TableSpec
from touchline.session import get_shuffle_partitions
from touchline.sources.exports import read_export, stream_export
from touchline.sources.store import Store
from touchline.sources.tables import Table

DEFAULT_TOPIC = "match-events"

# Maximum messages per task; a high-volume topic partition is split across several tasks.
_MESSAGES_PER_TASK = 500_000

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

_OFFSETS = TableSpec("offsets", {"topic_partition": "bigint", "next_offset": "bigint"})


def normalise_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the message table schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        to_utc_ntz(F.col("timestamp")).alias("broker_time"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package; `options` are passed to the connector."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, group: str, from_latest: bool) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "groupIdPrefix": group,
            "startingOffsets": "latest" if from_latest else "earliest",
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            **self.options,
        }

    def subscribe(
        self, store: Store, group: str, from_latest: bool = True
    ) -> DataFrame:
        """Stream the messages. `from_latest` is ignored once the consumer group has a checkpoint."""
        batch_size = _MESSAGES_PER_TASK * get_shuffle_partitions(store.spark)
        reader = store.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", batch_size
        )
        return normalise_kafka_records(
            reader.options(**self.reader_options(group, from_latest)).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each `payload` without a message key."""
        values = messages.select(F.col("payload").alias("value"))
        values.write.format("kafka").options(**self.writer_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a message table, for archives, replays and environments without a broker."""

    path: str

    def table(self, spark: SparkSession) -> Table:
        return Table(spark, self.path, MESSAGES)

    def subscribe(
        self, store: Store, group: str, from_latest: bool = True
    ) -> DataFrame:
        """Stream the messages. With `from_latest`, a new consumer group skips existing messages."""
        messages = self.table(store.spark)
        return _apply_start_offsets(
            messages.read_stream(),
            messages.read(),
            get_start_offsets_table(store, group),
            from_latest,
        )

    def publish(self, messages: DataFrame) -> None:
        """Append all payloads atomically, using each task's Spark partition id as the topic partition.

        Each write records its starting offsets in the table metadata, so the next write only has to scan that one.
        """
        spark = messages.sparkSession
        table = self.table(messages.sparkSession)
        state = table.state()
        recent_messages = table.read_appended(state.version - 1 if state.notes else 0)
        start_offsets = list(
            dict(
                [
                    *state.notes.get("starts", ()),
                    *_compute_next_offsets(recent_messages).collect(),
                ]
            ).items()
        )
        offsets = (
            spark.createDataFrame(start_offsets, _OFFSETS.ddl)
            if start_offsets
            else _OFFSETS.no_rows(spark)
        )
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        with_offsets = (
            messages.select(
                "payload",
                F.spark_partition_id().alias("topic_partition"),
                row_index.alias("row"),
            )
            .join(F.broadcast(offsets), "topic_partition", "left")
            .withColumn(
                "topic_offset", F.coalesce("next_offset", F.lit(0)) + F.col("row")
            )
            .withColumn("broker_time", to_utc_ntz(F.current_timestamp()))
        )
        table.append(with_offsets, starts=start_offsets)


@dataclass(frozen=True)
class ExportedTopic:
    """A topic backed by the `event_messages` table of the export in `folder`. Another process may add files."""

    folder: str

    def subscribe(
        self, store: Store, group: str, from_latest: bool = True
    ) -> DataFrame:
        """Stream the messages. With `from_latest`, a new consumer group skips existing messages."""
        # Export files are unordered, so arrival order can only be restored by reading them all in one batch.
        stream = stream_export(store.spark, self.folder, MESSAGES, at_once=True)
        existing = read_export(store.spark, self.folder, MESSAGES)
        return _apply_start_offsets(
            stream, existing, get_start_offsets_table(store, group), from_latest
        )


Topic = KafkaTopic | FolderTopic | ExportedTopic


def open_topic(address: str) -> KafkaTopic | FolderTopic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port][/name]`, otherwise a `FolderTopic` at `address`."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC)


def get_start_offsets_table(store: Store, group: str) -> Table:
    """Return the table of a consumer group's starting offsets for a file-based topic.

    Topic partitions without an entry start from the earliest message.
    """
    return store.table(replace(_OFFSETS, name=f"{group}_start"))


def _apply_start_offsets(
    stream: DataFrame, existing: DataFrame, offsets_table: Table, from_latest: bool
) -> DataFrame:
    """Filter out messages before the consumer group's starting offsets.

    The offsets are persisted on the first run so that a restart does not skip additional messages.
    """
    if not offsets_table.exists():
        offsets_table.replace(
            _compute_next_offsets(existing) if from_latest else offsets_table.read()
        )
    # Small enough to broadcast: one starting offset per topic partition.
    with_offsets = stream.join(
        F.broadcast(offsets_table.read()), "topic_partition", "left"
    )
    return with_offsets.where(
        "next_offset IS NULL OR topic_offset >= next_offset"
    ).select(*MESSAGES.columns)


def _compute_next_offsets(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic_partition").agg(
        (F.max("topic_offset") + 1).alias("next_offset")
    )
