"""Helpers for running streaming jobs with exactly-once writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.session import default_settings
from touchline.sources.store import Store

# No job drops late rows, so state is never evicted. RocksDB keeps it off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_IN_LIST_KEYS = 2000


def start_job(
    stream: DataFrame,
    store: Store,
    job_name: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch(batch, label)` for each micro-batch, resuming from the job's checkpoint in the store.

    The label is an idempotency key: a batch replayed after a restart has the same label, so a table can skip a
    write that it has already committed. `every` is a trigger interval such as "5 seconds"; if omitted, the job
    processes all available data and stops. Filters and projections are pushed down to the scan only when applied
    to `stream`, not to the batch.
    """

    def write_labelled_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch, f"{query_id or job_name}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(store.spark, STATE_SETTINGS):
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", store.checkpoint_path(job_name))
            .trigger(**trigger)
            .foreachBatch(write_labelled_batch)
            .start()
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across writes and unpersist on exit. Lost blocks are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def build_pruning_predicate(keys: DataFrame, column: str) -> Column:
    """Build a literal predicate for data skipping that matches at least the rows whose `column` is in `keys`.

    Small key sets use an IN list; larger ones fall back to a min/max range.
    """
    keys = keys.toDF("key").where(F.isnotnull("key")).distinct()
    key_values = [key for (key,) in keys.limit(_MAX_IN_LIST_KEYS + 1).collect()]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return F.expr(
            f"{column} IN ({', '.join(f'{key}L' for key in key_values) or 'NULL'})"
        )
    return F.col(column).between(*keys.agg(F.min("key"), F.max("key")).first())
