"""Spark session setup, parallelism helpers and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from touchline.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_BATCH_BYTES_PER_PARTITION = 32 * 1024**2
_MAX_FAN_OUT = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's default configuration, overridden by `settings`."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("touchline")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently on the cluster and return their results in order.

    Errors are raised only after all steps have finished, so a retry never overlaps a running step.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader whose micro-batch size limit scales with the shuffle partition count."""
    batch_bytes = _BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle; larger scans are unchanged.

    Spark sizes tasks by bytes. Use this for small inputs that are expensive to process, such as compressed JSON.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(min(cores, _MAX_FAN_OUT * num_partitions))
        if 0 < 2 * num_partitions <= cores
        else df
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which is accessible to all executors.

    This is `spark.checkpoint.dir`. It may be unset only in local mode, where it defaults to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="touchline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory under the shared directory and return its path. It is deleted on application exit."""
    folder = Folder(spark, f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder.path


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def discard_checkpoint(df: DataFrame) -> None:
    """Delete the files backing a `checkpointed` result. It must not be read afterwards."""
    Folder(
        df.sparkSession,
        df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    ).remove()


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to a scratch directory and read it back.

    Unlike a checkpoint, the result is compressed, supports pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read_parquet(df, create_scratch_dir(df.sparkSession, "table"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield `stage(df, *partition_by)`, which materialises a DataFrame. Staged files are deleted on context exit."""
    folder = Folder(spark, create_scratch_dir(spark, "staging"))
    try:
        yield lambda df, *partition_by: _write_and_read_parquet(
            df, folder.path, *partition_by
        )
    finally:
        folder.remove()


def _write_and_read_parquet(
    df: DataFrame, base_dir: str, *partition_by: str
) -> DataFrame:
    path = f"{base_dir}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
