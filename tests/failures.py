"""Fault injection that simulates executor loss by discarding shuffle output from running jobs."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Invalidate the available map output once per shuffle, and yield the set of affected shuffle IDs.

    This forces Spark to recompute those tasks, which exposes nondeterministic output.
    """
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    invalidated_ids = set()
    stop_event = threading.Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def invalidate_map_outputs(preexisting_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - invalidated_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if status.isDefined() and status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )
                    tracker.incrementEpoch()
                    invalidated_ids.add(shuffle_id)

    thread = threading.Thread(target=invalidate_map_outputs, args=[get_shuffle_ids()])
    thread.start()
    try:
        yield invalidated_ids
    finally:
        stop_event.set()
        thread.join()
