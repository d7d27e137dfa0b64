"""Versioned Parquet tables that remain readable during in-progress and failed writes.

Plain Parquet cannot be overwritten by a job that also reads it, and a retried append duplicates its rows. Each
write therefore goes to a new version directory (a *part*), which is committed by renaming it once it is complete:

    matches/00000/00000007/part=2024-08-01/   data files of one partition, if the table is partitioned
    matches/00000/00000007/_state.json        manifest of the parts that make up the table at this version

A read is a plain scan of those directories. Parts are grouped by the thousand so that finding the latest version
never lists them all. Concurrent writers are not supported.
"""

import json
import uuid
from collections import deque
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.merge import apply_changes
from touchline.schemas import TableSpec
from touchline.session import build_file_stream_reader, get_shuffle_partitions
from touchline.sources.folders import Folder

# A partition with this many parts is compacted on the next append.
MAX_PARTS = 64

# Number of writes for which a job retains a superseded directory, so that in-flight readers can finish.
GRACE_WRITES = 200

_STATE, _PARTITION = "_state.json", "part"


@dataclass(frozen=True)
class TableState:
    """Table metadata as of `version`.

    Attributes:
        since: Version of the last non-append write. An unpartitioned table consists of the parts from it onward.
        partitions: The parts that hold each partition's data.
        buckets: Value of `{buckets}` in the table's `partition_by`, fixed to the first write's parallelism.
        labels: The last label committed by each writer.
        notes: Custom metadata recorded by the last write, such as the maximum id.
    """

    version: int = 0
    since: int = 1
    partitions: dict[str, list[int]] = field(default_factory=dict)
    buckets: int = 0
    labels: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned table stored at `path`. Before the first write, reads return `initial`, or no rows.

    Writes take an optional `label`, an idempotency key of the form `<writer>-<batch>`. A write is skipped if its
    label matches the last one committed by that writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ):
        self.spec = spec
        self._spark = spark
        self._folder = Folder(spark, path)
        self._initial = initial
        self._own: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    def state(self) -> TableState:
        for group in reversed(self._folder.numbered()):
            for name in self._folder.child(group).numbered()[-1:]:
                return TableState(
                    **json.loads(self._folder.read_text(f"{group}/{name}/{_STATE}"))
                )
        return TableState(buckets=get_shuffle_partitions(self._spark))

    def exists(self) -> bool:
        return self.state().version > 0

    def paths(
        self, state: TableState, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the data directories of the given partitions (all by default)."""
        if not self.spec.partition_by:
            return [
                self._path(version) for version in range(state.since, state.version + 1)
            ]
        names = state.partitions if partitions is None else partitions
        return [
            f"{self._path(part)}/{_PARTITION}={name}"
            for name in names
            for part in state.partitions.get(name, ())
        ]

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`. Only the columns used in `partition_by` are required."""
        return {
            name
            for (name,) in rows.select(self._partition(self.state()))
            .distinct()
            .collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the given partitions (all by default); later writes do not affect the result."""
        state = self.state()
        if state.version or self._initial is None:
            return self._scan(self.paths(state, partitions))
        rows = self.spec.conformed(self._initial)
        return (
            rows
            if partitions is None
            else rows.where(self._partition(state).isin(list(partitions)))
        )

    def read_appended(self, after_version: int) -> DataFrame:
        """Return the rows added to an unpartitioned table since `after_version` (exclusive)."""
        state = self.state()
        return self._scan(
            [
                self._path(part)
                for part in range(
                    max(after_version + 1, state.since), state.version + 1
                )
            ]
        )

    def read_stream(self) -> DataFrame:
        """Stream an append-only table from the beginning."""
        self.create()
        if self.state().since > 1:
            raise ValueError(
                f"{self.spec.name} has been changed in place and cannot be followed"
            )
        reader = build_file_stream_reader(self._spark).schema(self.spec.ddl)
        return reader.parquet(f"{self._folder.path}/[0-9]*", recursiveFileLookup=True)

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def replace(
        self,
        rows: DataFrame,
        label: str = "",
        only: Collection[str] | None = None,
        **notes,
    ) -> None:
        """Overwrite the whole table, or just the partitions listed in `only`, with `rows`."""
        state = self.state()
        writer_id = label.rpartition("-")[0]
        if label and state.labels.get(writer_id) == label:
            return
        rows = self.spec.conformed(rows)
        version = state.version + 1
        if only is not None and version == 1:
            rows = rows.union(
                self.read().where(~self._partition(state).isin(list(only)))
            )

        staging_dir = self._folder.child(f"_writing-{uuid.uuid4().hex}")
        partitions = {
            name: parts
            for name, parts in state.partitions.items()
            if only is not None and name not in only
        }
        for name in self._write(rows, state, staging_dir):
            partitions[name] = [*partitions.get(name, ()), version]
        base_version = version if only is None or only else state.since
        new_state = TableState(
            version,
            base_version,
            partitions,
            state.buckets,
            {**state.labels, writer_id: label},
            notes,
        )
        staging_dir.write_text(_STATE, json.dumps(vars(new_state)))
        staging_dir.rename(Folder(self._spark, self._path(version)))
        if base_version == version or partitions:
            self._retire(set(self.paths(state)), set(self.paths(new_state)))

    def append(self, rows: DataFrame, label: str = "", **notes) -> None:
        to_compact = [
            name
            for name, parts in self.state().partitions.items()
            if len(parts) >= MAX_PARTS
        ]
        self.replace(
            (
                self.spec.conformed(rows).union(self.read(to_compact))
                if to_compact
                else rows
            ),
            label,
            to_compact,
            **notes,
        )

    def upsert(self, changes: DataFrame, label: str = "", **notes) -> None:
        """Merge `changes` into the table with `apply_changes`, rewriting the affected partitions."""
        affected_partitions = (
            self.partitions_of(changes)
            if self.spec.partition_by and self.exists()
            else None
        )
        self.replace(
            apply_changes(self.read(affected_partitions), changes, self.spec.key),
            label,
            affected_partitions,
            **notes,
        )

    def _path(self, version: int) -> str:
        return f"{self._folder.path}/{version // 1000:05d}/{version:08d}"

    def _partition(self, state: TableState) -> Column:
        partition_expr = self.spec.partition_by.format(buckets=state.buckets) or "NULL"
        return F.expr(f"coalesce(string({partition_expr}), 'none') AS {_PARTITION}")

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spec.no_rows(self._spark)
        return self._spark.read.schema(self.spec.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self, rows: DataFrame, state: TableState, output_dir: Folder
    ) -> list[str]:
        """Write the data files and return their partition values.

        Range partitioning clusters the rows and splits a large partition across tasks.
        """
        if not self.spec.partition_by:
            rows.write.parquet(output_dir.path)
            return []
        sort_columns = [_PARTITION, *self.spec.sort_by]
        # The first write may create hundreds of small partitions. For later writes, size alone sets the task count.
        num_tasks_arg = [] if state.version else [state.buckets]
        clustered = rows.select("*", self._partition(state)).repartitionByRange(
            *num_tasks_arg, *sort_columns
        )
        clustered.sortWithinPartitions(*sort_columns).write.partitionBy(
            _PARTITION
        ).parquet(output_dir.path)
        return [
            name.partition("=")[2]
            for name in output_dir.names()
            if name.startswith(f"{_PARTITION}=")
        ]

    def _retire(self, before: set[str], after: set[str]) -> None:
        """Delete this instance's superseded directories after `GRACE_WRITES` writes.

        This stops them accumulating in a long-running job. Directories written by other runs are never deleted.
        """
        self._superseded.append(self._own - after)
        self._own = (self._own & after) | (after - before)
        for path in (
            self._superseded.popleft() if len(self._superseded) > GRACE_WRITES else ()
        ):
            Folder(self._spark, path).remove()
