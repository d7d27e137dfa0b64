"""The table store: a root directory with one subdirectory per table."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import BASE_TABLES, STORE_TABLES, TableSpec
from touchline.sources.exports import is_exported, read_export
from touchline.sources.folders import Folder
from touchline.sources.tables import Table


class Store:
    """A collection of tables stored under `root`.

    `initial` maps table names to seed data. Seed data is read in place until the table's first
    write, which copies it into the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._initial = initial or {}

    @classmethod
    def from_export(cls, spark: SparkSession, root: str, export_dir: str) -> "Store":
        """Open a store seeded with the base tables found in `export_dir`."""
        exported_specs = [
            spec for spec in BASE_TABLES if is_exported(spark, export_dir, spec)
        ]
        if not exported_specs:
            raise FileNotFoundError(f"{export_dir} holds no exported table")
        return cls(
            spark,
            root,
            {
                spec.name: read_export(spark, export_dir, spec)
                for spec in exported_specs
            },
        )

    def table(self, spec: TableSpec, initial: DataFrame | None = None) -> Table:
        """Open a table, falling back to `initial` if the store has no seed data for it."""
        path = f"{self.root}/{spec.name}"
        return Table(self.spark, path, spec, self._initial.get(spec.name, initial))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def checkpoint_path(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, which should be kept with the job's tables."""
        return f"{self.root}/checkpoints/{job_name}"

    def superseded(self, spec: TableSpec) -> list[str]:
        """List table directories that new readers no longer need, for cleanup by a retention policy."""
        table = self.table(spec)
        table_dir = Folder(self.spark, f"{self.root}/{spec.name}")
        state = table.state()
        active_paths = set(table.paths(state))
        stale_paths = []
        for group_dir in map(table_dir.child, table_dir.numbered()):
            for version_dir in (
                group_dir.child(name)
                for name in group_dir.numbered()
                if int(name) < state.version
            ):
                paths = {
                    f"{version_dir.path}/{n}" for n in version_dir.names() if "=" in n
                } or {version_dir.path}
                stale_paths += (
                    sorted(paths - active_paths)
                    if paths & active_paths
                    else [version_dir.path]
                )
        return stale_paths

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        tables: Iterable[TableSpec] = STORE_TABLES,
    ) -> DataFrame:
        """Run a SQL statement with `:name` parameters against the stored tables.

        Each table is registered as a temporary view under its own name. Tables that have not been
        written yet are read as empty; any other error propagates to the caller.
        """
        for spec in tables:
            self.read(spec).createOrReplaceTempView(spec.name)
        return self.spark.sql(statement, args=dict(parameters or {}))
