"""Input tables and scratch storage for queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.schemas import TableSpec
from touchline.session import create_scratch_dir, ensure_parallelism
from touchline.sources.exports import is_exported, read_export, stream_export
from touchline.sources.store import Store
from touchline.sources.tables import Table


@dataclass(frozen=True)
class Workspace:
    """Read-only access to the tables in `data_dir`, which contains a table export or a store."""

    spark: SparkSession
    data_dir: str

    def read(self, spec: TableSpec) -> DataFrame:
        if is_exported(self.spark, self.data_dir, spec):
            return read_export(self.spark, self.data_dir, spec)
        return self._stored(spec).read()

    def stream(self, spec: TableSpec) -> DataFrame:
        if is_exported(self.spark, self.data_dir, spec):
            return stream_export(self.spark, self.data_dir, spec)
        return self._stored(spec).read_stream()

    def new_store(self, *seed_specs: TableSpec) -> Store:
        """Create a store in a scratch directory, seeded with only the tables in `seed_specs`."""
        seed_dfs = {spec.name: self.read(spec) for spec in seed_specs}
        return Store(self.spark, create_scratch_dir(self.spark, "store"), seed_dfs)

    def _stored(self, spec: TableSpec) -> Table:
        table = Store(self.spark, self.data_dir).table(spec)
        if not table.exists():
            raise FileNotFoundError(f"{self.data_dir} has no table {spec.name}")
        return table

    @property
    def competitions(self) -> DataFrame:
        return self.read(schemas.COMPETITIONS)

    @property
    def teams(self) -> DataFrame:
        return self.read(schemas.TEAMS)

    @property
    def matches(self) -> DataFrame:
        return self.read(schemas.MATCHES)

    @property
    def standings(self) -> DataFrame:
        return self.read(schemas.STANDINGS)

    @property
    def events(self) -> DataFrame:
        return self.read(schemas.LIVE_EVENTS)

    @property
    def tracked(self) -> DataFrame:
        return self.read(schemas.TRACKED_COMPETITIONS)

    @property
    def responses(self) -> DataFrame:
        return ensure_parallelism(self.read(schemas.RESPONSES))

    @property
    def messages(self) -> DataFrame:
        return ensure_parallelism(self.read(schemas.MESSAGES))
