"""Parallel reads and writes of relational database tables over JDBC."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession

from touchline.session import checkpointed

SETTINGS_PREFIX = "spark.touchline.jdbc."

_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000", "batchsize": "10000"}
_BUCKETS_PER_CONNECTION = 16
_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and table access for a database.

    Attributes:
        url: The JDBC URL.
        properties: User, password and any other Spark JDBC options.
        connections: Maximum number of concurrent read or write tasks.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Build a Database from the session's `spark.touchline.jdbc.*` settings, or return None if no URL is set.

        `url` and `connections` set the matching attributes; the rest, such as `user`, become properties.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        connections = int(settings.pop("connections", cls.connections))
        return cls(settings.pop("url"), settings, connections)

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str = "id",
        bounds: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer `partition_column`.

        With `bounds`, the ranges have equal width. Otherwise they are derived from the column's
        distribution to give similar row counts, which avoids skew when ids have large gaps.
        Rows with out-of-bounds or null values are always included.
        """
        if bounds is not None:
            return spark.read.jdbc(
                self.url,
                table,
                partition_column,
                *sorted(bounds),
                self.connections,
                properties=self._options,
            )
        quoted_column = f'"{partition_column}"'
        boundaries = self._balanced_splits(spark, table, quoted_column)
        if not boundaries:
            return spark.read.jdbc(self.url, table, properties=self._options)
        predicates = [
            f"{quoted_column} < {boundaries[0]} OR {quoted_column} IS NULL",
            *(
                f"{quoted_column} >= {low} AND {quoted_column} < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{quoted_column} >= {boundaries[-1]}",
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )

    def replace(self, rows: DataFrame, table: str) -> None:
        """Overwrite a table with `rows`, creating it if it does not exist.

        Where supported, the table is truncated rather than dropped, preserving its indexes and
        grants. A task lost just after committing is retried and writes duplicates, so the row count
        is validated afterwards and the write is retried on a mismatch.
        """
        rows = checkpointed(rows)
        expected_count = rows.count()
        options = {
            "truncate": "true",
            "numPartitions": str(self.connections),
            **self._options,
        }
        for _ in range(_WRITE_ATTEMPTS):
            rows.write.jdbc(self.url, table, "overwrite", options)
            [(actual_count,)] = self._ask(
                rows.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
            )
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows after {expected_count} were written"
        )

    @property
    def _options(self) -> dict[str, str]:
        return {**_OPTIONS, **self.properties}

    def _ask(self, spark: SparkSession, query: str) -> list[Row]:
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._options
        ).collect()

    def _balanced_splits(
        self, spark: SparkSession, table: str, column: str
    ) -> list[int]:
        """Return partition boundaries that roughly balance row counts, using histograms computed in the database."""
        stats_sql = f"SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT({column}) AS n FROM"
        [column_stats] = self._ask(spark, f"{stats_sql} {table}")
        rows_per_partition = column_stats[2] / self.connections

        def iter_buckets(low: int, high: int, count: int) -> Iterator[tuple[int, int]]:
            if count <= rows_per_partition or low == high:
                yield low, count
                return
            width = (high - low) // (_BUCKETS_PER_CONNECTION * self.connections) + 1
            bucket_sql = (
                f"SELECT {column}, {column} - MOD({column}, {width}) AS bucket FROM {table} "
                f"WHERE {column} BETWEEN {low} AND {high}"
            )
            for bucket_stats in sorted(
                self._ask(spark, f"{stats_sql} ({bucket_sql}) v GROUP BY bucket")
            ):
                yield from iter_buckets(*bucket_stats)

        boundaries, cumulative_count = [], 0
        for low, count in iter_buckets(*column_stats):
            if cumulative_count and cumulative_count >= rows_per_partition * (
                len(boundaries) + 1
            ):
                boundaries.append(low)
            cumulative_count += count
        return boundaries
