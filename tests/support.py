"""Helpers for building test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import (
    BASE_TABLES,
    CONSUMER_OFFSETS,
    MESSAGES,
    RESPONSES,
    TRACKED_COMPETITIONS,
    TableSpec,
)
from touchline.sources.exports import get_export_name, get_export_path

EXPORTED_TABLES = (
    *BASE_TABLES,
    TRACKED_COMPETITIONS,
    RESPONSES,
    MESSAGES,
    CONSUMER_OFFSETS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the spec's schema, filling missing columns with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in spec.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.ddl)


def write_export(export_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    for spec in EXPORTED_TABLES:
        pq.write_table(
            create_arrow_table(spec, tables.get(spec.name, [])),
            get_export_path(str(export_dir), spec),
        )
    return str(export_dir)


def read_rows(export_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(get_export_path(export_dir, spec)).to_pylist()


def run_sql(export_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in EXPORTED_TABLES:
            connection.read_parquet(get_export_path(export_dir, spec)).create_view(
                get_export_name(spec)
            )
        return connection.sql(statement).to_arrow_table()


def row_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison, rounding floats to nine decimal places."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = (row.values() for row in result.to_pylist())
    return Counter(tuple(map(_normalize_value, row)) for row in result)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def assert_equals_sql(df: DataFrame, export_dir: str, statement: str) -> None:
    actual = df.toArrow()
    expected = run_sql(export_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert row_multiset(actual) == row_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
