"""Readers for table exports, which store each table as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import MATCHES, TableSpec
from touchline.session import build_file_stream_reader
from touchline.sources.folders import Folder

# Tables whose name in an export differs from their name in a store.
EXPORT_NAMES = {MATCHES.name: "stored_matches"}


def get_export_name(spec: TableSpec) -> str:
    return EXPORT_NAMES.get(spec.name, spec.name)


def get_export_path(export_dir: str, spec: TableSpec) -> str:
    return f"{export_dir}/{get_export_name(spec)}.parquet"


def is_exported(spark: SparkSession, export_dir: str, spec: TableSpec) -> bool:
    return Folder(spark, get_export_path(export_dir, spec)).exists()


def read_export(spark: SparkSession, export_dir: str, spec: TableSpec) -> DataFrame:
    """Read an exported table with its declared schema; missing columns are null."""
    return spark.read.schema(spec.ddl).parquet(get_export_path(export_dir, spec))


def stream_export(
    spark: SparkSession, export_dir: str, spec: TableSpec, at_once: bool = False
) -> DataFrame:
    """Read an exported table as a file stream. With `at_once`, each micro-batch reads all available files."""
    reader = spark.readStream if at_once else build_file_stream_reader(spark)
    # The file source accepts a single file only if the path is a glob, hence the braces.
    return reader.schema(spec.ddl).parquet(
        f"{export_dir}/{{{get_export_name(spec)}}}.parquet"
    )
