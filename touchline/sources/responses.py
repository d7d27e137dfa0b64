"""The inputs of the load: the tracked competitions and the provider's saved responses.

Responses are a Parquet table, or files named `<root>/<kind>/sync_id=<n>/code=<code>/<response_id>.json`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.times import to_utc_ntz
from touchline.operators.payloads import KINDS
from touchline.schemas import RESPONSES, TRACKED_COMPETITIONS
from touchline.session import build_file_stream_reader, ensure_parallelism
from touchline.sources.folders import Folder

# Competitions tracked by default, as a mapping of provider code to name.
DEFAULT_COMPETITIONS = {
    "CL": "Champions League",
    "PL": "Premier League",
    "PD": "La Liga",
    "BL1": "Bundesliga",
    "SA": "Serie A",
}

_FILE_PATH_PATTERN = r"/([^/]+)/sync_id=(\d+)/code=([^/]+)/([^/]+)\.json\z"

# The binaryFile source opens files only when `content` is selected, so listing response keys reads no file data.
_FILE_SOURCE = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
}


def read_tracked(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the tracked competitions from Parquet, or from a `.csv` file with the header `code,name`."""
    if path is None:
        names_by_code = F.create_map(
            *(F.lit(text) for entry in DEFAULT_COMPETITIONS.items() for text in entry)
        )
        return spark.tvf.explode(names_by_code).toDF(*TRACKED_COMPETITIONS.columns)
    reader = spark.read.schema(TRACKED_COMPETITIONS.ddl)
    return (
        reader.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else reader.parquet(path)
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses from a folder of JSON files, or else from a Parquet table.

    A saved file counts as a successful answer, fetched when the file was last modified. A file whose
    name is not a number gets a hash of its path as its id.
    """
    if _has_response_files(spark, path):
        return _files_to_responses(spark.read.load(path, **_FILE_SOURCE))
    return ensure_parallelism(spark.read.schema(RESPONSES.ddl).parquet(path))


def stream_responses(spark: SparkSession, path: str) -> DataFrame:
    """Stream saved responses as new files arrive. See `read_responses` for the supported formats."""
    if _has_response_files(spark, path):
        return _files_to_responses(
            build_file_stream_reader(spark).load(path, **_FILE_SOURCE)
        )
    return build_file_stream_reader(spark).schema(RESPONSES.ddl).parquet(path)


def _has_response_files(spark: SparkSession, path: str) -> bool:
    return any(name in KINDS for name in Folder(spark, path).names())


def _files_to_responses(files_df: DataFrame) -> DataFrame:
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    kind, sync_id, code, file_stem = (
        F.regexp_extract(path, _FILE_PATH_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return files_df.where(path.rlike(_FILE_PATH_PATTERN)).select(
        F.coalesce(
            file_stem.try_cast("bigint"), F.xxhash64(kind, sync_id, code, file_stem)
        ).alias("response_id"),
        sync_id.try_cast("bigint").alias("sync_id"),
        code.alias("code"),
        kind.alias("kind"),
        to_utc_ntz(F.col("modificationTime")).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )
