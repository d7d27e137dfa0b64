"""Schema drift profiling of the provider's JSON keys, including those missing from the ingestion schema."""

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_COLUMNS = ("kind", "sync_id", "path", "value_type")
_SCHEMA = (
    "kind string, sync_id bigint, path string, value_type string, occurrences bigint"
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def compute_payload_key_drift(responses: DataFrame) -> DataFrame:
    """Count occurrences of each key path and value type per response kind and sync.

    Paths look like `matches[].score.winner`. Column expressions cannot traverse arbitrary nesting,
    so each task walks its documents in Python and emits partial counts for Spark to sum. An object nested
    too deeply for Python to parse (thousands of levels) fails the job instead of being silently skipped.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def iter_key_paths(body: str) -> Iterator[tuple[str, type]]:
        try:
            document = json.loads(body, parse_int=float, parse_constant=reject_constant)
        except ValueError:
            return
        except RecursionError:
            if body.lstrip().startswith("{") and body.rstrip().endswith("}"):
                raise ValueError(
                    f"a response nests too deeply to be profiled: {body[:60]}"
                ) from None
            return
        stack = [("", document)] if isinstance(document, dict) else []
        while stack:
            path, node = stack.pop()
            if type(node) is list:
                stack.extend((path + "[]", element) for element in node)
            elif type(node) is dict:
                for key, value in node.items():
                    child_path = f"{path}.{key}"
                    value_type = type(value)
                    yield child_path, value_type
                    if value_type is dict or value_type is list:
                        stack.append((child_path, value))

    def count_key_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_key, bodies in batch.groupby(["kind", "sync_id"])["body"]:
                counts = Counter()
                for body in bodies:
                    counts.update(iter_key_paths(body))
                rows = [
                    (*group_key, path[1:], _JSON_TYPES[t], n)
                    for (path, t), n in counts.items()
                ]
                yield pd.DataFrame(rows, columns=[*_KEY_COLUMNS, "occurrences"])

    return (
        responses.where((F.col("http_status") == 200) & F.isnotnull("body"))
        .select("kind", "sync_id", "body")
        .mapInPandas(count_key_paths, _SCHEMA)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sum("occurrences").alias("occurrences"))
    )
