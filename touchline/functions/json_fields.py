"""Strict parsing and schema validation of JSON records.

`from_json` cannot distinguish a missing key from a null or a number from a string, and it accepts
malformed JSON. Documents are therefore parsed once into Spark's variant type, which preserves each
value's JSON type, and then cast to their declared schema.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import pushdown_barrier

BAD_JSON = "bad_json"
MISSING_KEY = "missing_key"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"

DIGITS_PATTERN = r"\A[0-9]+\z"

# An ISO-8601 calendar date with an optional time of day and zone, with or without separators. Any other text
# matches the last alternative, which leaves all groups empty.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(?=\d{4}-\d\d-|\d{8}T)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?)?"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z|(?s)\A.*"
)

# Randomized to avoid collisions with the input text.
_END_SENTINEL = uuid.uuid4().hex


class FieldRequirement(Enum):
    """Whether a field is optional, required but nullable, or required and non-null."""

    OPTIONAL = auto()
    KEY = auto()
    VALUE = auto()


@dataclass(frozen=True)
class JsonField:
    """A mapping from a dotted JSON `path` to an output column and SQL type."""

    column: str
    path: str
    type: str = "string"
    presence: FieldRequirement = FieldRequirement.OPTIONAL

    @property
    def is_integer(self) -> bool:
        return self.type in ("int", "bigint")


def build_json_schema(fields: Sequence[JsonField]) -> str:
    """Build the nested DDL field list. Integers stay variants so their JSON type can be validated."""
    tree: dict = {}
    for field in fields:
        *parents, key = field.path.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = "variant" if field.is_integer else "string"

    def to_ddl(node: dict) -> str:
        return ", ".join(
            f"`{key}`: {field_type if isinstance(field_type, str) else f'struct<{to_ddl(field_type)}>'}"
            for key, field_type in node.items()
        )

    return to_ddl(tree)


def with_parsed_json(
    df: DataFrame, text: Column, sql_type: str = "variant"
) -> DataFrame:
    """Parse `text` into a `document` column of `sql_type`; null unless it is exactly one JSON object."""
    # The parser stops after the first value, so wrap the text in an array to reject trailing content.
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    parsed = F.when(
        text.startswith("{") | text.rlike(r"\A\s+\{"), F.try_parse_json(wrapped)
    )
    is_fully_parsed = F.try_variant_get("_parsed", "$[1]", "string") == _END_SENTINEL
    return (
        df.select("*", pushdown_barrier(_parsed=parsed))
        .withColumn(
            "document",
            F.when(is_fully_parsed, F.try_variant_get("_parsed", "$[0]", sql_type)),
        )
        .drop("_parsed")
    )


def is_integer_sql(variant: str) -> str:
    """Build a SQL predicate that matches a JSON integer of up to 64 bits or a string of digits."""
    json_type = f"schema_of_variant({variant})"
    is_digits = f"try_cast({variant} AS string) RLIKE r'{DIGITS_PATTERN}'"
    return f"({json_type} = 'BIGINT' OR {json_type} = 'STRING' AND {is_digits})"


def _field_value_sql(field: JsonField, raw_expr: str) -> str:
    """Build SQL that casts a field, returning null if invalid. Time zone offsets are ignored, not applied."""
    if field.is_integer:
        return f"if({is_integer_sql(raw_expr)}, try_cast({raw_expr} AS {field.type}), NULL)"
    if field.type == "timestamp_ntz":
        normalised = f"regexp_replace({raw_expr}, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$2-$3T$4:$5:$6.$7')"
        return f"try_cast(trim(TRAILING 'T:.' FROM {normalised}) AS timestamp_ntz)"
    return raw_expr


def with_validated_fields(
    df: DataFrame,
    record_col: str,
    fields: Sequence[JsonField],
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """Extract a column per field from the variant column `record_col`, and add a rejection `reason`.

    `reason` is the first of `missing_key`, `bad_value` and `too_long` that applies, or null for valid records.
    `max_lengths` may also reference existing columns of `df`.
    """
    values = {}
    missing_checks = []
    bad_value_checks = []
    for field in fields:
        raw_expr = f"_json.{field.path}"
        is_null = f"{raw_expr} IS NULL"
        if field.is_integer:
            is_null = f"({is_null} OR is_variant_null({raw_expr}))"
        values[field.column] = F.expr(_field_value_sql(field, raw_expr))
        if field.presence is FieldRequirement.KEY:
            missing_checks.append(
                f"{raw_expr} IS NULL AND variant_get({record_col}, '$.{field.path}') IS NULL"
            )
        if field.presence is FieldRequirement.VALUE:
            missing_checks.append(is_null)
        if field.type != "string":
            bad_value_checks.append(f"{field.column} IS NULL AND NOT {is_null}")
    length_checks = [
        f"length({column}) > {limit}" for column, limit in max_lengths.items()
    ]
    checks_by_reason = {
        MISSING_KEY: missing_checks,
        BAD_VALUE: bad_value_checks,
        TOO_LONG: length_checks,
    }
    cases = (
        f"WHEN {' OR '.join(checks) or 'false'} THEN '{reason}'"
        for reason, checks in checks_by_reason.items()
    )
    return (
        df.selectExpr(
            "*",
            f"try_cast({record_col} AS struct<{build_json_schema(fields)}>) AS _json",
        )
        .select("*", pushdown_barrier(**values))
        .select("*", pushdown_barrier(reason=F.expr(f"CASE {' '.join(cases)} END")))
        .drop("_json")
    )
