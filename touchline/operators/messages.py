"""JSON encoding and decoding of match events on the topic, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.json_fields import (
    BAD_JSON,
    JsonField,
    FieldRequirement,
    with_parsed_json,
    with_validated_fields,
)
from touchline.functions.times import MICROSECOND_FORMAT
from touchline.schemas import EVENT_VALUE_COLUMNS, LIVE_EVENTS

# A message has one JSON key per event column, in the same order; only `event_time` is named differently.
EVENT_FIELDS = tuple(
    JsonField(
        column,
        "timestamp" if column == "event_time" else column,
        data_type,
        FieldRequirement.KEY,
    )
    for column, data_type in EVENT_VALUE_COLUMNS.items()
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the event columns parsed from the binary `payload`. Invalid messages get nulls and a `reason`."""
    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    decoded = with_validated_fields(
        with_parsed_json(messages, payload_text),
        "document",
        EVENT_FIELDS,
        LIVE_EVENTS.max_lengths,
    ).withColumn(
        "reason", F.when(F.isnull("document"), BAD_JSON).otherwise(F.col("reason"))
    )
    event_columns = (
        F.when(F.isnull("reason"), F.col(column)).alias(column)
        for column in EVENT_VALUE_COLUMNS
    )
    return decoded.select(*messages.columns, *event_columns, "reason")


def encode_events(events: DataFrame) -> DataFrame:
    """Encode each event as a binary JSON `payload`. Null fields are included, since all keys are required."""
    message = F.struct(
        *(F.col(field.column).alias(field.path) for field in EVENT_FIELDS)
    )
    options = {"ignoreNullFields": "false", "timestampNTZFormat": MICROSECOND_FORMAT}
    return events.select(F.to_json(message, options).cast("binary").alias("payload"))


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Return each `payload` as text alongside its parsed fields, without validating them."""
    field_types = {field.path: field.type for field in EVENT_FIELDS} | {
        "timestamp": "string"
    }
    schema = ", ".join(f"`{key}` {data_type}" for key, data_type in field_types.items())
    payload_text = F.col("payload").cast("string")
    return (
        messages.select(
            payload_text.alias("payload"),
            F.from_json(payload_text, schema).alias("values"),
        )
        .select("payload", "values.*")
        .withColumnRenamed("timestamp", "time_text")
    )
