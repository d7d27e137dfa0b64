"""Appends to tables with an auto-incrementing `id` assigned in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordered import with_serial_ids
from touchline.sources.tables import Table


def append_with_serial_ids(
    table: Table, df: DataFrame, count: int, order_by: Sequence[str], label: str = ""
) -> None:
    """Append `count` rows with sequential ids. The last id is saved as metadata, so only the first append scans."""
    last_id = table.state().notes.get("last_id")
    if last_id is None:
        last_id = table.read().agg(F.max("id")).first()[0] or 0
    table.append(
        with_serial_ids(df, order_by, last_id, count), label, last_id=last_id + count
    )
