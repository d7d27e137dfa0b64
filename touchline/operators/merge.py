"""Set-based upserts: compute and apply the changes that an incoming batch makes to a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import null_safe_anti_join
from touchline.schemas import TableSpec

DELETED = "_deleted"


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `changes` into `target` by `keys`, deleting the rows whose change is flagged `DELETED`.

    Unlike a full outer join, an anti join plus a union lets Spark broadcast a small set of changes
    and avoid shuffling the table.
    """
    upserts = changes.where(~F.col(DELETED)) if DELETED in changes.columns else changes
    return null_safe_anti_join(target, changes, keys).unionByName(
        upserts.select(*target.columns)
    )


def get_changed_rows(
    stored: DataFrame, incoming: DataFrame, spec: TableSpec, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows inserted or updated by upserting `incoming`, ordered by `order_by`.

    `stored_values` is a struct of the updatable columns' previous values, or null for a new key.

    The table's updatable columns take the values of a key's last incoming row, including nulls. The
    other columns keep their stored values or, for a new key, take those of its first incoming row.
    """
    insert_only_columns = [
        column for column in spec.columns if column not in spec.key + spec.updatable
    ]
    sort_key = F.struct(*order_by)
    deduplicated = incoming.groupBy(*spec.key).agg(
        F.min_by(F.struct(*insert_only_columns), sort_key).alias("first_fixed"),
        F.max_by(F.struct(*spec.updatable), sort_key).alias("last_values"),
    )
    # A left join cannot broadcast its left side. Pre-filtering with a semi join, which can broadcast
    # a small batch, keeps the shuffle small.
    existing = stored.join(
        deduplicated.select(*spec.key), list(spec.key), "left_semi"
    ).select(
        *spec.key,
        F.struct(*insert_only_columns).alias("stored_fixed"),
        F.struct(*spec.updatable).alias("stored_values"),
    )
    return (
        deduplicated.join(existing, list(spec.key), "left")
        .where(~F.col("last_values").eqNullSafe(F.col("stored_values")))
        .withColumn("fixed", F.coalesce("stored_fixed", "first_fixed"))
        .select(*spec.key, "fixed.*", "last_values.*", "stored_values")
        .select(*spec.columns, "stored_values")
    )


def to_signed_deltas(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert `get_changed_rows` output to deltas: `sign` is 1 for new rows and -1 for the rows they replace."""
    previous_values = {
        column: F.col("stored_values")[column] for column in spec.updatable
    }
    retractions = changes.where(F.isnotnull("stored_values")).withColumns(
        {**previous_values, "sign": F.lit(-1)}
    )
    return (
        changes.withColumn("sign", F.lit(1))
        .unionByName(retractions)
        .select(*spec.columns, "sign")
    )
