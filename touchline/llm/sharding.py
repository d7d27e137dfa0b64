"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Scaling from n to m
shards reassigns a fraction 1 - n/m of the keys, all of them to the new shards.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from touchline.operators.ordered import with_row_numbers

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key. Vectorized, with about ln(num_shards) iterations per key."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * np.uint64(_LCG_MULTIPLIER) + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        state = state[in_range]
        active_indices = active_indices[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def compute_shard_id(df: DataFrame, num_shards: int, key_col: str = "doc_id") -> Column:
    """Return the zero-based shard ID of each row in `df`.

    Integer keys are used directly, and other keys are hashed with XXH64 first. Equal keys map to the same
    shard, and null keys map to shard 0.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")

    def jump_hash_batch(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    is_integer = isinstance(df.select(key_col).schema[0].dataType, IntegralType)
    numeric_key = F.col(key_col).cast("bigint") if is_integer else F.xxhash64(key_col)
    return F.arrow_udf(jump_hash_batch, "int")(
        F.when(F.isnull(key_col), 0).otherwise(numeric_key)
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add `shard` and `slot`, the zero-based row number within the shard, sorted by `order` with nulls first.

    Rows that tie on `order`, such as duplicates, get consecutive slots in arbitrary order. Row numbers are
    computed in slices, so no single task has to process a whole shard.
    """
    sort_keys = {f"order_{i}": F.col(column) for i, column in enumerate(order)}
    packed_df = df.select(
        F.struct("*").alias("row"),
        compute_shard_id(df, num_shards, key_col).alias("shard"),
        *(column.alias(name) for name, column in sort_keys.items()),
    )
    numbered_df = with_row_numbers(packed_df, ["shard"], list(sort_keys))
    row_struct = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("line") - 1)
    )
    return numbered_df.select(row_struct.alias("row")).select("row.*")


def find_shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that are reassigned when the shard count changes, with their `shard` and `new_shard`."""
    shard_cols = {
        "shard": compute_shard_id(df, num_shards, key_col),
        "new_shard": compute_shard_id(df, new_num_shards, key_col),
    }
    return df.withColumns(shard_cols).where("shard != new_shard")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by `shard`. Large shards are split across multiple files."""
    sharded_df = df.withColumn("shard", compute_shard_id(df, num_shards, key_col))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
