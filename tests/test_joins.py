import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, get_physical_plan
from touchline.operators.joins import (
    skew_join,
    null_safe_semi_join,
    null_safe_anti_join,
)


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with default Spark planning, but with auto-broadcast off and 4 KB skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4KB")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4KB"
    )
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(cluster_like, how):
    skewed_df = cluster_like.range(60_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))

    def run_aggregation(joined_df):
        result_df = joined_df.groupBy("key").agg(F.sum(F.col("id") - F.col("first")))
        return row_multiset(result_df.collect()), "skew=true" in get_physical_plan(
            result_df
        )

    expected, baseline_is_split = run_aggregation(skewed_df.join(lookup_df, "key", how))
    assert run_aggregation(skew_join(skewed_df, lookup_df, ["key"], how)) == (
        expected,
        True,
    )
    assert not baseline_is_split


def test_skew_join_matches_int_to_bigint_keys_but_not_nulls(spark):
    left_df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2**40, "b"), (None, "c")], "key bigint, value string"
    )
    assert row_multiset(skew_join(left_df, lookup_df, ["key"], "left")) == row_multiset(
        [(1, "a"), (2, None), (None, None)]
    )


def test_null_safe_semi_and_anti_joins_match_null_keys(spark):
    left_df = spark.createDataFrame([(0,), (1,), (1,), (None,)], "key int")
    right_df = spark.createDataFrame([(1,), (None,)], "key int")
    assert row_multiset(
        null_safe_semi_join(left_df, right_df, ["key"])
    ) == row_multiset([(1,), (1,), (None,)])
    assert row_multiset(
        null_safe_anti_join(left_df, right_df, ["key"])
    ) == row_multiset([(0,)])
