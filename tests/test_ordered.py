import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import row_multiset, get_physical_plan
from touchline.operators.ordered import (
    as_of_join,
    running_max,
    nulls_last,
    build_ordered_groups,
    lag_struct,
    collect_recent,
    running_count,
    total,
    with_row_numbers,
    with_serial_ids,
)

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, None, "hot", "hot", "hot", "", "🏆", "￮"]),
        st.none() | st.integers(0, 3),
        st.integers(-5, 5),
    ),
    min_size=30,
    max_size=90,
)


@pytest.mark.parametrize("backwards", [False, True])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rows=ROWS_STRATEGY)
def test_running_aggregates_match_python_reference(spark, backwards, rows):
    rows = [(n, *row) for n, row in enumerate(rows)]
    expected = []
    sorted_rows = sorted(
        rows,
        key=lambda r: (repr(r[1]), r[2] is None, r[2] or 0, r[0]),
        reverse=backwards,
    )
    for _, group in groupby(sorted_rows, key=lambda r: r[1]):
        seen = []
        for row in group:
            previous = seen[0] if seen else None
            seen = [row[3], *seen]
            expected.append((*row, len(seen), sum(seen), max(seen), seen[:7], previous))

    value = F.col("value")
    df = spark.createDataFrame(rows, "id int, key string, rank int, value int")
    groups = build_ordered_groups(df, ["key"], [*nulls_last("rank"), "id"]).running(
        backwards=backwards,
        line=running_count(),
        sum=total(value),
        top=running_max(value),
        last=collect_recent(value, 7),
        before=lag_struct("value"),
    )
    assert row_multiset(
        groups.rows().withColumn("before", F.col("before.value"))
    ) == row_multiset(expected)


def test_skewed_group_is_split_across_tasks(spark):
    df = spark.range(30_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    groups = build_ordered_groups(df, ["key"], ["id"]).running(line=running_count())
    max_slice_size = (
        groups._rows.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 4000
    hot_key_df = groups.rows().where("key IS NULL")
    assert (
        hot_key_df.where("line != id / 3 + 1").isEmpty()
        and hot_key_df.count() == 10_000
    )


def test_chained_aggregates_on_skewed_group_scan_and_shuffle_input_once(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "id * 7 AS value", "'wide' AS note"
    )
    groups = (
        build_ordered_groups(df, ["key"], ["id"])
        .running(before=lag_struct("value"))
        .where(F.col("value") % 2 == 0)
    )
    result_df = groups.running(backwards=True, left=running_count()).rows()
    assert max(row.left for row in result_df.collect()) == 500
    final_plan_lines = (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].splitlines()
    )
    assert sum("Range (" in line for line in final_plan_lines) == 1
    assert (
        sum(
            "REPARTITION_BY_COL" in line and "ReusedExchange" not in line
            for line in final_plan_lines
        )
        == 1
    )


def test_unskewed_groups_use_single_window(spark):
    df = spark.range(3000).withColumn("key", F.col("id") % 500)
    plan = get_physical_plan(with_row_numbers(df, ["key"], ["id"]))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_unrepresentative_sample_does_not_change_result(spark):
    numbered_df = with_row_numbers(
        spark.range(500), [], ["id"], sample_from=spark.range(450, 900)
    )
    assert row_multiset(numbered_df) == row_multiset((n, n + 1) for n in range(500))
    assert (
        "SinglePartition"
        not in get_physical_plan(numbered_df).split("BroadcastExchange")[0]
    )


def test_serial_ids_start_after_last_id(spark):
    df = spark.range(40).selectExpr("-id AS arrival")
    numbered_df = with_serial_ids(df, ["arrival"], last_id=100)
    assert row_multiset(numbered_df) == row_multiset(
        (n - 39, 101 + n) for n in range(40)
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_latest_preceding_record(spark, strictly_before):
    rng = random.Random(3)
    timestamps = [
        None,
        *(datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=n) for n in range(6)),
    ]
    rows, history = (
        [
            (n, rng.choice([1, 1, 1, 2, 3, None]), rng.choice(timestamps))
            for n in range(size)
        ]
        for size in (120, 25)
    )

    def find_latest(key, time):
        candidates = [
            (t, n)
            for n, k, t in history
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(
            (e for e in candidates if not (strictly_before and e[0] == time)),
            default=(None, None),
        )[1]

    joined_df = as_of_join(
        spark.createDataFrame(rows, "id int, key int, time timestamp_ntz"),
        spark.createDataFrame(history, "entry int, key int, since timestamp_ntz"),
        ["key"],
        "time",
        ["since", "entry"],
        strictly_before,
    )
    assert row_multiset(joined_df.select("id", "latest.entry")) == row_multiset(
        (n, find_latest(k, t)) for n, k, t in rows
    )
