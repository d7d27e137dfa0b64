"""Check each query's result against its reference SQL."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_equals_sql, get_physical_plan
from touchline.queries.catalog import get_all_queries, get_reference_sql

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture
def inner_plans(spark, monkeypatch):
    """Capture the physical plan of every write and checkpoint, since a job's result only reads their output."""
    plans, dataframe_cls = [], type(spark.range(0))
    write = DataFrameWriter.parquet
    checkpoint = dataframe_cls.checkpoint

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    return plans


@pytest.mark.parametrize("name", WITH_SQL)
def test_result_matches_reference_sql(spark, export, inner_plans, name):
    result_df = QUERIES[name](spark, export)
    plan = "".join([*inner_plans, get_physical_plan(result_df)])
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_equals_sql(result_df, export, get_reference_sql(QUERIES[name]))


@pytest.mark.parametrize("name", [name for name in WITH_SQL if name != "daily_run"])
def test_result_matches_reference_sql_on_empty_tables(spark, empty_export, name):
    assert_equals_sql(
        QUERIES[name](spark, empty_export),
        empty_export,
        get_reference_sql(QUERIES[name]),
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_returns_no_rows_on_empty_tables(spark, empty_export, name):
    assert QUERIES[name](spark, empty_export).collect() == []


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table matches"):
        QUERIES["total_goals"](spark, str(tmp_path))
