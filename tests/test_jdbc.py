"""Test the JDBC connector against embedded Derby, which ships with Spark and needs no server."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import row_multiset, create_df
from touchline.plans.database import import_tables, publish_derived
from touchline.plans.refresh import refresh_derived
from touchline.schemas import MATCHES, STANDINGS, TEAM_FORM, TEAM_STATS
from touchline.session import default_settings
from touchline.sources.jdbc import SETTINGS_PREFIX, Database


@pytest.fixture
def database(tmp_path):
    return Database(f"jdbc:derby:memory:{tmp_path.name};create=true", connections=4)


def test_round_trip_preserves_data_across_partition_counts_and_bounds(
    spark, odd, database
):
    matches_df = create_df(
        spark,
        MATCHES,
        [*odd["matches"], {"id": -(2**62), "status": "FINISHED "}, {"id": None}],
    )
    database.replace(matches_df, "matches")
    for connections, bounds in [
        (1, None),
        (7, None),
        (4, (0, 10)),
        (3, (2**41, 2**40)),
    ]:
        actual_df = Database(database.url, connections=connections).read(
            spark, "matches", bounds=bounds
        )
        assert actual_df.dtypes == matches_df.dtypes
        assert row_multiset(actual_df) == row_multiset(matches_df)


def test_read_partitions_are_balanced_with_skewed_ids(spark, database):
    database.replace(
        spark.range(2000).selectExpr("if(id < 3, id * 1000000000000, 500 + id) AS id"),
        "ids",
    )
    partition_sizes = (
        database.read(spark, "ids").groupBy(F.spark_partition_id()).count().collect()
    )
    assert len(partition_sizes) == 4 and all(
        400 <= row["count"] <= 600 for row in partition_sizes
    )


def test_replace_overwrites_all_existing_rows(spark, database):
    for df in (spark.range(10), spark.range(20, 23), spark.range(0)):
        database.replace(df, "ids")
        assert row_multiset(database.read(spark, "ids")) == row_multiset(df)


def test_task_retry_leaves_no_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database.replace(spark.range(5), "ids")
    assert database.read(spark, "ids").count() == 5


def test_import_refresh_and_publish(spark, odd, store, database):
    database.replace(create_df(spark, MATCHES, odd["matches"]), "matches")
    database.replace(
        create_df(spark, STANDINGS, odd["standings"]).drop("sync_id", "response_id"),
        "standings",
    )
    import_tables(database, store, [MATCHES, STANDINGS])
    refresh_derived(store)
    publish_derived(store, database)
    assert row_multiset(store.read(STANDINGS)) == row_multiset(
        create_df(spark, STANDINGS, odd["standings"])
    )
    assert row_multiset(
        database.read(spark, TEAM_STATS.name, "team_id")
    ) == row_multiset(store.read(TEAM_STATS))
    assert row_multiset(
        database.read(spark, TEAM_FORM.name, "team_id")
    ) == row_multiset(
        (row.team_id, ",".join(row.last_5_form))
        for row in store.read(TEAM_FORM).collect()
    )


def test_settings_load_from_session_and_repr_hides_password(spark):
    assert Database.from_session(spark) is None
    # These are dummy credentials for the test.
    jdbc_options = {
        "url": "jdbc:example://db",
        "password": "made-up",
        "connections": "2",
    }
    with default_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in jdbc_options.items()}
    ):
        database = Database.from_session(spark)
    assert database == Database("jdbc:example://db", {"password": "made-up"}, 2)
    assert "made-up" not in repr(database)
