from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.support import row_multiset
from touchline.operators.merge import DELETED
from touchline.schemas import TEAM_STATS, TableSpec, hash_bucket_sql
from touchline.session import (
    CHECKPOINT_DIR,
    checkpointed,
    run_concurrently,
    default_settings,
    discard_checkpoint,
    get_shared_dir,
    staging,
)
from touchline.sources import tables
from touchline.sources.folders import Folder
from touchline.sources.store import Store

NOTES = TableSpec("notes", {"id": "bigint", "text": "string"}, key=("id",))
PARTITIONED_NOTES = replace(NOTES, partition_by="id DIV 10", sort_by=("id",))


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(rows, NOTES.ddl)


def test_initial_rows_are_readable_and_persisted_on_first_write(spark, store, notes):
    table = store.table(NOTES, initial=notes((1, "a")))
    assert not table.exists() and row_multiset(table.read()) == row_multiset([(1, "a")])
    table.append(notes((2, "b")))
    assert row_multiset(Store(spark, store.root).read(NOTES)) == row_multiset(
        [(1, "a"), (2, "b")]
    )


def test_labelled_writes_are_idempotent(store, notes):
    table = store.table(NOTES)
    for label in ("batch-1", "batch-1", "batch-10", "batch-10", "", ""):
        table.append(notes((1, label)), label)
    assert row_multiset(table.read()) == row_multiset(
        [(1, "batch-1"), (1, "batch-10"), (1, ""), (1, "")]
    )


def test_last_label_is_tracked_per_writer(store, notes):
    for label in ("one-1", "other-1", "one-1"):
        store.table(NOTES).append(notes((1, label)), label)
    assert store.read(NOTES).count() == 2


@pytest.mark.parametrize("partition_by", ["", hash_bucket_sql("id")])
def test_upserts_replace_and_delete_by_key_including_null(store, notes, partition_by):
    table = store.table(replace(NOTES, partition_by=partition_by))
    table.upsert(notes((1, "a"), (2, "b"), (3, "c"), (None, "n")))
    snapshot_df = table.read()
    table.upsert(notes((1, "A"), (None, "N"), (4, "d")))
    table.upsert(
        notes((1, None), (2, "gone"), (4, "gone")).selectExpr(
            "*", f"text <=> 'gone' AS {DELETED}"
        )
    )
    assert row_multiset(table.read()) == row_multiset(
        [(1, None), (3, "c"), (None, "N")]
    )
    assert snapshot_df.count() == 4
    with pytest.raises(ValueError, match="cannot be followed"):
        table.read_stream()


def test_failed_write_leaves_table_unchanged(store, notes):
    table = store.table(NOTES)
    table.replace(notes((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(table.read().selectExpr("id", "raise_error('disk full') AS text"))
    assert row_multiset(table.read()) == row_multiset([(1, "a")])


def test_upsert_rewrites_only_affected_partitions_and_deletes_only_own_files(
    store, notes, monkeypatch
):
    monkeypatch.setattr(tables, "GRACE_WRITES", 1)
    store.table(PARTITIONED_NOTES).replace(
        notes((0, "from an earlier run"), (10, "untouched"))
    )
    table = store.table(PARTITIONED_NOTES)
    for n in range(1, 5):
        table.upsert(notes((n, "new")))
    assert table.read().count() == 6

    def parse_partition_dirs(paths):
        return {(int(Path(path).parent.name), Path(path).name) for path in paths}

    assert parse_partition_dirs(
        Path(file).parent for file in table.read().inputFiles()
    ) == {(1, "part=1"), (5, "part=0")}
    retained = {(1, "part=0"), (1, "part=1"), (4, "part=0"), (5, "part=0")}
    assert parse_partition_dirs(Path(store.root).glob("notes/*/*/part=*")) == retained
    superseded = [
        path.split("/00000/")[1] for path in store.superseded(PARTITIONED_NOTES)
    ]
    assert superseded == ["00000001/part=0", "00000002", "00000003", "00000004"]


def test_append_compacts_only_partitions_exceeding_max_parts(store, notes, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = store.table(PARTITIONED_NOTES, initial=notes((10, "untouched")))
    for n in range(5):
        table.append(notes((n, "new")))
    assert table.state().partitions == {"0": [4, 5], "1": [1]}
    assert row_multiset(table.read(["0"])) == row_multiset((n, "new") for n in range(5))


def test_write_lists_only_latest_thousand_parts(store, notes, monkeypatch):
    table = store.table(NOTES)
    table.append(notes((1, "a")))
    with monkeypatch.context() as patch:
        patch.setattr(table, "state", lambda: tables.TableState(version=1999))
        table.replace(notes((2, "b")))
    listed, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed.append(Path(folder.path).name) or list_names(folder),
    )
    table.append(notes((3, "c")))
    assert set(listed) == {"notes", "00002"} and row_multiset(
        table.read()
    ) == row_multiset([(2, "b"), (3, "c")])


def test_sql_binds_parameters_and_treats_unwritten_tables_as_empty(store, notes):
    store.table(NOTES).replace(notes((1, "it's"), (2, "b")))
    assert row_multiset(
        store.sql("SELECT id FROM notes WHERE text = :t", {"t": "it's"}, [NOTES])
    ) == row_multiset([(1,)])
    unwritten_df = store.sql("SELECT * FROM team_stats_agg")
    assert (
        unwritten_df.dtypes == list(TEAM_STATS.columns.items())
        and unwritten_df.isEmpty()
    )
    with pytest.raises(AnalysisException):
        store.sql("SELECT no_such_column FROM teams")


def test_staging_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    with staging(spark) as stage:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in stage(spark.range(3)).inputFiles()
        ]
        assert files and all(
            file.exists() and file.is_relative_to(shared_dir) for file in files
        )
    assert shared_dir.exists() and not any(file.exists() for file in files)


def test_discard_checkpoint_deletes_files(spark):
    shared_dir = Path(get_shared_dir(spark))
    existing_dirs = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = checkpointed(spark.range(3))
    [checkpoint_path] = set(shared_dir.glob("*/rdd-*")) - existing_dirs
    discard_checkpoint(checkpointed_df)
    assert not checkpoint_path.exists()


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_preserve_session_config_and_revert_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.touchline.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
        assert spark.conf.get("spark.touchline.test") == "on"
    assert spark.conf.get("spark.touchline.test", None) is None


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
