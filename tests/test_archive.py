from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import row_multiset, create_df, get_physical_plan
from touchline.plans.archive import (
    archive_events,
    get_archive_path,
    read_archive,
    list_superseded_editions,
)
from touchline.schemas import LIVE_EVENTS
from touchline.sources.tables import Table

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture
def log(spark, store):
    def append_events(times_by_id):
        rows = (
            {"id": event_id, "event_time": event_time}
            for event_id, event_time in times_by_id.items()
        )
        store.table(LIVE_EVENTS).append(create_df(spark, LIVE_EVENTS, rows))

    append_events(
        {1: datetime(2024, 5, 31, 23, 59, 59, 999999), 2: datetime(2024, 6, 1), 3: None}
    )
    assert set(archive_events(store)) == {MAY, JUNE, None}
    return append_events


def list_archive_files(store, pattern="*"):
    return set(Path(get_archive_path(store)).glob(f"{pattern}/*/*.parquet"))


def test_archive_is_idempotent(store, log):
    files_before = list_archive_files(store)
    assert archive_events(store) == []
    assert (
        list_archive_files(store) == files_before
        and list_superseded_editions(store) == []
    )
    assert row_multiset(read_archive(store).drop("event_month")) == row_multiset(
        store.read(LIVE_EVENTS)
    )


def test_late_event_rewrites_only_its_month_partition(store, log):
    june_files = list_archive_files(store, f"event_month={JUNE}")
    log({4: datetime(2024, 5, 2), 5: None})
    assert archive_events(store, [MAY]) == [MAY]
    assert row_multiset(
        read_archive(store).select("id", "event_month")
    ) == row_multiset([(1, MAY), (2, JUNE), (3, None), (4, MAY)])
    assert list_archive_files(store, f"event_month={JUNE}") == june_files
    assert [Path(path).parent.name for path in list_superseded_editions(store)] == [
        f"event_month={MAY}"
    ]
    assert archive_events(store) == [None]
    assert "DataFilters: []" in get_physical_plan(read_archive(store))


def test_interrupted_run_is_not_visible_to_readers(store, log, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    log({4: datetime(2024, 5, 2)})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", raise_interrupted)
        archive_events(store)
    assert read_archive(store).count() == 3
    archive_events(store)
    assert read_archive(store).count() == 4
