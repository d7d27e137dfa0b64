from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pytest

from tests.support import create_df, get_physical_plan
from touchline.operators.games import team_stats
from touchline.plans.pages import standings_page
from touchline.schemas import COMPETITIONS, MATCHES, STANDINGS, TEAMS
from touchline.session import default_settings
from touchline.sources.lookups import (
    read_competition_matches,
    read_competition_standings,
    read_matches_between,
)


def match(match_id, competition_id, *date_parts, **extra_fields):
    match_date = datetime(*date_parts) if date_parts else None
    return {
        "id": match_id,
        "competition_id": competition_id,
        "match_date": match_date,
        **extra_fields,
    }


def ids(df):
    return sorted(row.id for row in df.collect())


def get_scanned_partitions(df, spec):
    files = (Path(file) for file in df.inputFiles() if f"/{spec.name}/" in file)
    return {(int(file.parent.parent.name), file.parent.name) for file in files}


@pytest.fixture
def loaded_twice(spark, store):
    first_batch = [
        match(1, 7, 2024, 1, 31, 23),
        match(2, 8, 2024, 2, 1),
        match(3, 7, 2024, 3, 1),
        match(4, None),
    ]
    store.table(MATCHES).replace(create_df(spark, MATCHES, first_batch))
    second_batch = [match(2, 8, 2024, 2, 1, status="FINISHED"), match(5, 7, 2024, 2, 9)]
    store.table(MATCHES).upsert(create_df(spark, MATCHES, second_batch))
    for first_id in (0, 100):
        snapshot = (
            {"id": first_id + n, "competition_id": n or None, "team_id": 1}
            for n in range(12)
        )
        store.table(STANDINGS).append(create_df(spark, STANDINGS, snapshot))
    return store


def test_upsert_rewrites_only_affected_partition_and_adds_no_shuffle_on_read(
    spark, loaded_twice
):
    matches_df = loaded_twice.read(MATCHES)
    unchanged_partitions = {
        (1, "part=2024-01-01"),
        (1, "part=2024-03-01"),
        (1, "part=none"),
    }
    assert get_scanned_partitions(matches_df, MATCHES) == {
        *unchanged_partitions,
        (2, "part=2024-02-01"),
    }
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_physical_plan(team_stats(matches_df)).count("Exchange") == 1


def test_filters_matches_by_date_and_competition(loaded_twice):
    february_df = read_matches_between(
        loaded_twice, datetime(2024, 2, 1), datetime(2024, 2, 9)
    )
    assert ids(february_df) == [2] and get_scanned_partitions(february_df, MATCHES) == {
        (2, "part=2024-02-01")
    }
    non_utc_start = datetime(2024, 2, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert ids(read_matches_between(loaded_twice, non_utc_start)) == [1, 2, 3, 5]
    assert (
        ids(read_matches_between(loaded_twice, datetime(2030, 1, 1, tzinfo=UTC))) == []
    )
    competition_matches_df = read_competition_matches(loaded_twice, 7)
    assert ids(competition_matches_df) == [
        1,
        3,
        5,
    ] and "EqualTo(competition_id,7)" in get_physical_plan(competition_matches_df)
    assert ids(read_competition_matches(loaded_twice, None)) == [4]


def test_standings_page_scans_single_bucket(spark, loaded_twice):
    assert ids(read_competition_standings(loaded_twice, None)) == [0, 100]
    loaded_twice.table(COMPETITIONS).replace(
        create_df(spark, COMPETITIONS, [{"id": n, "name": "Cup"} for n in (7, 8)])
    )
    loaded_twice.table(TEAMS).replace(
        create_df(spark, TEAMS, [{"id": 1, "name": "Alder"}])
    )
    page_df = standings_page(loaded_twice, "Cup")["Cup"]
    assert [row.standing_id for row in page_df.collect()] == [7, 107]
    assert (
        len(get_scanned_partitions(page_df, STANDINGS))
        == 2
        < len(get_scanned_partitions(loaded_twice.read(STANDINGS), STANDINGS))
    )
    assert standings_page(loaded_twice, "Unknown")["Unknown"].isEmpty()
