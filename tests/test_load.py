import json
import os
import random
from datetime import datetime, timedelta

import pytest

from tests.support import row_multiset, create_df, run_sql
from touchline.operators.games import team_stats
from touchline.operators.merge import get_changed_rows
from touchline.plans import daily
from touchline.plans.load import (
    LOADED_TABLES,
    ChangeCounts,
    ResponseLoader,
    RejectedInputError,
    load_responses,
    write_match_changes,
)
from touchline.plans.refresh import refresh_derived, update_team_stats
from touchline.queries import jobs
from touchline.schemas import (
    COMPETITIONS,
    LOADED_RESPONSES,
    MATCHES,
    REJECTED_RECORDS,
    RESPONSES,
    STANDINGS,
    TEAM_FORM,
    TEAM_STATS,
    TEAMS,
    TRACKED_COMPETITIONS,
)
from touchline.sources.responses import read_responses, read_tracked
from touchline.sources.store import Store
from touchline.sources.tables import Table

AS_OF = datetime(2025, 3, 17, 6)
NO_WAIT = timedelta(0)


def match(match_id, home=10, away=20, **extra_fields):
    return {
        "id": match_id,
        "homeTeam": {"id": home},
        "awayTeam": {"id": away},
        **extra_fields,
    }


def make_standing_entry(team_id, position):
    counters = (
        "playedGames",
        "won",
        "draw",
        "lost",
        "goalsFor",
        "goalsAgainst",
        "goalDifference",
        "points",
    )
    return {"team": {"id": team_id}, "position": position, **dict.fromkeys(counters, 0)}


def make_finished_match(match_id, home, away, winner="HOME_TEAM", status="FINISHED"):
    teams = {"home_team_id": home, "away_team_id": away}
    return {
        "id": match_id,
        **teams,
        "status": status,
        "home_goals": 1,
        "away_goals": 0,
        "winner": winner,
    }


def save(root, response_id, sync_id, kind, body, code="PL"):
    path = root / kind / f"sync_id={sync_id}" / f"code={code}" / f"{response_id}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body if isinstance(body, str) else json.dumps(body, indent=2))
    os.utime(path, (86400 * sync_id, 86400 * sync_id))


def test_loads_two_syncs_from_response_files(spark, store, tmp_path):
    root = tmp_path / "saved responses"
    tracked_df = read_tracked(spark)
    standing_entries = [make_standing_entry(10, 1), make_standing_entry(20, 2)]
    save(
        root,
        1,
        1,
        "competition",
        {"id": 5, "name": "ignored", "area": {"name": "Ardia"}},
    )
    teams = [
        {"id": 10, "name": "A", "shortName": "a", "tla": "AAA"},
        {"id": "10", "name": "B", "shortName": "b", "tla": "BBB"},
        {"id": 20, "name": "C"},
        {"id": 30},
    ]
    save(root, 2, 1, "teams", {"teams": teams})
    scheduled_match = match(
        6, status="TIMED", utcDate="2024-09-30T18:00:00Z", score=None
    )
    save(
        root,
        3,
        1,
        "matches",
        {"matches": [scheduled_match, match(7, away=30), match(8, away=None)]},
    )
    standing_blocks = [
        {"type": "HOME", "table": standing_entries},
        {"type": "TOTAL", "table": standing_entries},
    ]
    save(root, 4, 1, "standings", {"standings": standing_blocks})
    save(root, 5, 2, "competition", {"id": 5})
    assert load_responses(store, read_responses(spark, str(root)), tracked_df)[
        "matches"
    ] == ChangeCounts(2, 0)

    # The rest of the second sync arrives after its competition response has been loaded.
    score = {"winner": "HOME_TEAM", "fullTime": {"home": 2, "away": 1}}
    rescheduled_match = match(
        6, status="FINISHED", utcDate="2024-10-05T18:00:00Z", score=score
    )
    save(root, 6, 2, "teams", {"teams": [{"id": 10, "name": "D", "shortName": "d"}]})
    save(root, 7, 2, "matches", {"matches": [rescheduled_match]})
    save(
        root,
        8,
        2,
        "standings",
        {"season": {"startDate": "2023-08-11"}, "standings": standing_blocks},
    )
    save(root, 9, 2, "matches", '{"matches": [')
    save(root, 10, 2, "scorers", "{}")
    assert load_responses(store, read_responses(spark, str(root)), tracked_df) == {
        "competitions": ChangeCounts(0, 0),
        "teams": ChangeCounts(0, 1),
        "matches": ChangeCounts(0, 1),
        "standings": ChangeCounts(2, 0),
    }

    assert row_multiset(store.read(COMPETITIONS)) == row_multiset(
        [(5, "Premier League", "PL", None, datetime(1970, 1, 2))]
    )
    assert row_multiset(
        store.read(TEAMS).select("id", "name", "short_name", "tla")
    ) == row_multiset([(10, "D", "a", None), (20, "C", None, None)])
    matches_df = store.read(MATCHES).select(
        "id", "competition_id", "status", "match_date", "home_goals"
    )
    assert row_multiset(matches_df) == row_multiset(
        [(6, 5, "FINISHED", datetime(2024, 9, 30, 18), 2), (8, 5, None, None, None)]
    )
    assert row_multiset(
        store.read(STANDINGS).select("id", "team_id", "season_year")
    ) == row_multiset([(1, 10, 2024), (2, 20, 2024), (3, 10, 2023), (4, 20, 2023)])
    rejects = {row.response_id: row for row in store.read(REJECTED_RECORDS).collect()}
    assert {
        response_id: (row.element_index, row.reason)
        for response_id, row in rejects.items()
    } == {
        2: (3, "missing_key"),
        3: (1, "unknown_team"),
        9: (None, "bad_json"),
        10: (None, "untracked"),
    }
    assert json.loads(rejects[3].json_text) == match(7, away=30)
    assert rejects[9].json_text == '{"matches": ['


@pytest.fixture
def land(spark, store, tmp_path):
    """Provide a function that saves and loads responses for one sync, returning standings, matches and rejects."""
    responses_by_id = {
        1: ("competition", {"id": 7}),
        2: ("teams", {"teams": [{"id": 1, "name": "A"}]}),
        3: ("matches", {"matches": [match(9, 1, 2)]}),
        4: (
            "standings",
            {
                "standings": [
                    {
                        "type": "TOTAL",
                        "table": [make_standing_entry(1, 1), make_standing_entry(2, 2)],
                    }
                ]
            },
        ),
        5: ("teams", {"teams": [{"id": 2, "name": "B"}]}),
        6: ("competition", {"id": 8}),
    }

    def save_and_load(*response_ids, code="PL", tracked="true"):
        for response_id in response_ids:
            save(
                tmp_path / "saved", response_id, 1, *responses_by_id[response_id], code
            )
        load_responses(
            store,
            read_responses(spark, str(tmp_path / "saved")),
            read_tracked(spark).where(tracked),
        )
        return (
            sorted(
                store.read(STANDINGS)
                .select("id", "competition_id", "team_id")
                .collect()
            ),
            store.read(MATCHES).select("id", "competition_id").collect(),
            sorted(
                store.read(REJECTED_RECORDS)
                .select("response_id", "element_index", "reason")
                .collect()
            ),
        )

    return save_and_load


def test_late_responses_complete_loaded_sync_without_duplicates(land):
    assert land(1, 2, 3, 4) == (
        [(1, 7, 1)],
        [],
        [(3, 0, "unknown_team"), (4, 1, "unknown_team")],
    )
    assert land(5) == land(6) == ([(1, 7, 1), (2, 7, 2)], [(9, 7)], [])


def test_rejects_are_reprocessed_when_competition_response_arrives_late(land):
    assert land(2, 3, 4, 5) == (
        [],
        [],
        [(3, 0, "no_competition"), (4, 0, "no_competition"), (4, 1, "no_competition")],
    )
    assert land(1) == ([(1, 7, 1), (2, 7, 2)], [(9, 7)], [])
    # Another competition code reuses a file name, and the first code is no longer tracked when the sync is replayed.
    expected_standings = [(1, 7, 1), (2, 7, 2), (3, 8, 1), (4, 8, 2)]
    assert land(4, 6, code="SA", tracked="code = 'SA'") == (
        expected_standings,
        [(9, 7)],
        [],
    )


def test_strict_load_writes_nothing_if_any_record_is_invalid(spark, store, tmp_path):
    save(
        tmp_path,
        1,
        1,
        "teams",
        {"teams": [{"id": 1, "name": "A"}, {"id": "one", "name": "B"}]},
    )
    with pytest.raises(RejectedInputError, match="bad_value"):
        load_responses(
            store,
            read_responses(spark, str(tmp_path)),
            read_tracked(spark),
            strict=True,
        )
    assert not any(store.table(spec).exists() for spec in LOADED_TABLES)


@pytest.fixture
def odd_inputs(spark, odd):
    return [
        create_df(spark, spec, odd[spec.name])
        for spec in (RESPONSES, TRACKED_COMPETITIONS)
    ]


def assert_fully_loaded(store, export):
    assert row_multiset(store.read(COMPETITIONS)) == row_multiset(
        run_sql(export, jobs.UPSERT_COMPETITIONS_SQL)
    )
    assert row_multiset(store.read(TEAMS)) == row_multiset(
        run_sql(export, jobs.UPSERT_TEAMS_SQL)
    )
    assert row_multiset(store.read(MATCHES)) == row_multiset(
        run_sql(export, jobs.UPSERT_MATCHES_SQL)
    )
    snapshots = run_sql(export, jobs.APPEND_STANDINGS_SQL).drop_columns("stored_id")
    assert row_multiset(
        store.read(STANDINGS).select(*snapshots.column_names)
    ) == row_multiset(snapshots)
    assert store.read(STANDINGS).select("id").dropna().distinct().count() == len(
        snapshots
    )
    rejects = run_sql(export, jobs.PAYLOAD_REJECTS_SQL)
    assert row_multiset(
        store.read(REJECTED_RECORDS).select(*rejects.column_names).dropna()
    ) == row_multiset(rejects)


@pytest.mark.parametrize("step", ["upsert_teams", "upsert_matches", "mark_loaded"])
def test_interrupted_load_recovers_on_next_run(
    spark, tmp_path, odd_export, odd_inputs, monkeypatch, step
):
    def raise_interrupted(_):
        raise InterruptedError

    store = Store.from_export(spark, tmp_path, odd_export)
    responses_df, tracked_df = odd_inputs
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResponseLoader, step, raise_interrupted)
        load_responses(store, responses_df.where("sync_id < 12"), tracked_df)
    assert all(store.read(spec).count() for spec in LOADED_TABLES)

    load_responses(store, responses_df, tracked_df)
    assert_fully_loaded(Store(spark, tmp_path), odd_export)


def test_incremental_load_is_idempotent_and_matches_full_load(
    spark, tmp_path, odd_export, odd_inputs
):
    store = Store.from_export(spark, tmp_path, odd_export)
    responses_df, tracked_df = odd_inputs
    for sync_id in (10, 11, 12):
        load_responses(store, responses_df.where(f"sync_id <= {sync_id}"), tracked_df)
        update_team_stats(store)
        assert row_multiset(store.read(TEAM_STATS)) == row_multiset(
            team_stats(store.read(MATCHES))
        )
    versions = [store.table(spec).state().version for spec in LOADED_TABLES]
    assert set(load_responses(store, responses_df, tracked_df).values()) == {
        ChangeCounts()
    }
    assert [store.table(spec).state().version for spec in LOADED_TABLES] == versions
    assert_fully_loaded(store, odd_export)


def test_out_of_order_sync_does_not_overwrite_newer_data(
    spark, tmp_path, odd_export, odd_inputs
):
    store = Store.from_export(spark, tmp_path, odd_export)
    responses_df, tracked_df = odd_inputs
    load_responses(store, responses_df.where("sync_id != 11"), tracked_df)
    load_responses(store, responses_df, tracked_df)
    result_columns = ["id", *MATCHES.updatable]
    expected = run_sql(odd_export, jobs.UPSERT_MATCHES_SQL).select(result_columns)
    assert row_multiset(store.read(MATCHES).select(result_columns)) == row_multiset(
        expected
    )
    assert store.read(STANDINGS).count() == len(
        run_sql(odd_export, jobs.APPEND_STANDINGS_SQL)
    )
    assert store.read(LOADED_RESPONSES).count() == responses_df.count()


def test_update_team_stats_inserts_updates_and_deletes_rows(spark, store):
    matches_table = store.table(MATCHES)
    matches_table.replace(
        create_df(
            spark,
            MATCHES,
            [
                make_finished_match(1, 1, 2),
                make_finished_match(2, 3, None),
                make_finished_match(3, 7, 8),
            ],
        )
    )
    refresh_derived(store)
    changed_matches = [
        make_finished_match(1, 1, 2, "DRAW"),
        make_finished_match(2, 3, None, status="AWARDED"),
        make_finished_match(4, 1, 4),
    ]
    matches_table.upsert(create_df(spark, MATCHES, changed_matches))
    assert row_multiset(
        update_team_stats(store).select("team_id", "change")
    ) == row_multiset(
        [(1, "update"), (2, "update"), (3, "delete"), (None, "delete"), (4, "insert")]
    )
    assert update_team_stats(store).isEmpty()
    assert row_multiset(store.read(TEAM_STATS)) == row_multiset(
        team_stats(matches_table.read())
    )


def test_incremental_stats_over_25_syncs_do_not_scan_matches_table(
    spark, store, monkeypatch
):
    rng = random.Random(8)
    team_ids = [None, *range(9)]
    store.table(MATCHES).replace(
        create_df(spark, MATCHES, [make_finished_match(100, 1, 2)])
    )
    refresh_derived(store)
    tables_read, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *args: tables_read.append(table.spec)
        or original_read(table, *args),
    )
    for sync_id in range(1, 26):
        incoming = [
            make_finished_match(
                match_id,
                *rng.choices(team_ids, k=2),
                rng.choice(["HOME_TEAM", "DRAW", None]),
            )
            | {
                "status": rng.choice(["FINISHED", "FINISHED", "AWARDED"]),
                "home_goals": rng.choice([0, 3, None]),
            }
            for match_id in rng.sample(range(10), 4)
        ]
        changes_df = get_changed_rows(
            store.read(MATCHES), create_df(spark, MATCHES, incoming), MATCHES, ["id"]
        )
        write_match_changes(store, spark.createDataFrame(changes_df.toArrow()))
        if sync_id in (1, 2, 24, 25):
            tables_read.clear()
            update_team_stats(store)
            assert MATCHES not in tables_read
            assert row_multiset(store.read(TEAM_STATS)) == row_multiset(
                team_stats(store.read(MATCHES))
            )


def test_refresh_overwrites_previous_results(spark, store):
    store.table(MATCHES).replace(
        create_df(spark, MATCHES, [make_finished_match(1, 1, 2)])
    )
    refresh_derived(store)
    store.table(MATCHES).replace(
        create_df(spark, MATCHES, [make_finished_match(n, 3, 4) for n in range(3)])
    )
    with pytest.raises(ValueError, match="at least 1"):
        refresh_derived(store, form_length=0)
    refresh_derived(store, form_length=2)
    assert row_multiset(store.read(TEAM_STATS).select("team_id")) == row_multiset(
        [(3,), (4,)]
    )
    assert row_multiset(store.read(TEAM_FORM)) == row_multiset(
        [(3, ["W", "W"]), (4, ["L", "L"])]
    )


def test_quality_gate_requires_team_stats_but_not_recent_matches(spark, store):
    store.table(MATCHES).replace(
        create_df(spark, MATCHES, [make_finished_match(1, 1, 2)])
    )
    with pytest.raises(daily.QualityGateError):
        daily.pass_quality_gate(store, AS_OF)
    refresh_derived(store)
    assert daily.pass_quality_gate(store, AS_OF) == daily.QualityGateMetrics(
        recent_matches=0, teams_computed=2
    )


@pytest.mark.parametrize("failures, reaches_gate", [(3, True), (4, False)])
def test_daily_job_retries_stage_three_times_before_failing(
    store, monkeypatch, failures, reaches_gate
):
    calls = []

    def flaky_refresh(*_):
        calls.append("refresh")
        if calls.count("refresh") <= failures:
            raise OSError("storage is unavailable")

    monkeypatch.setattr(daily, "load_responses", lambda *_: calls.append("load"))
    monkeypatch.setattr(daily, "refresh_derived", flaky_refresh)
    monkeypatch.setattr(daily, "pass_quality_gate", lambda *_: calls.append("gate"))
    if reaches_gate:
        daily.run_daily(store, None, None, AS_OF, retry_delay=NO_WAIT)
    else:
        with pytest.raises(OSError):
            daily.run_daily(store, None, None, AS_OF, retry_delay=NO_WAIT)
    assert calls == ["load", *["refresh"] * 4, *["gate"] * reaches_gate]
