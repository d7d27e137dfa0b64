import shutil

import pytest

from tests.support import assert_equals_sql, read_rows
from touchline.cli import main
from touchline.plans.live_page import LIVE_FEED
from touchline.queries.catalog import get_all_queries
from touchline.queries.standings import STANDINGS_HISTORY_SQL
from touchline.queries.streams import STREAM_SCOREBOARD_SQL
from touchline.queries.teams import HEAD_TO_HEAD_SQL
from touchline.schemas import (
    FEED_COVERAGE,
    LIVE_EVENTS,
    MATCHES,
    RESPONSES,
    STANDINGS_HISTORY,
    TRACKED_COMPETITIONS,
)
from touchline.sources.exports import get_export_path
from touchline.streaming.live import SCOREBOARD
from touchline.streaming.results import LIVE_TEAM_FORM, MATCH_RESULTS


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_batch_report_and_sql_commands_after_daily_job(run, store, odd_export):
    store_args = ("--store", store.root)
    input_args = ("--responses", get_export_path(odd_export, RESPONSES))
    input_args += ("--tracked", get_export_path(odd_export, TRACKED_COMPETITIONS))
    assert "teams_computed=" in run(
        "daily", *store_args, "--start-from", odd_export, *input_args, "--retries", 0
    )
    assert "matches: 0 inserted, 0 changed" in run("load", *store_args, *input_args)
    assert "0 teams changed" in run("update-stats", *store_args)
    assert "total_goals" in run("report", "overview", *store_args)
    assert "New League" in run("report", "standings", *store_args)
    assert "|pts" in run("report", "standings", "--competition", "Cup", *store_args)
    assert "win_rate" in run("report", "teams", *store_args)
    assert "|50 " in run(
        "sql",
        "SELECT id FROM competitions WHERE code = :code",
        "--param",
        "code=NEW",
        *store_args,
    )
    run("refresh", *store_args, "--form-length", 3)
    assert len(run("superseded", *store_args).splitlines()) == 2


def test_publishes_and_consumes_events_between_stores(
    run, store, sample_export, tmp_path
):
    store_args = ("--store", store.root)
    topic_args = ("--topic", tmp_path / "topic")
    for _ in range(2):
        run(
            "publish-events",
            "--store",
            tmp_path / "origin",
            "--data",
            sample_export,
            *topic_args,
        )
    run("consume", *store_args, *topic_args, "--from-earliest")
    run("follow", "live_feed", *store_args)
    run("coverage", *store_args)
    assert (
        50
        < store.read(LIVE_EVENTS).count()
        <= len(read_rows(sample_export, LIVE_EVENTS))
    )
    assert (
        store.read(LIVE_FEED).count() == 50 and not store.read(FEED_COVERAGE).isEmpty()
    )
    assert "|50 " in run("sql", "SELECT sum(events) FROM live_feed_types", *store_args)
    assert "SUBSTITUTION" in run("report", "live", *store_args)
    assert (
        run("archive", *store_args)
        != "0 months written\n"
        == run("archive", *store_args)
    )
    assert "1-15" in run("query", "event_minute_profile", "--data", store.root)


def test_follow_builds_view_from_exported_event_log(run, store, odd_export):
    run("follow", "scoreboard", "--store", store.root, "--start-from", odd_export)
    assert_equals_sql(
        store.read(SCOREBOARD).drop("first_day"), odd_export, STREAM_SCOREBOARD_SQL
    )


def test_live_feed_is_populated_before_first_message(
    run, store, odd, odd_export, tmp_path
):
    run(
        "live",
        "--store",
        store.root,
        "--start-from",
        odd_export,
        "--topic",
        tmp_path / "topic",
    )
    latest_ids = sorted(row["id"] for row in odd[LIVE_EVENTS.name])[-50:]
    assert sorted(row.id for row in store.read(LIVE_FEED).collect()) == latest_ids


def test_follow_results_ingests_response_files(run, store, tmp_path):
    partition_dir = tmp_path / "responses" / "matches" / "sync_id=1" / "code=A+B"
    partition_dir.mkdir(parents=True)
    match_json = (
        '{"id": 4, "homeTeam": {"id": 1}, "awayTeam": {"id": 2}, "status": "IN_PLAY"}'
    )
    (partition_dir / "page.json").write_text(f'{{"matches": [{match_json}]}}')
    (tmp_path / "tracked.csv").write_text('code,name\nA+B,"Cup, ""Old"""\n')
    input_args = (
        "--responses",
        tmp_path / "responses",
        "--tracked",
        tmp_path / "tracked.csv",
    )
    run("follow-results", "--store", store.root, *input_args)
    assert store.read(MATCH_RESULTS).select("id", "status").collect() == [
        (4, "IN_PLAY")
    ]


def test_follow_form_and_history_commands(run, store, odd_export, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(get_export_path(odd_export, MATCHES), tmp_path / "landing")
    run(
        "follow-form",
        "--store",
        store.root,
        "--matches",
        tmp_path / "landing",
        "--form-length",
        2,
    )
    assert {len(row.last_5_form) for row in store.read(LIVE_TEAM_FORM).collect()} == {2}
    run("history", "--store", store.root, "--start-from", odd_export)
    assert_equals_sql(store.read(STANDINGS_HISTORY), odd_export, STANDINGS_HISTORY_SQL)


def test_failed_quality_gate_returns_nonzero_exit_code(store, capsys):
    assert main(["gate", "--store", store.root]) == 1
    assert "team_stats_agg has no rows" in capsys.readouterr().err


def test_query_writes_result_to_parquet(spark, run, odd_export, tmp_path):
    run("query", "head_to_head", "--data", odd_export, "--output", tmp_path / "result")
    assert_equals_sql(
        spark.read.parquet(str(tmp_path / "result")), odd_export, HEAD_TO_HEAD_SQL
    )


def test_lists_all_queries_with_descriptions(run):
    lines = [line.split(maxsplit=1) for line in run("queries").splitlines()]
    assert [name for name, _ in lines] == list(get_all_queries())
    assert all(description.endswith(".") for _, description in lines)
