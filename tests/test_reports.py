"""Check reports against hand-computed results for a small season, and verify their physical plans."""

from datetime import datetime

import pytest

from tests.support import row_multiset, create_df, get_physical_plan
from touchline.operators import form, games, quality, reports
from touchline.queries.catalog import get_all_queries
from touchline.schemas import COMPETITIONS, LIVE_EVENTS, MATCHES, STANDINGS, TEAMS


@pytest.fixture(scope="module")
def matches(spark):
    columns = [
        name for name in MATCHES.columns if name not in ("competition_id", "created_at")
    ]
    rows = [
        (1, 10, 20, 1, "FINISHED", datetime(2024, 8, 1), 2, 0, "HOME_TEAM"),
        (2, 30, 10, 2, "FINISHED", datetime(2024, 8, 8), 1, 1, "DRAW"),
        (3, 20, 30, 2, "FINISHED", datetime(2024, 8, 8), 0, 3, "AWAY_TEAM"),
        (4, 20, 10, None, "FINISHED", datetime(2024, 8, 15), 1, 0, "HOME_TEAM"),
        (5, 40, 10, 3, "FINISHED", datetime(2024, 8, 22), 1, None, None),
        (6, 10, 50, 4, "TIMED", datetime(2024, 9, 30), None, None, None),
    ]
    return create_df(spark, MATCHES, (dict(zip(columns, row)) for row in rows))


@pytest.fixture(scope="module")
def teams(spark):
    return create_df(
        spark, TEAMS, ({"id": n, "name": f"T{n}"} for n in (10, 20, 30, 40, 50))
    )


def test_team_stats_preserve_null_sums(matches):
    assert row_multiset(games.team_stats(matches)) == row_multiset(
        [
            (10, 4, 1, 1, 3, 3, 1, 0.25, 0.75),
            (20, 3, 1, 0, 1, 5, 1, 0.333, 0.33),
            (30, 2, 1, 1, 4, 1, 1, 0.5, 2.0),
            (40, 1, None, None, 1, None, 0, None, 1.0),
        ]
    )


def test_ratios_are_rounded_half_up(spark):
    rows = [
        {"id": n, "home_team_id": 1, "status": "FINISHED", "home_goals": int(n < 23)}
        for n in range(40)
    ]
    assert (
        games.team_stats(create_df(spark, MATCHES, rows))
        .where("team_id = 1")
        .first()
        .goals_per_game
        == 0.58
    )


def test_form_is_newest_first_and_breaks_date_ties_by_id(matches):
    assert row_multiset(form.team_form(matches)) == row_multiset(
        [(10, list("LLDW")), (20, list("WLL")), (30, list("WD")), (40, ["L"])]
    )


def test_null_win_rate_ranks_first(matches, teams):
    ranking = reports.top_teams(games.team_stats(matches), teams, count=3).collect()
    assert [(row.place, row.team) for row in ranking] == [
        (1, "T40"),
        (2, "T30"),
        (3, "T20"),
    ]


def test_goal_totals_exclude_partially_null_scores(matches):
    assert reports.total_goals(matches).first() == (8,)
    matchday_goals_df = reports.compute_goals_per_matchday(matches.repartition(3))
    assert matchday_goals_df.collect() == [(1, 2, 1), (2, 5, 2), (3, None, 1)]


def test_recent_match_count_excludes_cut_off_and_includes_future_dates(matches):
    assert quality.count_recent_matches(matches, datetime(2024, 8, 22)).first() == (2,)
    two_hours_earlier = datetime.fromisoformat("2024-08-22T00:00+02:00")
    assert quality.count_recent_matches(matches, two_hours_earlier).first() == (3,)


def test_league_table_uses_lowest_id_for_duplicate_competition_name(spark, teams):
    competitions_df = create_df(
        spark, COMPETITIONS, ({"id": n, "name": name} for n, name in enumerate("AAB"))
    )
    positions = [(0, 10, None), (0, 20, 1), (0, 99, 2), (1, 30, 1), (2, 40, 1)]
    standings_df = create_df(
        spark,
        STANDINGS,
        (
            {"id": n, "competition_id": c, "team_id": t, "position": p}
            for n, (c, t, p) in enumerate(positions)
        ),
    )
    league_table_df = reports.build_league_table(
        competitions_df, standings_df, teams, name="A"
    )
    assert row_multiset(league_table_df.select("line", "team")) == row_multiset(
        [(1, "T20"), (2, "T10")]
    )


def test_latest_events_are_ranked_by_arrival_order(spark):
    events = [
        {"id": n, "event_time": datetime(2000 if n == 51 else 2024, 1, 1)}
        for n in range(1, 52)
    ]
    latest = reports.latest_events(create_df(spark, LIVE_EVENTS, events)).collect()
    assert [row.id for row in latest] == list(range(51, 1, -1))


def test_counts_unique_and_not_null_violations(spark):
    teams_df = create_df(
        spark, TEAMS, ({"id": key} for key in (1, 1, 1, 2, 2, 3, None, None))
    )
    violations_df = quality.count_constraint_violations(
        {"teams": (TEAMS, teams_df)}
    ).where("violations > 0")
    assert row_multiset(violations_df.drop("table_name")) == row_multiset(
        [("id", "unique", 2), ("id", "not_null", 2), ("name", "not_null", 8)]
    )


@pytest.mark.parametrize(
    "name, scans, shuffles, expected",
    [
        ("team_games", 1, 0, "EqualTo(status,FINISHED)"),
        (
            "total_goals",
            1,
            1,
            "ReadSchema: struct<status:string,home_goals:int,away_goals:int>",
        ),
        ("team_stats", 1, 1, "partial_sum"),
        ("team_form", 1, 1, "5, Partial"),
        ("top_teams", 2, 1, "TakeOrderedAndProject"),
        ("top_teams_per_competition", 2, 2, "10, Partial"),
        ("latest_events", 1, 0, "TakeOrderedAndProject"),
        ("head_to_head", 1, 1, "partial_max"),
    ],
)
def test_plans_have_no_redundant_scans_or_shuffles(
    spark, sample_export, name, scans, shuffles, expected
):
    plan = get_physical_plan(get_all_queries()[name](spark, sample_export))
    assert (plan.count("FileScan"), plan.count(" Exchange ")) == (scans, shuffles)
    assert expected in plan


@pytest.mark.parametrize(
    "name", ["scan_payloads", "flatten_teams", "decode_events", "approx_event_delay"]
)
def test_json_is_parsed_once(spark, sample_export, name):
    assert (
        get_physical_plan(get_all_queries()[name](spark, sample_export)).count(
            "parseJson"
        )
        == 1
    )
