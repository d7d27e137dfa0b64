"""Check the iterative jobs against single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import row_multiset, create_df, read_rows
from touchline.operators import graph
from touchline.operators import ratings as rating_operators
from touchline.queries import ratings
from touchline.schemas import MATCHES, TEAMS
from touchline.session import checkpointed

HOME_SCORE = {"HOME_TEAM": 1.0, "DRAW": 0.5, "AWAY_TEAM": 0.0}


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_SHARD", 3)


def read_team_games(export):
    """Return (team, opponent, score, date) for both sides of each finished match with a known outcome."""
    games = []
    for match in read_rows(export, MATCHES):
        home = match["home_team_id"]
        away = match["away_team_id"]
        score = HOME_SCORE.get(match["winner"])
        if (
            match["status"] == "FINISHED"
            and None not in (home, away, score)
            and home != away
        ):
            games += [
                (home, away, score, match["match_date"]),
                (away, home, 1 - score, match["match_date"]),
            ]
    return games


def count_by_team(games, target_score):
    return Counter(team for team, _, score, _ in games if score == target_score)


def test_elo_ratings_match_reference(spark, export):
    games_by_month = defaultdict(list)
    for team, opponent, score, match_date in read_team_games(export):
        if match_date:
            games_by_month[match_date.date().replace(day=1)].append(
                (team, opponent, score)
            )
    rating, expected = defaultdict(lambda: 1500.0), {}
    for month in sorted(games_by_month):
        residuals = defaultdict(list)
        for team, opponent, score in games_by_month[month]:
            residuals[team].append(
                score - 1 / (1 + 10 ** ((rating[opponent] - rating[team]) / 400))
            )
        for team, values in residuals.items():
            rating[team] += 20 * sum(values)
            expected[team, month, len(values)] = rating[team]

    rows = ratings.elo_ratings(spark, export).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: row.rating for row in rows} == pytest.approx(expected, rel=1e-12)


def test_win_pagerank_matches_reference(spark, export):
    games = read_team_games(export)
    wins = count_by_team(games, 1)
    losses = count_by_team(games, 0)
    teams = {*wins, *losses}
    ranks = dict.fromkeys(teams, 1 / len(teams))
    for _ in range(20):
        contributions = dict.fromkeys(
            teams, sum(ranks[team] for team in teams if not losses[team]) / len(teams)
        )
        for winner, loser, score, _ in games:
            if score == 1:
                contributions[winner] += ranks[loser] / losses[loser]
        ranks = {team: 0.15 / len(teams) + 0.85 * contributions[team] for team in teams}

    actual = {
        row[:3]: row.score for row in ratings.win_graph_rank(spark, export).collect()
    }
    assert actual == pytest.approx(
        {(t, wins[t], losses[t]): ranks[t] for t in teams}, rel=1e-12
    )


def test_pagerank_recovers_from_executor_loss(spark, odd, monkeypatch):
    matches_df = create_df(spark, MATCHES, odd["matches"])
    expected = row_multiset(rating_operators.compute_win_pagerank(matches_df, steps=3))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def checkpoint_and_lose_executor(df):
        checkpointed_df = checkpointed(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    monkeypatch.setattr(rating_operators, "checkpointed", checkpoint_and_lose_executor)
    assert (
        row_multiset(rating_operators.compute_win_pagerank(matches_df, steps=3))
        == expected
    )


def test_colley_ratings_match_reference(spark, export):
    games = read_team_games(export)
    played = Counter(team for team, *_ in games)
    wins = count_by_team(games, 1)
    losses = count_by_team(games, 0)
    teams = list(played)
    colley_matrix = np.diag([2.0 + played[team] for team in teams])
    for team, opponent, _, _ in games:
        colley_matrix[teams.index(team), teams.index(opponent)] -= 1
    solution = np.linalg.solve(
        colley_matrix, [1 + (wins[team] - losses[team]) / 2 for team in teams]
    )

    actual = {
        row[:4]: row.rating
        for row in ratings.schedule_adjusted_win_rate(spark, export).collect()
    }
    expected = {
        (t, played[t], wins[t], losses[t]): rating for t, rating in zip(teams, solution)
    }
    assert actual == pytest.approx(expected, abs=1e-5)


def reference_team_components(matches, teams):
    components = {team["id"]: frozenset([team["id"]]) for team in teams}
    for match in matches:
        home = match["home_team_id"]
        away = match["away_team_id"]
        if match["status"] == "FINISHED" and home in components and away in components:
            merged = components[home] | components[away]
            components.update(dict.fromkeys(merged, merged))
    return [(team, min(members), len(members)) for team, members in components.items()]


def test_connected_components_match_reference(spark, export):
    expected = reference_team_components(
        read_rows(export, MATCHES), read_rows(export, TEAMS)
    )
    assert row_multiset(ratings.connected_team_groups(spark, export)) == row_multiset(
        expected
    )


def test_long_chain_splits_into_components_at_unknown_team(spark):
    ids = random.Random(5).sample(range(-1000, 1000), 300)
    matches = [
        {"home_team_id": a, "away_team_id": b, "status": "FINISHED"}
        for a, b in zip(ids, ids[1:-1])
    ]
    teams = [{"id": team_id} for team_id in ids if team_id != ids[200]]
    result_df = graph.find_connected_team_groups(
        create_df(spark, MATCHES, matches), create_df(spark, TEAMS, teams)
    )
    assert row_multiset(result_df) == row_multiset(
        reference_team_components(matches, teams)
    )
