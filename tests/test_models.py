"""Model tests: accuracy on held-out matches and absence of data leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from math import dist, isfinite, log
from statistics import fmean

import numpy as np
import pytest

from tests.support import create_df, read_rows
from touchline.functions.matches import OUTCOMES
from touchline.models import goals, outcomes, profiles
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.queries import models
from touchline.queries.models import MID_SEASON, TRAIN_BEFORE
from touchline.schemas import EVENT_VALUE_COLUMNS, LIVE_EVENTS, MATCHES


def has_two_teams(match):
    return len({match["home_team_id"], match["away_team_id"]} - {None}) == 2


def has_outcome(match):
    return match["status"] == "FINISHED" and match["winner"] in OUTCOMES


def has_score(match):
    return match["status"] == "FINISHED" and None not in (
        match["home_goals"],
        match["away_goals"],
    )


def split_train_test(matches):
    dated = [match for match in matches if match["match_date"]]
    train = [match for match in dated if match["match_date"] < TRAIN_BEFORE]
    return train, [match for match in dated if match["match_date"] >= TRAIN_BEFORE]


def index_by_match_id(predictions_df, test):
    rows = predictions_df.collect()
    assert sorted(row.match_id for row in rows) == sorted(match["id"] for match in test)
    return {row.match_id: row for row in rows}


def relative_log_loss(predictions, train, test):
    assert all(
        min(row[-3:]) > 0 and sum(row[-3:]) == pytest.approx(1)
        for row in predictions.values()
    )
    outcome_counts = Counter(match["winner"] for match in train if has_outcome(match))
    labelled = [match for match in test if has_outcome(match)]
    log_likelihood = sum(
        log(predictions[m["id"]][OUTCOMES.index(m["winner"]) - 3]) for m in labelled
    )
    return log_likelihood / sum(
        log(outcome_counts[m["winner"]] / outcome_counts.total()) for m in labelled
    )


# Results in odd_export are random, so there the model only has to score every match without overfitting.
@pytest.mark.parametrize(
    "tables, limit", [("larger_export", 0.97), ("odd_export", 1.1)]
)
def test_outcome_probabilities_beat_base_rates(spark, request, tables, limit):
    export = request.getfixturevalue(tables)
    train, test = split_train_test(filter(has_two_teams, read_rows(export, MATCHES)))
    assert (
        relative_log_loss(
            index_by_match_id(models.match_outcome_model(spark, export), test),
            train,
            test,
        )
        < limit
    )


@pytest.mark.parametrize(
    "tables, limit", [("larger_export", 0.9), ("odd_export", float("inf"))]
)
def test_half_time_probabilities_beat_base_rates(spark, request, tables, limit):
    export = request.getfixturevalue(tables)
    leads = defaultdict(int)
    distinct_events = {
        tuple(map(event.get, EVENT_VALUE_COLUMNS))
        for event in read_rows(export, LIVE_EVENTS)
    }
    for match_id, home, away, event_type, team, minute, _ in distinct_events:
        is_first_half_goal = (
            event_type == "GOAL" and None not in (team, minute) and minute <= 45
        )
        leads[match_id] += is_first_half_goal * (
            1 if team == home else -1 if team == away else 0
        )
    train, test = split_train_test(
        m for m in read_rows(export, MATCHES) if has_outcome(m) and m["id"] in leads
    )

    predictions = index_by_match_id(
        models.half_time_win_probability(spark, export), test
    )
    assert all(row.half_time_lead == leads[key] for key, row in predictions.items())
    assert relative_log_loss(predictions, train, test) < limit


@pytest.mark.parametrize(
    "tables, limit", [("larger_export", 0.95), ("odd_export", 1.1)]
)
def test_expected_goals_beat_mean_baseline(spark, request, tables, limit):
    export = request.getfixturevalue(tables)
    train, test = split_train_test(filter(has_two_teams, read_rows(export, MATCHES)))
    predictions = index_by_match_id(models.expected_goals_model(spark, export), test)
    assert all(
        isfinite(value) and value > 0
        for row in predictions.values()
        for value in row[1:]
    )

    model_sse = baseline_sse = 0
    for column in ("home_goals", "away_goals"):
        mean_goals = fmean(match[column] for match in train if has_score(match))
        for match in filter(has_score, test):
            model_sse += (
                match[column] - predictions[match["id"]][f"expected_{column}"]
            ) ** 2
            baseline_sse += (match[column] - mean_goals) ** 2
    assert model_sse / baseline_sse < limit


@pytest.mark.parametrize("tables, limit", [("larger_export", 0.9), ("odd_export", 1.2)])
def test_season_forecast_beats_mean_points_baseline(spark, request, tables, limit):
    export = request.getfixturevalue(tables)
    seasons = defaultdict(lambda: ([], []))
    for match in filter(has_two_teams, read_rows(export, MATCHES)):
        kickoff = match["match_date"]
        if (
            match["competition_id"] is not None
            and kickoff
            and datetime(2023, 7, 1) <= kickoff < TRAIN_BEFORE
        ):
            for side in ("home", "away"):
                points = {f"{side.upper()}_TEAM": 3, "DRAW": 1}.get(
                    match["winner"], 0
                ) * has_outcome(match)
                seasons[match["competition_id"], match[f"{side}_team_id"]][
                    kickoff >= MID_SEASON
                ].append(points)

    rows = models.season_points_forecast(spark, export).collect()
    assert sorted(row[:2] for row in rows) == sorted(seasons)
    mean_points = fmean(points for played, _ in seasons.values() for points in played)
    model_sse = baseline_sse = 0
    for row in rows:
        played, remaining = seasons[row[:2]]
        assert (row.points_so_far, row.games_left) == (sum(played), len(remaining))
        assert sum(played) <= row.forecast_points <= sum(played) + 3 * len(remaining)
        model_sse += (row.forecast_points - sum(played + remaining)) ** 2
        baseline_sse += (mean_points * len(remaining) - sum(remaining)) ** 2
    assert model_sse / baseline_sse < limit


def with_altered_results(matches, since, **overrides):
    altered = {
        "status": "FINISHED",
        "home_goals": 0,
        "away_goals": 9,
        "winner": "AWAY_TEAM",
        **overrides,
    }
    return [
        {**m, **altered} if m["match_date"] and m["match_date"] >= since else m
        for m in matches
    ]


def assert_same_predictions(left, right, keys=None):
    left, right = (
        sorted(r for r in df.collect() if keys is None or r[0] in keys)
        for df in (left, right)
    )
    assert left and np.allclose(left, right, rtol=0, atol=1e-9)


@pytest.mark.parametrize(
    "predict, cut_off",
    [
        (goals.expected_goals, TRAIN_BEFORE),
        (outcomes.season_points_forecast, MID_SEASON),
    ],
)
def test_predictions_ignore_results_after_cut_off(spark, odd, predict, cut_off):
    variants = (odd["matches"], with_altered_results(odd["matches"], cut_off))
    assert_same_predictions(
        *(predict(create_df(spark, MATCHES, rows), cut_off) for rows in variants)
    )


def test_outcome_probabilities_ignore_own_and_future_results(spark, odd):
    cut_off = datetime(2025, 2, 17, 6)
    ids_up_to_cut_off = {
        m["id"]
        for m in odd["matches"]
        if m["match_date"] and m["match_date"] <= cut_off
    }
    variants = (odd["matches"], with_altered_results(odd["matches"], cut_off))
    predictions = (
        outcomes.match_outcome_chances(create_df(spark, MATCHES, rows), TRAIN_BEFORE)
        for rows in variants
    )
    assert_same_predictions(*predictions, keys=ids_up_to_cut_off)


def test_half_time_probabilities_ignore_second_half_events(spark, odd):
    first_half = [
        e for e in odd["live_events"] if e["minute"] is not None and e["minute"] <= 45
    ]
    other_events = [e for e in odd["live_events"] if e not in first_half]
    variants = (
        first_half + other_events,
        first_half + [{**event, "event_type": "GOAL"} for event in other_events],
    )
    matches_df = create_df(spark, MATCHES, odd["matches"])
    assert_same_predictions(
        *(
            outcomes.half_time_chances(
                create_df(spark, LIVE_EVENTS, v), matches_df, TRAIN_BEFORE
            )
            for v in variants
        )
    )


def test_expected_goals_increase_with_goals_scored(spark):
    def predict_home_goals(score):
        teams = {"home_team_id": 1, "away_team_id": 2}
        played = {"id": 1, **teams, "status": "FINISHED", "match_date": MID_SEASON}
        played |= {"home_goals": score, "away_goals": 0}
        matches_df = create_df(
            spark, MATCHES, [played, {"id": 2, **teams, "match_date": TRAIN_BEFORE}]
        )
        return (
            goals.expected_goals(matches_df, TRAIN_BEFORE).first().expected_home_goals
        )

    assert 0 < predict_home_goals(-99) < predict_home_goals(20) < predict_home_goals(31)


def test_half_time_win_probability_is_monotonic_in_lead_and_red_cards(spark):
    train_cases = [
        (1, 0, "HOME_TEAM"),
        (-1, 0, "AWAY_TEAM"),
        (0, 0, "DRAW"),
        (0, 1, "AWAY_TEAM"),
    ] * 20
    test_cases = [
        (4, 0, "DRAW"),
        (6, 0, "DRAW"),
        (2000, 0, "DRAW"),
        (0, 1, "DRAW"),
        (0, 2, "DRAW"),
    ]
    matches, events = [], []
    for n, (lead, reds, winner) in enumerate(test_cases + train_cases):
        kickoff = TRAIN_BEFORE if n < len(test_cases) else MID_SEASON
        matches.append(
            {"id": n, "status": "FINISHED", "winner": winner, "match_date": kickoff}
        )
        specs = [
            ("SUBSTITUTION", "H"),
            *[("GOAL", "H" if lead > 0 else "A")] * abs(lead),
            *[("RED_CARD", "H")] * reds,
        ]
        for i, (event_type, team) in enumerate(specs):
            fields = {
                "event_type": event_type,
                "team": team,
                "minute": 9,
                "event_time": kickoff.replace(microsecond=i),
            }
            events.append(
                {
                    "id": len(events),
                    "match_id": n,
                    "home_team": "H",
                    "away_team": "A",
                    **fields,
                }
            )
    events_df = create_df(spark, LIVE_EVENTS, events)
    predictions_df = outcomes.half_time_chances(
        events_df, create_df(spark, MATCHES, matches), TRAIN_BEFORE
    )
    p_lead_4, p_lead_6, p_lead_2000, p_one_red, p_two_reds = (
        row.p_home for row in sorted(predictions_df.collect())
    )
    assert 0 < p_two_reds < p_one_red < p_lead_4 < p_lead_6 < p_lead_2000 < 1


def test_outcome_probabilities_are_uniform_without_history(spark):
    match = {"id": 1, "home_team_id": 1, "away_team_id": 2, "match_date": TRAIN_BEFORE}
    prediction = outcomes.match_outcome_chances(
        create_df(spark, MATCHES, [match]), TRAIN_BEFORE
    ).first()
    assert prediction[1:] == pytest.approx([1 / 3] * 3)


def reference_team_profiles(export):
    """Return each team's win rate, goals per game and clean sheet rate, both raw and scaled to unit variance."""
    games = defaultdict(list)
    for m in read_rows(export, MATCHES):
        if has_two_teams(m) and has_outcome(m) and has_score(m):
            for side, opponent_side in [("home", "away"), ("away", "home")]:
                won = m["winner"] == f"{side.upper()}_TEAM"
                games[m[f"{side}_team_id"]].append(
                    (won, m[f"{side}_goals"], m[f"{opponent_side}_goals"] == 0)
                )
    features = {
        team: np.mean(rows, axis=0) for team, rows in games.items() if len(rows) >= 10
    }
    stddev = np.std(list(features.values()), axis=0)
    return features, {team: values / stddev for team, values in features.items()}


def assert_nearest_neighbours(rows, points, k):
    actual = defaultdict(list)
    for key, rank, neighbour, distance in sorted(rows):
        assert neighbour != key and distance == pytest.approx(
            dist(points[key], points[neighbour])
        )
        actual[key].append((rank, neighbour, distance))
    assert actual.keys() == points.keys()
    for key, point in points.items():
        expected = sorted(
            dist(point, other)
            for other_key, other in points.items()
            if other_key != key
        )[:k]
        ranks, neighbours, distances = zip(*actual[key])
        assert ranks == tuple(range(1, len(expected) + 1)) and len(
            set(neighbours)
        ) == len(expected)
        assert distances == pytest.approx(expected)


def test_similar_teams_are_nearest_neighbours(spark, export):
    assert_nearest_neighbours(
        models.similar_teams(spark, export).collect(),
        reference_team_profiles(export)[1],
        5,
    )


@pytest.mark.parametrize("size", [3, 400])
def test_nearest_neighbours_with_duplicates_dense_cluster_and_outliers(spark, size):
    rng = random.Random(4)
    stddevs = (rng.choice([0, 0, 0.01, 0.01, 1, 1, 30]) for _ in range(size))
    points = {
        n: (rng.gauss(1, stddev), rng.gauss(-2, stddev))
        for n, stddev in enumerate(stddevs)
    }
    points_df = spark.createDataFrame(
        [(n, *point) for n, point in points.items()], "id int, x double, y double"
    )
    assert_nearest_neighbours(
        find_nearest_neighbours(points_df, "id", ["x", "y"], 5).collect(), points, 5
    )


@pytest.mark.parametrize("tables", ["sample_export", "larger_export", "odd_export"])
def test_clustering_converges_with_low_inertia(spark, request, tables):
    export = request.getfixturevalue(tables)
    features, scaled = reference_team_profiles(export)
    rows = models.team_style_clusters(spark, export).collect()
    assert sorted(row.team_id for row in rows) == sorted(features)
    assert all(row[1:4] == pytest.approx(features[row.team_id]) for row in rows)

    points = np.array([scaled[row.team_id] for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 5])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, kinds):
    draw = {"status": "FINISHED", "winner": "DRAW"}
    scores = [*range(1, kinds), *[kinds] * 200]
    matches = [
        {
            **draw,
            "home_team_id": 2 * n,
            "away_team_id": 2 * n + 1,
            "home_goals": score,
            "away_goals": score,
        }
        for n, score in enumerate(scores)
    ]
    clustered_df = profiles.team_style_clusters(
        create_df(spark, MATCHES, matches), min_games=1
    )
    assert {row.cluster for row in clustered_df.collect()} == set(range(kinds))
