"""Predictions and team profiles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.models import goals, outcomes, profiles
from touchline.queries.workspace import Workspace

# By default, models train on matches before the 2024 season, and the forecast is made midway
# through the 2023 season, whose final results are known.
TRAIN_BEFORE = datetime(2024, 7, 1)
MID_SEASON = datetime(2024, 1, 1)


def similar_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's five nearest neighbours by win rate, scoring and clean sheets."""
    return profiles.similar_teams(Workspace(spark, data_dir).matches)


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each team to one of five clusters by win rate, scoring and clean sheets."""
    return profiles.team_style_clusters(Workspace(spark, data_dir).matches)


def match_outcome_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict pre-match outcome probabilities for matches after the training period."""
    return outcomes.match_outcome_chances(
        Workspace(spark, data_dir).matches, train_before
    )


def expected_goals_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each side's expected goals for matches after the training period."""
    return goals.expected_goals(Workspace(spark, data_dir).matches, train_before)


def half_time_win_probability(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict half-time outcome probabilities for matches with feed coverage after the training period."""
    workspace = Workspace(spark, data_dir)
    return outcomes.half_time_chances(workspace.events, workspace.matches, train_before)


def season_points_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = MID_SEASON
) -> DataFrame:
    """Forecast each team's expected end-of-season points from the `as_of` date."""
    return outcomes.season_points_forecast(Workspace(spark, data_dir).matches, as_of)
