"""Expected goals from each team's attack and defence factors (Maher, 1982)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null, sum_or_zero
from touchline.functions.matches import select_by_side, has_two_teams, is_finished
from touchline.functions.times import timestamp_literal
from touchline.operators.games import explode_match_sides
from touchline.operators.joins import skew_join
from touchline.session import checkpointed

# Pseudo-count of goals at the average rate; shrinks the factors of teams with few games towards 1.
PRIOR_GOALS = 12.0


def _add_prior(goals: Column, prior: float) -> Column:
    """Add `prior` to a goal total. If invalid scores make the total negative, the result decays towards 0."""
    return F.when(goals >= 0, goals + prior).otherwise(prior**2 / (prior - goals))


def _with_team_factors(
    df: DataFrame, factors: DataFrame, team_column: str, prefix: str
) -> DataFrame:
    """Join attack and defence factors on `team_column`, defaulting to 1.0 (average) for unseen teams."""
    factor_columns = [f"{prefix}_attack", f"{prefix}_defence"]
    return skew_join(
        df, factors.toDF(team_column, *factor_columns), [team_column], "left"
    ).fillna(1.0, factor_columns)


def expected_goals(matches: DataFrame, train_before: datetime) -> DataFrame:
    """Predict home and away goals for matches on or after `train_before`, training on earlier scores.

    A side's expected goals are the product of the venue average, its attack factor and the opponent's
    defence factor. The factors are fitted in two passes: the first assumes average opponents, and the
    second adjusts for opponent strength using the first-pass estimates.
    """
    fixtures = matches.where(has_two_teams())
    is_training = F.col("match_date") < timestamp_literal(train_before)
    training_matches = fixtures.where(
        is_training & is_finished() & all_not_null("home_goals", "away_goals")
    )

    def smoothed_mean(goals_column: str) -> Column:
        return _add_prior(sum_or_zero(goals_column), 1.0) / (F.count("*") + 1)

    def fit_factor(goals_column: str, expected: Column) -> Column:
        return _add_prior(F.sum(goals_column), PRIOR_GOALS) / (
            F.sum(expected) + PRIOR_GOALS
        )

    home_avg, away_avg = map(
        F.lit,
        training_matches.agg(
            smoothed_mean("home_goals"), smoothed_mean("away_goals")
        ).first(),
    )
    pairings = (
        explode_match_sides(training_matches)
        .groupBy("team_id", "opponent_id")
        .agg(
            F.sum("scored").alias("scored"),
            F.sum("conceded").alias("conceded"),
            F.sum(select_by_side(home_avg, away_avg)).alias("usual_for"),
            F.sum(select_by_side(away_avg, home_avg)).alias("usual_against"),
        )
    )
    base_for = F.col("usual_for")
    base_against = F.col("usual_against")
    first_pass = pairings.groupBy("team_id").agg(
        fit_factor("scored", base_for), fit_factor("conceded", base_against)
    )
    factors = checkpointed(
        _with_team_factors(pairings, first_pass, "opponent_id", "opponent")
        .groupBy("team_id")
        .agg(
            fit_factor("scored", base_for * F.col("opponent_defence")),
            fit_factor("conceded", base_against * F.col("opponent_attack")),
        )
    )
    upcoming_matches = _with_team_factors(
        fixtures.where(~is_training), factors, "home_team_id", "home"
    )
    return _with_team_factors(upcoming_matches, factors, "away_team_id", "away").select(
        F.col("id").alias("match_id"),
        (home_avg * F.col("home_attack") * F.col("away_defence")).alias(
            "expected_home_goals"
        ),
        (away_avg * F.col("away_attack") * F.col("home_defence")).alias(
            "expected_away_goals"
        ),
    )
