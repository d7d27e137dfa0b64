"""Home win, draw and away win probabilities from multinomial logistic regression."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null, sum_or_zero
from touchline.functions.events import GOAL, RED_CARD, is_event_type
from touchline.functions.matches import (
    AWAY,
    DRAW_POINTS,
    HOME,
    OUTCOMES,
    SEASON_START_MONTH,
    WIN_POINTS,
    select_by_side,
    has_outcome,
    has_two_teams,
    is_finished,
    month_start,
    season_year,
)
from touchline.functions.times import timestamp_literal
from touchline.operators.events import count_events_per_match
from touchline.operators.games import explode_match_sides
from touchline.session import checkpointed

PROBABILITY_COLUMNS = ("p_home", "p_draw", "p_away")
HALF_TIME_MINUTE = 45

# Pseudo-count of goalless draws; shrinks the strength of teams with few games towards 0.
PRIOR_GAMES = 8

# Total weight of the synthetic training rows, which have zero-valued features and uniform outcomes.
# This prior prevents overfitting on a short history and keeps every probability above 0.
PRIOR_MATCHES = 120

# Epsilon added to each outcome's odds relative to the most likely one, so no probability rounds to 0 or 1.
_UPSET_ODDS = 1e-12

_STRENGTH_FEATURES = ("strength_gap", "mismatch")


def with_strength_gap(
    fixtures: DataFrame, matches: DataFrame, is_training: Column
) -> DataFrame:
    """Add `strength_gap` (home strength minus away strength) and its absolute value, `mismatch`.

    Strength is a team's mean goal margin in `matches` before the fixture's month, adjusted for the home
    advantage in the training data. This prevents leakage of the fixture's own or later results and limits the
    window to one row per month. Margins are asinh-transformed to dampen the effect of large wins.
    """
    dated_matches = matches.where(has_two_teams() & all_not_null("match_date"))
    goal_margin = F.asinh(F.col("home_goals").cast("bigint") - F.col("away_goals"))
    dated_matches = dated_matches.withColumn(
        "home_margin", F.when(is_finished(), goal_margin)
    )
    home_advantage = (
        dated_matches.where(is_training).agg(F.avg("home_margin")).first()[0] or 0.0
    )

    venue_sign = F.when(
        all_not_null("home_margin"), select_by_side(F.lit(1), F.lit(-1))
    )
    adjusted_margin = F.sum(venue_sign * F.col("home_margin")) - home_advantage * F.sum(
        venue_sign
    )
    history_window = (
        Window.partitionBy("team_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    strength = F.sum("margin").over(history_window) / (
        F.sum("games").over(history_window) + PRIOR_GAMES
    )
    strengths = (
        explode_match_sides(dated_matches)
        .groupBy("team_id", month_start("match_date").alias("month"))
        .agg(F.count(venue_sign).alias("games"), adjusted_margin.alias("margin"))
        .select("team_id", "month", strength)
    )
    enriched = fixtures.withColumn("month", month_start("match_date"))
    for side in ("home", "away"):
        team_column = f"{side}_team_id"
        strength_column = f"{side}_strength"
        enriched = enriched.join(
            strengths.toDF(team_column, "month", strength_column),
            [team_column, "month"],
            "left",
        )
    gap = F.coalesce("home_strength", F.lit(0.0)) - F.coalesce(
        "away_strength", F.lit(0.0)
    )
    return enriched.select(
        *fixtures.columns, gap.alias("strength_gap"), F.abs(gap).alias("mismatch")
    )


def with_outcome_probabilities(
    examples: DataFrame, features: Sequence[str], is_training: Column
) -> DataFrame:
    """Fit a model of `winner` on training rows with an outcome, and add `PROBABILITY_COLUMNS` to all rows."""
    label = F.array_position(F.lit(list(OUTCOMES)), F.col("winner")) - 1
    train_df = examples.where(is_training & has_outcome()).select(
        label.alias("label"), *features, F.lit(1).alias("n")
    )
    prior_df = examples.sparkSession.range(len(OUTCOMES), numPartitions=1).select(
        "id", *(F.lit(0.0) for _ in features), F.lit(PRIOR_MATCHES // len(OUTCOMES))
    )
    reg_param = PRIOR_MATCHES / len(OUTCOMES) / (train_df.count() + PRIOR_MATCHES)
    regression = LogisticRegression(
        family="multinomial", weightCol="n", regParam=reg_param, tol=1e-4
    )
    model = regression.fit(
        train_df.union(prior_df).withColumn(
            "features", array_to_vector(F.array(*features))
        )
    )

    logits = [
        sum(w * F.col(name) for w, name in zip(weights, features)) + intercept
        for weights, intercept in zip(
            model.coefficientMatrix.toArray().tolist(),
            model.interceptVector.toArray().tolist(),
        )
    ]
    odds = {
        name: F.exp(F.col(name) - F.greatest(*PROBABILITY_COLUMNS)) + _UPSET_ODDS
        for name in PROBABILITY_COLUMNS
    }
    probabilities = {
        name: F.col(name) / sum(map(F.col, PROBABILITY_COLUMNS))
        for name in PROBABILITY_COLUMNS
    }
    return (
        examples.withColumns(dict(zip(PROBABILITY_COLUMNS, logits)))
        .withColumns(odds)
        .withColumns(probabilities)
    )


def _with_prematch_probabilities(
    matches: DataFrame, train_before: datetime
) -> DataFrame:
    fixtures = matches.where(has_two_teams() & all_not_null("match_date")).select(
        "id",
        "competition_id",
        "home_team_id",
        "away_team_id",
        "match_date",
        "status",
        "winner",
    )
    is_training = F.col("match_date") < timestamp_literal(train_before)
    examples = checkpointed(with_strength_gap(fixtures, matches, is_training))
    return with_outcome_probabilities(examples, _STRENGTH_FEATURES, is_training)


def match_outcome_chances(matches: DataFrame, train_before: datetime) -> DataFrame:
    """Predict outcome probabilities for matches on or after `train_before`, training on earlier matches."""
    return (
        _with_prematch_probabilities(matches, train_before)
        .where(F.col("match_date") >= timestamp_literal(train_before))
        .select(F.col("id").alias("match_id"), *PROBABILITY_COLUMNS)
    )


def half_time_chances(
    events: DataFrame, matches: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict outcome probabilities at half time for decided matches on or after `train_before`.

    Only matches covered by the feed are included. Features come from first-half goals and red cards
    and from pre-match team strength.
    """
    is_home = F.col("side") == HOME
    is_away = F.col("side") == AWAY
    first_half_counts = count_events_per_match(
        events,
        is_event_type(GOAL, RED_CARD) & (F.col("minute") <= HALF_TIME_MINUTE),
        home_goals=is_home & is_event_type(GOAL),
        away_goals=is_away & is_event_type(GOAL),
        home_reds=is_home & is_event_type(RED_CARD),
        away_reds=is_away & is_event_type(RED_CARD),
    )
    covered_matches = (
        matches.where(has_outcome() & all_not_null("match_date"))
        .select("id", "home_team_id", "away_team_id", "match_date", "status", "winner")
        .join(first_half_counts, "id")
    )
    lead = F.col("home_goals") - F.col("away_goals")
    features = {
        "lead": lead,
        "margin": F.abs(lead),
        "extra_players": F.col("away_reds") - F.col("home_reds"),
    }
    is_training = F.col("match_date") < timestamp_literal(train_before)
    examples = checkpointed(
        with_strength_gap(covered_matches, matches, is_training).withColumns(
            {"half_time_lead": lead, **features}
        )
    )
    return (
        with_outcome_probabilities(examples, [*features, "strength_gap"], is_training)
        .where(~is_training)
        .select(F.col("id").alias("match_id"), "half_time_lead", *PROBABILITY_COLUMNS)
    )


def season_points_forecast(matches: DataFrame, as_of: datetime) -> DataFrame:
    """Forecast each team's final points for the season in progress at `as_of`, using only earlier results.

    The forecast is the points so far plus the expected points of every remaining fixture, discounted by
    the share of past fixtures that have no outcome.
    """
    is_past = F.col("match_date") < timestamp_literal(as_of)
    season = as_of.year - (as_of.month < SEASON_START_MONTH)
    matches_as_of = matches.where(season_year() <= season).withColumn(
        "status", F.when(is_past, F.col("status"))
    )
    fixtures = (
        _with_prematch_probabilities(matches_as_of, as_of)
        .where((season_year() == season) & all_not_null("competition_id"))
        .withColumns({"home_goals": F.lit(None), "away_goals": F.lit(None)})
    )
    points_so_far = sum_or_zero(F.when(is_finished(), F.col("points")))
    decided_rate = (
        fixtures.where(is_past)
        .agg((F.count_if(has_outcome()) + 1) / (F.count("*") + 1))
        .first()[0]
    )
    expected_points = decided_rate * (
        WIN_POINTS * select_by_side("p_home", "p_away") + DRAW_POINTS * F.col("p_draw")
    )
    return (
        explode_match_sides(fixtures)
        .groupBy("competition_id", "team_id")
        .agg(
            points_so_far.alias("points_so_far"),
            F.count_if(~is_past).alias("games_left"),
            (points_so_far + sum_or_zero(F.when(~is_past, expected_points))).alias(
                "forecast_points"
            ),
        )
    )
