"""Form and streak metrics computed over each team's games in chronological order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null
from touchline.functions.matches import has_two_teams
from touchline.operators.games import (
    explode_match_sides,
    get_played_games,
    get_team_results,
)
from touchline.operators.ordered import (
    as_of_join,
    running_max,
    build_ordered_groups,
    collect_recent,
    running_count,
)

FORM_LENGTH = 5

# Oldest first, with null dates first. If a team plays itself, 'AWAY' sorts before 'HOME'.
GAME_ORDER = ("match_date", "match_id", "side")


def validate_form_length(length: int) -> None:
    if length < 1:
        raise ValueError(f"form length must be at least 1, not {length}")


def collect_latest_results(results: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Collect each team's latest `length` rows from `get_team_results` into a `games` array, newest first.

    Spark applies the rank limit before the shuffle, so few rows are shuffled even for teams with many games.
    """
    validate_form_length(length)
    recency_window = Window.partitionBy("team_id").orderBy(*map(F.desc, GAME_ORDER))
    games = F.sort_array(F.collect_list(F.struct(*GAME_ORDER, "result")), asc=False)
    return (
        results.withColumn("age", F.row_number().over(recency_window))
        .where(F.col("age") <= length)
        .groupBy("team_id")
        .agg(games.alias("games"))
    )


def team_form(matches: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Return each team's latest results, newest first. The column is `last_5_form` regardless of `length`."""
    return collect_latest_results(get_team_results(matches), length).select(
        "team_id", F.col("games.result").alias("last_5_form")
    )


def format_form(results: Column | str) -> Column:
    """Format an array of results as a comma-separated string, such as `W,D,L`."""
    return F.array_join(results, ",")


def compute_rolling_form(matches: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Compute each team's rolling form after each of its finished matches."""
    validate_form_length(length)
    return (
        build_ordered_groups(get_team_results(matches), ["team_id"], GAME_ORDER)
        .running(form=collect_recent(F.col("result"), length))
        .rows()
        .select(
            "match_id",
            "side",
            "team_id",
            "match_date",
            format_form("form").alias("form"),
        )
    )


def compute_prematch_form(matches: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Compute each team's recent points, goals and rest days before every dated match, played or not.

    Only games that kicked off strictly earlier are included, which prevents data leakage in training.
    """
    validate_form_length(length)
    dated_matches = matches.where(all_not_null("match_date"))

    def sum_recent(field: str) -> Column:
        values = F.array_compact(F.col("recent_games")[field])
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    postmatch_form = (
        build_ordered_groups(
            get_played_games(dated_matches).where(all_not_null("team_id")),
            ["team_id"],
            GAME_ORDER,
        )
        .running(
            recent_games=collect_recent(
                F.struct("points", "scored", "conceded"), length
            )
        )
        .rows()
        .select(
            "team_id",
            *GAME_ORDER,
            F.array_size("recent_games").alias("games"),
            sum_recent("points").cast("int").alias("points"),
            sum_recent("scored").alias("goals_for"),
            sum_recent("conceded").alias("goals_against"),
        )
    )
    sides = (
        explode_match_sides(dated_matches)
        .where(all_not_null("team_id"))
        .select("team_id", *GAME_ORDER)
    )
    prematch_form = as_of_join(
        sides,
        postmatch_form,
        ["team_id"],
        "match_date",
        GAME_ORDER,
        strictly_before=True,
        sample_history=False,
    )
    total_columns = ("games", "points", "goals_for", "goals_against")
    return prematch_form.select(
        "match_id",
        "side",
        "team_id",
        *(F.coalesce(f"latest.{name}", F.lit(0)).alias(name) for name in total_columns),
        F.datediff("match_date", "latest.match_date").alias("rest_days"),
    )


def compute_team_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak.

    The streak length at a game is the number of games since the last result that broke that type of streak.
    """
    results = get_team_results(
        matches.where(has_two_teams() & all_not_null("match_date"))
    )
    game_number = F.col("game")
    result = F.col("result")

    def games_since(*reset_columns: str) -> Column:
        return game_number - F.greatest(F.lit(0), *reset_columns)

    winning_streak = games_since("last_draw", "last_loss")
    losing_streak = games_since("last_win", "last_draw")
    current_streak = F.greatest(
        winning_streak, losing_streak, games_since("last_win", "last_loss")
    )
    return (
        build_ordered_groups(results, ["team_id"], ["match_date", "match_id"])
        .running(game=running_count())
        .running(
            last_win=running_max(F.when(result == "W", game_number)),
            last_draw=running_max(F.when(result == "D", game_number)),
            last_loss=running_max(F.when(result == "L", game_number)),
        )
        .rows()
        .groupBy("team_id")
        .agg(
            F.max(winning_streak).alias("longest_winning"),
            F.max(games_since("last_loss")).alias("longest_unbeaten"),
            F.max(losing_streak).alias("longest_losing"),
            F.max_by(result, game_number).alias("current_result"),
            F.max_by(current_streak, game_number).alias("current_length"),
        )
    )
