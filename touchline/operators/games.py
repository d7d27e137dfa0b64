"""Per-team views of matches and the statistics derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null, sum_or_zero
from touchline.functions.matches import (
    AWAY,
    AWAY_TEAM,
    DRAW,
    DRAW_POINTS,
    HOME,
    HOME_TEAM,
    WIN_POINTS,
    select_by_side,
    has_two_teams,
    is_finished,
    season_year,
)
from touchline.operators.joins import null_safe_semi_join
from touchline.schemas import TEAM_MEASURES

# Each non-null count maps to its source column; each sum maps to its source column and non-null count.
_NON_NULL_COUNT_COLUMNS = {
    "with_winner": "win",
    "with_scored": "scored",
    "with_conceded": "conceded",
}
_SUM_COLUMNS = {
    "wins": ("win", "with_winner"),
    "draws": ("draw", "with_winner"),
    "goals_scored": ("scored", "with_scored"),
    "goals_conceded": ("conceded", "with_conceded"),
}


def filter_finished_matches(matches: DataFrame) -> DataFrame:
    """Keep the matches whose status is exactly `FINISHED`."""
    return matches.where(is_finished())


def explode_match_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into a `HOME` and an `AWAY` row in one scan, renaming `id` to `match_id`.

    The outcome is derived from `winner`, not the goals, so a shoot-out counts as a win. A null
    winner leaves `win` and `draw` null, and gives both sides an `L` and zero points.
    """
    winner = F.col("winner")
    is_win = winner == select_by_side(F.lit(HOME_TEAM), F.lit(AWAY_TEAM))
    is_draw = winner == DRAW
    sides = matches.withColumnRenamed("id", "match_id").withColumn(
        "side", F.explode(F.lit([HOME, AWAY]))
    )
    return sides.withColumns(
        {
            "team_id": select_by_side("home_team_id", "away_team_id"),
            "opponent_id": select_by_side("away_team_id", "home_team_id"),
            "scored": select_by_side("home_goals", "away_goals"),
            "conceded": select_by_side("away_goals", "home_goals"),
            "win": is_win.cast("int"),
            "draw": is_draw.cast("int"),
            "result": F.when(is_win, "W").when(is_draw, "D").otherwise("L"),
            "points": F.when(is_win, WIN_POINTS)
            .when(is_draw, DRAW_POINTS)
            .otherwise(0),
        }
    )


def get_played_games(matches: DataFrame) -> DataFrame:
    """Return one row per side of each finished match."""
    return explode_match_sides(filter_finished_matches(matches))


def team_games(matches: DataFrame) -> DataFrame:
    """Return the goals and result for both sides of each finished match."""
    return get_played_games(matches).select(
        "match_id",
        "side",
        "team_id",
        "match_date",
        "scored",
        "conceded",
        "win",
        "draw",
        "result",
    )


def get_team_results(matches: DataFrame) -> DataFrame:
    """Return the date and result (`W`, `D` or `L`) for both sides of each finished match."""
    return get_played_games(matches).select(
        "match_id", "side", "team_id", "match_date", "result"
    )


def _build_measure_columns() -> list[Column]:
    """Build the aggregate expressions for the team measures. A sum of only nulls is null, not zero."""
    games_played = F.count("*")
    wins = F.sum("win")
    goals_scored = F.sum("scored")
    return [
        games_played.alias("games_played"),
        wins.alias("wins"),
        F.sum("draw").alias("draws"),
        goals_scored.alias("goals_scored"),
        F.sum("conceded").alias("goals_conceded"),
        F.count_if(F.col("conceded") == 0).alias("clean_sheets"),
        *_build_rate_columns(games_played, wins, goals_scored),
    ]


def _build_rate_columns(
    games_played: Column, wins: Column, goals_scored: Column
) -> list[Column]:
    return [
        F.round(wins / games_played, 3).alias("win_rate"),
        F.round(goals_scored / games_played, 2).alias("goals_per_game"),
    ]


def team_stats(matches: DataFrame) -> DataFrame:
    """Aggregate each team's record across all competitions and seasons. Null team ids form one group."""
    return get_played_games(matches).groupBy("team_id").agg(*_build_measure_columns())


def compute_team_aggregates(matches: DataFrame) -> DataFrame:
    """Return the `team_stats` columns plus non-null counts of `win`, `scored` and `conceded`."""
    non_null_counts = (
        F.count(source).alias(name) for name, source in _NON_NULL_COUNT_COLUMNS.items()
    )
    return (
        get_played_games(matches)
        .groupBy("team_id")
        .agg(*_build_measure_columns(), *non_null_counts)
    )


def apply_match_deltas(
    aggregates: DataFrame, match_deltas: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the affected teams' aggregates before and after applying `match_deltas`.

    Matches with `sign` 1 are added and those with `sign` -1 are retracted.
    """
    contributions = {
        "games_played": F.lit(1),
        **{name: F.col(source) for name, (source, _) in _SUM_COLUMNS.items()},
        "clean_sheets": (F.col("conceded") == 0).cast("int"),
        **{
            name: F.isnotnull(source).cast("int")
            for name, source in _NON_NULL_COUNT_COLUMNS.items()
        },
    }
    signed_sums = (
        F.sum(F.col("sign").cast("bigint") * value).alias(name)
        for name, value in contributions.items()
    )
    team_deltas = get_played_games(match_deltas).groupBy("team_id").agg(*signed_sums)
    before = null_safe_semi_join(aggregates, team_deltas, ["team_id"])
    after = (
        team_deltas.union(before.select(*team_deltas.columns))
        .groupBy("team_id")
        .agg(*(sum_or_zero(name).alias(name) for name in contributions))
        .where("games_played > 0")
        .withColumns(
            {
                name: F.when(F.col(count_column) > 0, F.col(name))
                for name, (_, count_column) in _SUM_COLUMNS.items()
            }
        )
    )
    return before, after.select(
        "*",
        *_build_rate_columns(
            F.col("games_played"), F.col("wins"), F.col("goals_scored")
        )
    )


def diff_team_aggregates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new values and `change` type for each team whose aggregates changed.

    `change` is `insert`, `update` or `delete`, or null if only the non-null counts changed.
    """
    value_structs = [F.struct(*TEAM_MEASURES), F.struct(*_NON_NULL_COUNT_COLUMNS)]
    old = before.select("team_id", *value_structs).toDF("old_id", "old", "old_known")
    new = after.select("team_id", *value_structs).toDF("new_id", "new", "new_known")
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(F.expr("old != new"), "update")
    )
    return (
        old.join(new, F.expr("old_id <=> new_id"), "full")
        .where("NOT (old <=> new AND old_known <=> new_known)")
        .select(
            F.coalesce("new_id", "old_id").alias("team_id"),
            change_type.alias("change"),
            "new.*",
            "new_known.*",
        )
    )


def select_team_names(teams: DataFrame) -> DataFrame:
    return teams.select(F.col("id").alias("team_id"), F.col("name").alias("team"))


def get_win_rate_order() -> list[Column]:
    """Return the sort order for team rankings: win rate descending with nulls first, then team id."""
    return [F.desc_nulls_first("win_rate"), F.asc("team_id")]


def top_teams_per_competition(
    matches: DataFrame, teams: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each competition's `top_n` teams by win rate, excluding any that are missing from `teams`.

    Spark applies the limit on `place` before the shuffle, so even a large competition shuffles few rows.
    """
    rank_window = Window.partitionBy("competition_id").orderBy(*get_win_rate_order())
    return (
        get_played_games(matches.where(all_not_null("competition_id")))
        .groupBy("competition_id", "team_id")
        .agg(*_build_measure_columns())
        .join(select_team_names(teams), "team_id")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "competition_id", "team_id", "place", "team", "games_played", "win_rate"
        )
    )


def compute_home_away_split(matches: DataFrame) -> DataFrame:
    """Aggregate each team's home and away records per competition and season."""
    return (
        get_played_games(matches.where(all_not_null("competition_id", "match_date")))
        .where(all_not_null("team_id"))
        .groupBy(
            "competition_id", season_year().alias("season_year"), "team_id", "side"
        )
        .agg(
            F.count("*").alias("games"),
            sum_or_zero("win").alias("wins"),
            sum_or_zero("draw").alias("draws"),
            F.count_if(F.col("conceded") == 0).alias("clean_sheets"),
            sum_or_zero("scored").alias("goals_scored"),
            sum_or_zero("conceded").alias("goals_conceded"),
            F.avg("points").alias("points_per_game"),
        )
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Aggregate the record of each pair of teams that have played each other; `team_a` has the smaller id."""
    return (
        get_played_games(matches.where(has_two_teams()))
        .where(F.col("team_id") < F.col("opponent_id"))
        .groupBy(F.col("team_id").alias("team_a"), F.col("opponent_id").alias("team_b"))
        .agg(
            F.count("*").alias("meetings"),
            sum_or_zero("win").alias("wins_a"),
            F.count_if(
                F.col("winner") == select_by_side(F.lit(AWAY_TEAM), F.lit(HOME_TEAM))
            ).alias("wins_b"),
            sum_or_zero("draw").alias("draws"),
            sum_or_zero("scored").alias("goals_a"),
            sum_or_zero("conceded").alias("goals_b"),
            F.max(F.struct("match_date", "match_id"))["match_id"].alias(
                "last_match_id"
            ),
        )
    )
