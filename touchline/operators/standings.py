"""League tables: the provider's snapshots over time, and tables rebuilt from match results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import all_of, all_not_null, sum_or_zero
from touchline.functions.matches import AWAY, HOME, has_two_teams, season_year
from touchline.operators.games import (
    filter_finished_matches,
    explode_match_sides,
    get_played_games,
)
from touchline.operators.joins import skew_join
from touchline.operators.ordered import (
    as_of_join,
    running_max,
    build_ordered_groups,
    lag_struct,
    running_count,
)
from touchline.schemas import STANDING_VALUE_COLUMNS
from touchline.session import checkpointed

SEASON_KEYS = ("competition_id", "season_year")
TEAM_SEASON_KEYS = (*SEASON_KEYS, "team_id")
SNAPSHOT_ORDER = ("updated_at", "id")


def _get_latest_rows(
    standings: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    latest_row = F.max(F.struct(*order_by, *STANDING_VALUE_COLUMNS)).alias("last")
    return standings.groupBy(*keys).agg(latest_row).select(*keys, "last.*")


def get_current_standings(standings: DataFrame) -> DataFrame:
    """Return each team's latest snapshot in the latest season of each competition."""
    valid_standings = standings.where(all_not_null(*TEAM_SEASON_KEYS))
    latest_seasons = valid_standings.groupBy("competition_id").agg(
        F.max("season_year").alias("season_year")
    )
    latest_snapshots = _get_latest_rows(
        valid_standings, ["competition_id", "team_id"], ["season_year", *SNAPSHOT_ORDER]
    )
    return skew_join(latest_snapshots, latest_seasons, SEASON_KEYS, "left_semi")


def build_standings_history(standings: DataFrame) -> DataFrame:
    """Collapse a team's consecutive identical snapshots into one row with a validity period (SCD Type 2)."""
    has_changed = ~F.struct(*STANDING_VALUE_COLUMNS).eqNullSafe(F.col("earlier"))
    return (
        build_ordered_groups(
            standings.where(all_not_null(*TEAM_SEASON_KEYS)),
            TEAM_SEASON_KEYS,
            SNAPSHOT_ORDER,
        )
        .running(earlier=lag_struct(*STANDING_VALUE_COLUMNS))
        .running(remaining=running_count(), backwards=True)
        .where(has_changed)
        .running(next_run=lag_struct("updated_at", "remaining"), backwards=True)
        .rows()
        .select(
            F.col("id").alias("first_id"),
            *TEAM_SEASON_KEYS,
            *STANDING_VALUE_COLUMNS,
            F.col("updated_at").alias("valid_from"),
            F.col("next_run.updated_at").alias("valid_to"),
            (F.col("remaining") - F.coalesce("next_run.remaining", F.lit(0))).alias(
                "snapshots"
            ),
            F.try_subtract("earlier.position", "position").alias("places_gained"),
        )
    )


def reconcile_standings(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile each team's latest snapshot of a season with its match results before that snapshot.

    Games are pre-aggregated by kick-off time, so duplicates of a match enter the join as one row.
    """
    valid_standings = standings.where(all_not_null(*TEAM_SEASON_KEYS))
    latest_snapshots = _get_latest_rows(
        valid_standings, TEAM_SEASON_KEYS, SNAPSHOT_ORDER
    )
    cutoff_times = valid_standings.groupBy(*TEAM_SEASON_KEYS).agg(
        F.max("updated_at").alias("updated_at")
    )
    computed_to_reported = {
        "counted_games": "played_games",
        "counted_points": "points",
        "counted_goals": "goals_for",
    }
    kickoff_totals = (
        get_played_games(matches)
        .withColumn("season_year", season_year())
        .groupBy(*TEAM_SEASON_KEYS, "match_date")
        .agg(
            F.count("*").alias("counted_games"),
            F.sum("points").alias("counted_points"),
            sum_or_zero("scored").alias("counted_goals"),
        )
    )
    computed_totals = (
        skew_join(kickoff_totals, cutoff_times, TEAM_SEASON_KEYS)
        .where(F.col("match_date") < F.col("updated_at"))
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(*(F.sum(name).alias(name) for name in computed_to_reported))
    )
    totals_match = all_of(
        F.col(computed).eqNullSafe(F.col(reported))
        for computed, reported in computed_to_reported.items()
    )
    return (
        latest_snapshots.join(computed_totals, list(TEAM_SEASON_KEYS), "left")
        .fillna(0, list(computed_to_reported))
        .select(
            *TEAM_SEASON_KEYS,
            *computed_to_reported.values(),
            *computed_to_reported,
            totals_match.alias("agrees"),
        )
    )


def get_standings_at_kickoff(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Return both teams' position and points for each match, as of the last snapshot before kick-off."""
    sides = (
        explode_match_sides(matches)
        .withColumn("season_year", season_year())
        .select("match_id", "side", *TEAM_SEASON_KEYS, "match_date")
    )
    value_columns = ("position", "points")
    snapshots = standings.select(*TEAM_SEASON_KEYS, *SNAPSHOT_ORDER, *value_columns)
    pivot_columns = [
        F.max(F.when(F.col("side") == side, F.col("latest")[name])).alias(
            f"{side.lower()}_{name}"
        )
        for side in (HOME, AWAY)
        for name in value_columns
    ]
    sides_with_standings = as_of_join(
        sides, snapshots, TEAM_SEASON_KEYS, "match_date", SNAPSHOT_ORDER
    )
    return sides_with_standings.groupBy("match_id").agg(*pivot_columns)


def build_table_by_matchday(matches: DataFrame) -> DataFrame:
    """Rebuild each season's table after every matchday. Teams tied on all ranking criteria share a position."""
    partition_keys = (*SEASON_KEYS, "matchday")
    ranking_columns = ("points", "goal_difference", "goals_for")
    starts_new_rank = ~F.struct(*ranking_columns).eqNullSafe(F.col("above"))
    order_by = [*(-F.col(column) for column in ranking_columns), "team_id"]
    return (
        build_ordered_groups(
            checkpointed(_compute_totals_by_matchday(matches)), partition_keys, order_by
        )
        .running(line=running_count(), above=lag_struct(*ranking_columns))
        .running(position=running_max(F.when(starts_new_rank, F.col("line"))))
        .rows()
        .select(
            *partition_keys,
            "team_id",
            "position",
            "played",
            "points",
            "goals_for",
            "goal_difference",
        )
    )


def _compute_totals_by_matchday(matches: DataFrame) -> DataFrame:
    """Compute each team's running season totals from its first matchday, forward-filling those it did not play.

    The window and the array hold one entry per matchday of a season, regardless of the number of matches.
    """
    has_required_fields = all_not_null(
        "competition_id", "matchday", "match_date", "home_goals", "away_goals"
    )
    valid_matches = (
        filter_finished_matches(matches)
        .where(has_two_teams() & has_required_fields)
        .withColumn("season_year", season_year())
    )
    season_matchdays = valid_matches.groupBy(*SEASON_KEYS).agg(
        F.sort_array(F.collect_set("matchday")).alias("matchdays")
    )
    aggregates = {
        "played": F.count("*"),
        "points": F.sum("points"),
        "goals_for": F.sum("scored"),
        "goal_difference": F.sum("scored") - F.sum("conceded"),
    }
    matchday_window = Window.partitionBy(*TEAM_SEASON_KEYS).orderBy("matchday")
    start_index = F.array_position("matchdays", F.col("matchday"))
    end_index = F.coalesce(
        F.array_position("matchdays", F.col("next_played")), F.size("matchdays") + 1
    )
    running_totals = (
        explode_match_sides(valid_matches)
        .groupBy(*TEAM_SEASON_KEYS, "matchday")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            *TEAM_SEASON_KEYS,
            "matchday",
            F.lead("matchday").over(matchday_window).alias("next_played"),
            *(F.sum(name).over(matchday_window).alias(name) for name in aggregates),
        )
    )
    return (
        skew_join(running_totals, season_matchdays, SEASON_KEYS)
        .withColumn(
            "matchday",
            F.explode(F.slice("matchdays", start_index, end_index - start_index)),
        )
        .select(*TEAM_SEASON_KEYS, "matchday", *aggregates)
    )
