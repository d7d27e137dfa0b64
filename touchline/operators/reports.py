"""Report queries for the overview, standings, live and team pages."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null, sum_or_zero
from touchline.functions.matches import (
    HOME,
    HOME_TEAM,
    is_finished,
    match_goals,
    season_year,
)
from touchline.operators.games import (
    get_win_rate_order,
    filter_finished_matches,
    explode_match_sides,
    select_team_names,
)
from touchline.operators.joins import skew_join
from touchline.operators.ordered import nulls_last, with_row_numbers
from touchline.operators.standings import get_current_standings
from touchline.schemas import STANDING_VALUE_COLUMNS, TEAM_MEASURES

LIVE_PAGE_SIZE = 50
LIVE_PAGE_COLUMNS = (
    "event_type",
    "team",
    "home_team",
    "away_team",
    "minute",
    "event_time",
)

# Standard league table headings for the position and the eight statistics.
_STANDING_ALIASES = dict(
    zip(STANDING_VALUE_COLUMNS, ("pos", "p", "w", "d", "l", "gf", "ga", "gd", "pts"))
)
_TABLE_COLUMNS = ("pos", "team", "p", "w", "d", "l", "gf", "ga", "gd", "pts")


def combine_scalar_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different columns into a single row."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregate_dfs
    )
    return combined.agg(*(F.max(column).alias(column) for column in combined.columns))


def total_goals(matches: DataFrame) -> DataFrame:
    """Sum the goals of all finished matches, ignoring matches with a null home or away score."""
    return filter_finished_matches(matches).agg(
        sum_or_zero(match_goals()).alias("total_goals")
    )


def compute_overview_counts(
    matches: DataFrame, teams: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Return one row with the match, team, goal and competition counts."""
    total_goals = sum_or_zero(F.when(is_finished(), match_goals()))
    return combine_scalar_aggregates(
        matches.agg(
            F.count("*").alias("total_matches"), total_goals.alias("total_goals")
        ),
        teams.agg(F.count("*").alias("total_teams")),
        competitions.agg(F.count("*").alias("total_competitions")),
    ).select("total_matches", "total_teams", "total_goals", "total_competitions")


def compute_goals_per_matchday(matches: DataFrame) -> DataFrame:
    """Count goals and finished matches per matchday across all competitions, ordered by matchday."""
    return (
        filter_finished_matches(matches)
        .where(all_not_null("matchday"))
        .groupBy("matchday")
        .agg(
            F.sum(match_goals()).alias("total_goals"), F.count("*").alias("num_matches")
        )
        .orderBy("matchday")
    )


def compute_scoring_rollup(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Roll up goals and home wins at the season, competition, country and overall levels.

    Matches are pre-aggregated by season, so only the season totals are joined and rolled up.
    """
    season_totals = (
        filter_finished_matches(matches)
        .groupBy("competition_id", season_year().alias("season_year"))
        .agg(
            F.count("*").alias("matches"),
            F.count(match_goals()).alias("scored_matches"),
            sum_or_zero(match_goals()).alias("goals"),
            F.count_if(F.col("winner") == HOME_TEAM).alias("home_wins"),
        )
    )
    countries = competitions.select(F.col("id").alias("competition_id"), "country")
    levels = F.lit(["season", "competition", "country", "all"])
    totals = (
        season_totals.join(countries, "competition_id", "left")
        .rollup("country", "competition_id", "season_year")
        .agg(
            sum_or_zero("matches").alias("num_matches"),
            sum_or_zero("goals").alias("total_goals"),
            F.try_divide(F.sum("goals"), F.sum("scored_matches")).alias(
                "goals_per_match"
            ),
            F.try_divide(F.sum("home_wins"), F.sum("matches")).alias("home_win_share"),
            F.get(levels, F.bit_count(F.grouping_id())).alias("level"),
        )
    )
    return totals.select("level", *totals.columns[:-1])


def summarise_competitions(
    competitions: DataFrame, matches: DataFrame, standings: DataFrame
) -> DataFrame:
    """Count the matches, teams and standings rows stored for each competition."""
    is_home = F.col("side") == HOME
    match_counts = (
        explode_match_sides(matches)
        .groupBy("competition_id")
        .agg(
            F.count_if(is_home).alias("num_matches"),
            F.count_if(is_home & is_finished()).alias("finished_matches"),
            F.count_distinct("team_id").alias("num_teams"),
        )
    )
    standings_counts = standings.groupBy("competition_id").agg(
        F.count("*").alias("standings_rows")
    )
    return (
        competitions.select(
            F.col("id").alias("competition_id"), "name", "code", "country"
        )
        .join(match_counts, "competition_id", "left")
        .join(standings_counts, "competition_id", "left")
        .fillna(0)
    )


def summarise_lookups(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Summarise rows and teams per lookup key: matches by competition or date, and standings by competition."""
    match_lookups = explode_match_sides(matches).selectExpr(
        f"side = '{HOME}' AS counts",
        "match_id AS id",
        "team_id",
        """stack(2, 'matches_by_competition', competition_id, NULL, 'matches_by_date', NULL, date(match_date))
           AS (lookup, competition_id, match_day)""",
    )
    standings_lookups = standings.selectExpr(
        "true", "id", "team_id", "'standings_by_competition'", "competition_id", "NULL"
    )
    return (
        match_lookups.union(standings_lookups)
        .groupBy("lookup", "competition_id", "match_day")
        .agg(
            F.count_if("counts").alias("num_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_distinct("team_id").alias("num_teams"),
        )
    )


def resolve_competition_by_name(
    competitions: DataFrame, name: str | None = None
) -> DataFrame:
    """Resolve `name` (default: every name) to the lowest competition id with that name."""
    if name is not None:
        competitions = competitions.where(F.col("name") == name)
    return competitions.groupBy("name").agg(F.min("id").alias("id"))


def list_competitions(competitions: DataFrame) -> DataFrame:
    """Return the competitions numbered in name order, each with the id that its name resolves to."""
    resolved = resolve_competition_by_name(competitions).withColumnRenamed(
        "id", "chosen_id"
    )
    numbered = with_row_numbers(competitions.select("id", "name"), [], ["name", "id"])
    return skew_join(numbered, resolved, ["name"]).select(
        "id", "name", "line", "chosen_id"
    )


def build_league_table(
    competitions: DataFrame,
    standings: DataFrame,
    teams: DataFrame,
    name: str | None = None,
) -> DataFrame:
    """Return all snapshot rows for competition `name` (default: every name), numbered by position."""
    resolved = resolve_competition_by_name(competitions, name).select(
        F.col("id").alias("competition_id"), F.col("name").alias("competition")
    )
    named_standings = standings.join(resolved, "competition_id").join(
        select_team_names(teams), "team_id"
    )
    order_by = [*nulls_last("position"), "id"]
    return (
        with_row_numbers(
            named_standings,
            ["competition_id"],
            order_by,
            standings if name is None else None,
        )
        .withColumnsRenamed({"id": "standing_id", **_STANDING_ALIASES})
        .select("standing_id", "competition", "line", *_TABLE_COLUMNS)
    )


def build_latest_league_table(standings: DataFrame, teams: DataFrame) -> DataFrame:
    """Build the current league table for every competition, with one row per known team."""
    return (
        get_current_standings(standings)
        .join(select_team_names(teams), "team_id")
        .withColumnsRenamed(_STANDING_ALIASES)
        .select("competition_id", "team_id", "season_year", *_TABLE_COLUMNS)
    )


def get_last_ingested_events(
    events: DataFrame, count: int = LIVE_PAGE_SIZE
) -> DataFrame:
    """Return the `count` events with the highest ids, regardless of event time."""
    return events.select("id", *LIVE_PAGE_COLUMNS).orderBy(F.desc("id")).limit(count)


def latest_events(events: DataFrame, count: int = LIVE_PAGE_SIZE) -> DataFrame:
    """Return the last `count` ingested events, numbered newest first."""
    row_number = F.row_number().over(Window.orderBy(F.desc("id")))
    return get_last_ingested_events(events, count).select(
        "id", row_number.alias("line"), *LIVE_PAGE_COLUMNS
    )


def compute_event_type_distribution(
    events: DataFrame, count: int = LIVE_PAGE_SIZE
) -> DataFrame:
    """Compute the count and share of each event type among the last `count` ingested events."""
    return (
        get_last_ingested_events(events, count)
        .groupBy("event_type")
        .agg(F.count("*").alias("events"))
        .withColumn(
            "share", F.col("events") / F.sum("events").over(Window.partitionBy())
        )
    )


def rank_team_performance(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Return every known team's name and statistics, ranked in the same order as `top_teams`."""
    named_stats = stats.join(select_team_names(teams), "team_id")
    return with_row_numbers(
        named_stats, [], [-F.col("win_rate"), "team_id"], stats
    ).select("team_id", "line", "team", *TEAM_MEASURES)


def top_teams(stats: DataFrame, teams: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` known teams by win rate, with no minimum number of games played."""
    order_by = get_win_rate_order()
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        stats.join(select_team_names(teams), "team_id")
        .orderBy(*order_by)
        .limit(count)
        .select(
            "team_id", row_number.alias("place"), "team", "games_played", "win_rate"
        )
    )
