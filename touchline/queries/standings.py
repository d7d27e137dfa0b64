"""Queries for standings history, reconciliation and point-in-time league tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import standings
from touchline.plans.refresh import refresh_standings_history
from touchline.queries.teams import games_sql, sides_sql
from touchline.queries.workspace import Workspace
from touchline.schemas import STANDING_VALUE_COLUMNS, STANDINGS, STANDINGS_HISTORY

_VALUES = ", ".join(STANDING_VALUE_COLUMNS)
_PLACED = (
    "competition_id IS NOT NULL AND season_year IS NOT NULL AND team_id IS NOT NULL"
)


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return each team's standings history with validity intervals (SCD Type 2)."""
    store = Workspace(spark, data_dir).new_store(STANDINGS)
    refresh_standings_history(store)
    return store.read(STANDINGS_HISTORY)


STANDINGS_HISTORY_SQL = f"""
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY competition_id, season_year, team_id
                              ORDER BY updated_at, id)
           - row_number() OVER (PARTITION BY competition_id, season_year, team_id, {_VALUES}
                                ORDER BY updated_at, id) AS run
    FROM standings WHERE {_PLACED}
), runs AS (
    SELECT first(id ORDER BY updated_at, id) AS first_id, competition_id, season_year, team_id,
           {_VALUES}, min(updated_at) AS valid_from, count(*) AS snapshots
    FROM numbered GROUP BY competition_id, season_year, team_id, {_VALUES}, run
)
SELECT * EXCLUDE (snapshots), lead(valid_from) OVER team AS valid_to, snapshots,
       lag(position) OVER team - position AS places_gained
FROM runs
WINDOW team AS (PARTITION BY competition_id, season_year, team_id ORDER BY valid_from, first_id)
"""


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the provider's games, points and goals for each team against stored match results."""
    data = Workspace(spark, data_dir)
    return standings.reconcile_standings(data.standings, data.matches)


STANDINGS_RECONCILIATION_SQL = f"""
SELECT s.competition_id, s.season_year, s.team_id, s.played_games, s.points, s.goals_for,
       count(g.id) AS counted_games, coalesce(sum(g.points), 0)::BIGINT AS counted_points,
       coalesce(sum(g.scored), 0)::BIGINT AS counted_goals,
       coalesce(counted_games = s.played_games AND counted_points = s.points
                AND counted_goals = s.goals_for, false) AS agrees
FROM (SELECT * FROM standings WHERE {_PLACED}
      QUALIFY row_number() OVER (
          PARTITION BY competition_id, season_year, team_id ORDER BY updated_at DESC, id DESC) = 1) s
LEFT JOIN ({games_sql()}) g
    ON g.competition_id = s.competition_id AND g.season_year = s.season_year
   AND g.team_id = s.team_id AND g.match_date < s.updated_at
GROUP BY s.competition_id, s.season_year, s.team_id, s.played_games, s.points, s.goals_for
"""


def standing_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' standings for each match, using the latest snapshot as of kickoff."""
    data = Workspace(spark, data_dir)
    return standings.get_standings_at_kickoff(data.matches, data.standings)


STANDING_AT_KICKOFF_SQL = f"""
SELECT match_id,
       max(position) FILTER (side = 'HOME') AS home_position,
       max(points) FILTER (side = 'HOME') AS home_points,
       max(position) FILTER (side = 'AWAY') AS away_position,
       max(points) FILTER (side = 'AWAY') AS away_points
FROM (
    SELECT g.match_id, g.side, s.position, s.points
    FROM ({sides_sql()}) g
    LEFT JOIN standings s
        ON s.competition_id = g.competition_id AND s.season_year = g.season_year
       AND s.team_id = g.team_id AND s.updated_at <= g.match_date
    QUALIFY row_number() OVER (
        PARTITION BY g.match_id, g.side ORDER BY s.updated_at DESC, s.id DESC) = 1)
GROUP BY match_id
"""


def table_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative league table after each matchday of each season from match results."""
    return standings.build_table_by_matchday(Workspace(spark, data_dir).matches)


TABLE_BY_MATCHDAY_SQL = f"""
WITH games AS (
    SELECT * FROM ({games_sql()})
    WHERE home_team_id <> away_team_id AND scored IS NOT NULL AND conceded IS NOT NULL
), totals AS (
    SELECT d.competition_id, d.season_year, d.matchday, team_id, count(*) AS played,
           sum(points)::BIGINT AS points, sum(scored)::BIGINT AS goals_for,
           (sum(scored) - sum(conceded))::BIGINT AS goal_difference
    FROM (SELECT DISTINCT competition_id, season_year, matchday FROM games) d
    JOIN games g ON g.competition_id = d.competition_id AND g.season_year = d.season_year
                AND g.matchday <= d.matchday
    GROUP BY d.competition_id, d.season_year, d.matchday, team_id
)
SELECT competition_id, season_year, matchday, team_id,
       rank() OVER (PARTITION BY competition_id, season_year, matchday
                    ORDER BY points DESC, goal_difference DESC, goals_for DESC) AS position,
       played, points, goals_for, goal_difference
FROM totals
"""
