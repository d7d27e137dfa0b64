"""Queries for the report pages: overview, standings, live events and team analysis."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import games, reports
from touchline.queries.teams import SEASON_YEAR, TEAM_STATS_SQL
from touchline.queries.workspace import Workspace
from touchline.schemas import COMPETITIONS, MATCHES
from touchline.session import checkpointed

_TABLE_COLUMNS = """
position AS pos, t.name AS team, played_games AS p, won AS w, draw AS d, lost AS l,
goals_for AS gf, goals_against AS ga, goal_difference AS gd, points AS pts
"""


def total_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the goals across all finished matches."""
    return reports.total_goals(Workspace(spark, data_dir).matches)


TOTAL_GOALS_SQL = """
SELECT coalesce(sum(home_goals::BIGINT + away_goals), 0)::BIGINT AS total_goals
FROM stored_matches WHERE status = 'FINISHED'
"""


def overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match, team, goal and competition totals for the overview page."""
    data = Workspace(spark, data_dir)
    return reports.compute_overview_counts(data.matches, data.teams, data.competitions)


OVERVIEW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM stored_matches) AS total_matches,
       (SELECT count(*) FROM teams) AS total_teams,
       ({TOTAL_GOALS_SQL}) AS total_goals,
       (SELECT count(*) FROM competitions) AS total_competitions
"""


def goals_per_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals and finished matches by matchday across all competitions and seasons."""
    return reports.compute_goals_per_matchday(Workspace(spark, data_dir).matches)


GOALS_PER_MATCHDAY_SQL = """
SELECT matchday, sum(home_goals::BIGINT + away_goals)::BIGINT AS total_goals, count(*) AS num_matches
FROM stored_matches WHERE status = 'FINISHED' AND matchday IS NOT NULL
GROUP BY matchday ORDER BY matchday
"""


def scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring and home advantage metrics per season, with subtotals per competition and country."""
    data = Workspace(spark, data_dir)
    return reports.compute_scoring_rollup(data.matches, data.competitions)


SCORING_ROLLUP_SQL = f"""
SELECT CASE grouping(country, competition_id, season_year)
           WHEN 0 THEN 'season' WHEN 1 THEN 'competition' WHEN 3 THEN 'country' ELSE 'all'
       END AS level,
       country, competition_id, season_year, count(*) AS num_matches,
       coalesce(sum(goals), 0)::BIGINT AS total_goals, avg(goals) AS goals_per_match,
       count(*) FILTER (winner = 'HOME_TEAM') / count(*) AS home_win_share
FROM (SELECT *, home_goals::BIGINT + away_goals AS goals, {SEASON_YEAR} AS season_year
      FROM stored_matches WHERE status = 'FINISHED')
LEFT JOIN competitions c ON c.id = competition_id
GROUP BY ROLLUP (country, competition_id, season_year) HAVING count(*) > 0
"""


def competition_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each competition name to the lowest ID with that name."""
    return reports.resolve_competition_by_name(Workspace(spark, data_dir).competitions)


COMPETITION_BY_NAME_SQL = "SELECT name, min(id) AS id FROM competitions GROUP BY name"


def competition_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the competition picker's entries with their display order and the ID each name resolves to."""
    return reports.list_competitions(Workspace(spark, data_dir).competitions)


COMPETITION_LIST_SQL = """
SELECT id, name, row_number() OVER (ORDER BY name, id) AS line,
       min(id) OVER (PARTITION BY name) AS chosen_id
FROM competitions
"""


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings page's league table for each competition name, including all stored snapshots."""
    data = Workspace(spark, data_dir)
    return reports.build_league_table(data.competitions, data.standings, data.teams)


LEAGUE_TABLE_SQL = f"""
SELECT s.id AS standing_id, c.name AS competition,
       row_number() OVER (PARTITION BY c.id ORDER BY position NULLS LAST, s.id) AS line,
       {_TABLE_COLUMNS}
FROM standings s
JOIN ({COMPETITION_BY_NAME_SQL}) c ON c.id = s.competition_id
JOIN teams t ON t.id = s.team_id
"""


def league_table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league table for each competition's latest season from each team's latest snapshot."""
    data = Workspace(spark, data_dir)
    return reports.build_latest_league_table(data.standings, data.teams)


LEAGUE_TABLE_LATEST_SQL = f"""
SELECT competition_id, team_id, season_year, {_TABLE_COLUMNS}
FROM (
    SELECT * FROM standings WHERE competition_id IS NOT NULL AND team_id IS NOT NULL
    QUALIFY season_year = max(season_year) OVER (PARTITION BY competition_id)
        AND row_number() OVER (
            PARTITION BY competition_id, season_year, team_id ORDER BY updated_at DESC, id DESC) = 1)
JOIN teams t ON t.id = team_id
"""


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 events by arrival order for the live page, ranked newest first."""
    return reports.latest_events(Workspace(spark, data_dir).events)


LATEST_EVENTS_SQL = """
SELECT id, row_number() OVER (ORDER BY id DESC)::INT AS line,
       event_type, team, home_team, away_team, minute, event_time
FROM live_events QUALIFY line <= 50
"""


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the type distribution of the latest 50 events for the live page's chart."""
    return reports.compute_event_type_distribution(Workspace(spark, data_dir).events)


EVENT_TYPE_DISTRIBUTION_SQL = f"""
SELECT event_type, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM ({LATEST_EVENTS_SQL}) GROUP BY event_type
"""


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's name and statistics for the team page, ranked by descending win rate."""
    data = Workspace(spark, data_dir)
    return reports.rank_team_performance(
        checkpointed(games.team_stats(data.matches)), data.teams
    )


TEAM_PERFORMANCE_SQL = f"""
SELECT team_id, row_number() OVER (ORDER BY win_rate DESC NULLS FIRST, team_id) AS line,
       name AS team, s.* EXCLUDE (team_id)
FROM ({TEAM_STATS_SQL}) s JOIN teams ON id = team_id
"""


def top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by win rate across all their finished matches."""
    data = Workspace(spark, data_dir)
    return reports.top_teams(games.team_stats(data.matches), data.teams)


TOP_TEAMS_SQL = f"""
SELECT team_id, line::INT AS place, team, games_played, win_rate
FROM ({TEAM_PERFORMANCE_SQL}) WHERE line <= 10
"""

GOALS_BY_COUNTRY = """
WITH per_competition AS (
    SELECT competition_id, count(*) AS played, sum(CAST(home_goals AS BIGINT) + away_goals) AS goals
    FROM matches WHERE status = :status GROUP BY competition_id
)
SELECT country, count(*) AS num_competitions, sum(played) AS num_matches,
       coalesce(sum(goals), 0) AS total_goals
FROM per_competition JOIN competitions ON id = competition_id
GROUP BY country
"""


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals by country with a parameterized SQL query against the store."""
    store = Workspace(spark, data_dir).new_store(MATCHES, COMPETITIONS)
    return store.sql(GOALS_BY_COUNTRY, {"status": "FINISHED"})


SQL_OVER_TABLES_SQL = """
SELECT country, count(DISTINCT c.id) AS num_competitions, count(*) AS num_matches,
       coalesce(sum(home_goals::BIGINT + away_goals), 0)::BIGINT AS total_goals
FROM stored_matches JOIN competitions c ON c.id = competition_id
WHERE status = 'FINISHED' GROUP BY country
"""
