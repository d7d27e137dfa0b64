"""Queries for team statistics, form and streaks over the stored matches."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import form, games
from touchline.queries.workspace import Workspace

SEASON_YEAR = "(year(match_date) - (month(match_date) < 7)::INT)::INT"


def sides_sql(matches: str = "stored_matches") -> str:
    """Build SQL that unpivots each match into a home row and an away row."""
    return f"""
    SELECT *, (winner = side || '_TEAM')::INT AS win, (winner = 'DRAW')::INT AS draw,
           CASE winner WHEN side || '_TEAM' THEN 'W' WHEN 'DRAW' THEN 'D' ELSE 'L' END AS result,
           CASE winner WHEN side || '_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS points,
           id AS match_id, {SEASON_YEAR} AS season_year
    FROM (SELECT *, 'HOME' AS side, home_team_id AS team_id, home_goals AS scored,
                 away_goals AS conceded FROM {matches}
          UNION ALL
          SELECT *, 'AWAY', away_team_id, away_goals, home_goals FROM {matches})
    """


def games_sql(matches: str = "stored_matches") -> str:
    """Build SQL that returns a home row and an away row for each finished match."""
    return f"SELECT * FROM ({sides_sql(matches)}) WHERE status = 'FINISHED'"


def ratio_sql(numerator: str, scale: int) -> str:
    """Build SQL for a per-game average, rounded half up using exact integer arithmetic."""
    return (
        f"((2 * {scale} * {numerator} + count(*)) // (2 * count(*)))::DOUBLE / {scale}"
    )


def team_stats_sql(matches: str = "stored_matches") -> str:
    """Build SQL that aggregates team statistics from a matches table."""
    return f"""
    SELECT team_id, count(*) AS games_played, sum(win)::BIGINT AS wins, sum(draw)::BIGINT AS draws,
           sum(scored)::BIGINT AS goals_scored, sum(conceded)::BIGINT AS goals_conceded,
           count(*) FILTER (conceded = 0) AS clean_sheets,
           {ratio_sql("sum(win)", 1000)} AS win_rate,
           {ratio_sql("sum(scored)", 100)} AS goals_per_game
    FROM ({games_sql(matches)}) GROUP BY team_id
    """


def team_form_sql(matches: str = "stored_matches") -> str:
    """Build SQL that returns each team's last five results from a matches table."""
    return f"""
    SELECT team_id, array_to_string(
               list(result ORDER BY match_date DESC NULLS LAST, id DESC, side DESC)[1:5], ','
           ) AS last_5_form
    FROM ({games_sql(matches)}) GROUP BY team_id
    """


def finished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with status `FINISHED`, the only ones included in statistics."""
    return games.filter_finished_matches(Workspace(spark, data_dir).matches)


FINISHED_MATCHES_SQL = "SELECT * FROM stored_matches WHERE status = 'FINISHED'"


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a home row and an away row for each finished match, with goals and result."""
    return games.team_games(Workspace(spark, data_dir).matches)


TEAM_GAMES_SQL = f"""
SELECT match_id, side, team_id, match_date, scored, conceded, win, draw, result FROM ({games_sql()})
"""


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-team results and match dates used to compute form."""
    return games.get_team_results(Workspace(spark, data_dir).matches)


TEAM_RESULTS_SQL = (
    f"SELECT match_id, side, team_id, match_date, result FROM ({games_sql()})"
)


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, wins, draws, goals and clean sheets per team, without writing to the store."""
    return games.team_stats(Workspace(spark, data_dir).matches)


TEAM_STATS_SQL = team_stats_sql()


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results as a string, newest first, without writing to the store."""
    form_df = form.team_form(Workspace(spark, data_dir).matches)
    return form_df.withColumn("last_5_form", form.format_form("last_5_form"))


TEAM_FORM_SQL = team_form_sql()


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling form after each of its finished matches."""
    return form.compute_rolling_form(Workspace(spark, data_dir).matches)


ROLLING_FORM_SQL = f"""
SELECT match_id, side, team_id, match_date,
       string_agg(result, ',') OVER (
           PARTITION BY team_id ORDER BY match_date DESC NULLS LAST, match_id DESC, side DESC
           ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS form
FROM ({games_sql()})
"""


def prematch_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's recent points, goals and rest days before each match."""
    return form.compute_prematch_form(Workspace(spark, data_dir).matches)


PREMATCH_FORM_SQL = f"""
SELECT match_id, side, team_id, count(played_on)::INT AS games,
       coalesce(sum(points), 0)::INT AS points, coalesce(sum(scored), 0)::BIGINT AS goals_for,
       coalesce(sum(conceded), 0)::BIGINT AS goals_against,
       (match_date::DATE - max(played_on)::DATE)::INT AS rest_days
FROM (
    SELECT s.match_id, s.side, s.team_id, s.match_date, g.match_date AS played_on,
           g.points, g.scored, g.conceded
    FROM ({sides_sql()}) s
    LEFT JOIN ({games_sql()}) g ON g.team_id = s.team_id AND g.match_date < s.match_date
    WHERE s.team_id IS NOT NULL AND s.match_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.match_id, s.side ORDER BY g.match_date DESC, g.id DESC, g.side DESC) <= 5)
GROUP BY match_id, side, team_id, match_date
"""


def home_away_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away statistics by competition and season."""
    return games.compute_home_away_split(Workspace(spark, data_dir).matches)


HOME_AWAY_SPLIT_SQL = f"""
SELECT competition_id, season_year, team_id, side, count(*) AS games,
       count(*) FILTER (win = 1) AS wins, count(*) FILTER (draw = 1) AS draws,
       count(*) FILTER (conceded = 0) AS clean_sheets,
       coalesce(sum(scored), 0)::BIGINT AS goals_scored,
       coalesce(sum(conceded), 0)::BIGINT AS goals_conceded,
       (3 * wins + draws) / games AS points_per_game
FROM ({games_sql()})
WHERE competition_id IS NOT NULL AND match_date IS NOT NULL AND team_id IS NOT NULL
GROUP BY competition_id, season_year, team_id, side
"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meetings, wins and goals for each pair of teams that have played each other."""
    return games.head_to_head(Workspace(spark, data_dir).matches)


HEAD_TO_HEAD_SQL = """
SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
       count(*) AS meetings,
       count(*) FILTER (winner = if(a_at_home, 'HOME_TEAM', 'AWAY_TEAM')) AS wins_a,
       count(*) FILTER (winner = if(a_at_home, 'AWAY_TEAM', 'HOME_TEAM')) AS wins_b,
       count(*) FILTER (winner = 'DRAW') AS draws,
       coalesce(sum(if(a_at_home, home_goals, away_goals)), 0)::BIGINT AS goals_a,
       coalesce(sum(if(a_at_home, away_goals, home_goals)), 0)::BIGINT AS goals_b,
       first(id ORDER BY match_date DESC NULLS LAST, id DESC) AS last_match_id
FROM (SELECT *, home_team_id < away_team_id AS a_at_home FROM stored_matches)
WHERE status = 'FINISHED' AND home_team_id <> away_team_id
GROUP BY team_a, team_b
"""


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks, and its current streak."""
    return form.compute_team_streaks(Workspace(spark, data_dir).matches)


TEAM_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT team_id, result, row_number() OVER (PARTITION BY team_id ORDER BY match_date, id) AS game
    FROM ({games_sql()}) WHERE match_date IS NOT NULL AND home_team_id <> away_team_id
), runs AS (
    SELECT *, game - row_number() OVER (PARTITION BY team_id, result ORDER BY game) AS run,
           game - row_number() OVER (PARTITION BY team_id, result = 'L' ORDER BY game) AS spell
    FROM numbered
), lengths AS (
    SELECT *, count(*) OVER (PARTITION BY team_id, result, run) AS run_length,
           count(*) OVER (PARTITION BY team_id, result = 'L', spell) AS spell_length
    FROM runs
)
SELECT team_id, max(if(result = 'W', run_length, 0)) AS longest_winning,
       max(if(result <> 'L', spell_length, 0)) AS longest_unbeaten,
       max(if(result = 'L', run_length, 0)) AS longest_losing,
       arg_max(result, game) AS current_result, arg_max(run_length, game) AS current_length
FROM lengths GROUP BY team_id
"""


def top_teams_per_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by win rate in each competition."""
    workspace = Workspace(spark, data_dir)
    return games.top_teams_per_competition(workspace.matches, workspace.teams)


TOP_TEAMS_PER_COMPETITION_SQL = f"""
SELECT competition_id, team_id,
       row_number() OVER (
           PARTITION BY competition_id ORDER BY win_rate DESC NULLS FIRST, team_id)::INT AS place,
       name AS team, games_played, win_rate
FROM (SELECT competition_id, team_id, count(*) AS games_played,
             {ratio_sql("sum(win)", 1000)} AS win_rate
      FROM ({games_sql()}) WHERE competition_id IS NOT NULL GROUP BY competition_id, team_id)
JOIN teams ON id = team_id
QUALIFY place <= 10
"""
