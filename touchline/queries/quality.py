"""Data quality checks for the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import quality
from touchline.plans.refresh import refresh_team_stats
from touchline.queries.teams import TEAM_STATS_SQL
from touchline.queries.workspace import Workspace
from touchline.schemas import (
    BASE_TABLES,
    COMPETITIONS,
    MATCHES,
    STANDINGS,
    TEAM_STATS,
    TEAMS,
    TableSpec,
)
from touchline.sources.exports import get_export_name

# Default `as_of` timestamps for the checks: the export time of the stored tables and
# the start time of the last saved sync.
EXPORTED_AT = datetime(2025, 2, 24, 6)
LAST_SYNC_AT = datetime(2025, 3, 17, 6)


def _read_checked_tables(data: Workspace, *specs: TableSpec) -> quality.CheckedTables:
    return {get_export_name(spec): (spec, data.read(spec)) for spec in specs}


def recent_match_count(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_SYNC_AT
) -> DataFrame:
    """Count matches dated within the last seven days or in the future, relative to `as_of`."""
    return quality.count_recent_matches(Workspace(spark, data_dir).matches, as_of)


RECENT_MATCH_COUNT_SQL = f"""
SELECT count(*) AS recent_matches FROM stored_matches
WHERE match_date > TIMESTAMP '{LAST_SYNC_AT}' - INTERVAL 7 DAY
"""


def quality_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_SYNC_AT
) -> DataFrame:
    """Refresh the team statistics and report whether they would pass the daily job's quality gate."""
    store = Workspace(spark, data_dir).new_store(MATCHES)
    refresh_team_stats(store)
    return quality.build_quality_report(
        store.read(MATCHES), store.read(TEAM_STATS), as_of
    )


QUALITY_GATE_SQL = f"""
SELECT ({RECENT_MATCH_COUNT_SQL}) AS recent_matches, count(*) AS teams_computed, count(*) > 0 AS passed
FROM ({TEAM_STATS_SQL})
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches and standings whose foreign keys reference a missing competition or team."""
    data = Workspace(spark, data_dir)
    return quality.find_orphan_references(
        _read_checked_tables(data, COMPETITIONS, TEAMS, MATCHES, STANDINGS)
    )


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(f"""
    SELECT '{get_export_name(spec)}' AS table_name, id AS row_id, '{column}' AS column_name,
           {column} AS missing_id
    FROM {get_export_name(spec)} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})
    """ for spec in BASE_TABLES for column, parent in spec.references.items())


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each unique-key, not-null and max-length constraint on the five base tables."""
    return quality.count_constraint_violations(
        _read_checked_tables(Workspace(spark, data_dir), *BASE_TABLES)
    )


CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{get_export_name(spec)}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           count(*) AS violations
    FROM (SELECT {column} FROM {get_export_name(spec)} {violation_clause})
    """
    for spec in BASE_TABLES
    for column, rule, violation_clause in [
        ("id", "unique", "GROUP BY id HAVING count(id) > 1"),
        *((name, "not_null", f"WHERE {name} IS NULL") for name in spec.required),
        *(
            (name, "max_length", f"WHERE length({name}) > {limit}")
            for name, limit in spec.max_lengths.items()
        ),
    ]
)


def match_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished matches that are duplicates or have a missing or inconsistent result."""
    return quality.audit_match_results(Workspace(spark, data_dir).matches)


MATCH_RESULT_AUDIT_SQL = """
WITH finished AS (
    SELECT *, min(id) OVER (PARTITION BY home_team_id, away_team_id, match_date) AS first_id,
           home_team_id IS NULL OR away_team_id IS NULL AS no_team,
           home_goals IS NULL OR away_goals IS NULL AS no_score,
           coalesce(winner, '') NOT IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW') AS no_winner,
           ['AWAY_TEAM', 'DRAW', 'HOME_TEAM'][2 + sign(home_goals::BIGINT - away_goals)] AS implied
    FROM stored_matches WHERE status = 'FINISHED'
)
SELECT id AS match_id, flaw, if(flaw = 'duplicate', first_id, NULL) AS original_id
FROM (SELECT id, first_id, unnest([
          if(no_score, 'missing_score', NULL),
          if(no_winner, 'missing_winner', NULL),
          if(NOT no_score AND NOT no_winner AND winner <> implied, 'winner_against_score', NULL),
          if(no_team, 'missing_team', NULL),
          if(home_team_id = away_team_id, 'same_team', NULL),
          if(id > first_id AND NOT no_team AND match_date IS NOT NULL, 'duplicate', NULL)]) AS flaw
      FROM finished)
WHERE flaw IS NOT NULL
"""


def competition_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Report each competition's latest result date, latest standings update and overdue match count."""
    data = Workspace(spark, data_dir)
    return quality.compute_competition_freshness(
        data.competitions, data.matches, data.standings, as_of
    )


COMPETITION_FRESHNESS_SQL = f"""
SELECT c.id AS competition_id,
       count(*) FILTER (match_date > TIMESTAMP '{EXPORTED_AT}' - INTERVAL 7 DAY) AS recent_matches,
       count(*) FILTER (match_date <= TIMESTAMP '{EXPORTED_AT}' - INTERVAL 7 DAY
                        AND status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED')) AS overdue_matches,
       max(match_date) FILTER (status = 'FINISHED') AS last_finished,
       (SELECT max(updated_at) FROM standings s WHERE s.competition_id = c.id) AS last_standings
FROM competitions c LEFT JOIN stored_matches m ON m.competition_id = c.id
GROUP BY c.id
"""
