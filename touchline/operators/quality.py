"""Data quality checks for stored tables: constraints, referential integrity, results and freshness."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null
from touchline.functions.matches import (
    AWAY_TEAM,
    DRAW,
    HOME_TEAM,
    OPEN_STATUSES,
    OUTCOMES,
    is_finished,
)
from touchline.functions.times import timestamp_literal
from touchline.operators.games import filter_finished_matches
from touchline.operators.joins import skew_join
from touchline.operators.reports import combine_scalar_aggregates
from touchline.schemas import TableSpec

RECENT_WINDOW = timedelta(days=7)

# The spec and data of each table to check, keyed by the name used in reports.
CheckedTables = Mapping[str, tuple[TableSpec, DataFrame]]


def _is_recent(as_of: datetime) -> Column:
    return F.col("match_date") > timestamp_literal(as_of - RECENT_WINDOW)


def count_recent_matches(matches: DataFrame, as_of: datetime) -> DataFrame:
    """Count matches of any status dated within the week before `as_of`, or later."""
    return matches.where(_is_recent(as_of)).agg(F.count("*").alias("recent_matches"))


def build_quality_report(
    matches: DataFrame, stats: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a one-row report that passes if any team has statistics, even with no recent matches."""
    team_count = stats.agg(F.count("*").alias("teams_computed"))
    return combine_scalar_aggregates(
        count_recent_matches(matches, as_of), team_count
    ).withColumn("passed", F.col("teams_computed") > 0)


def count_constraint_violations(tables: CheckedTables) -> DataFrame:
    """Count each table's `not_null`, `unique` and `max_length` violations, including zero counts."""

    def build_check(table: str, column: str, rule: str, is_violation: Column) -> Column:
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count_if(is_violation).alias("violations"),
        )

    result_dfs = []
    for table, (spec, df) in tables.items():
        row_checks = [
            build_check(table, column, "not_null", F.isnull(column))
            for column in spec.required
        ]
        row_checks += [
            build_check(table, column, "max_length", F.length(column) > limit)
            for column, limit in spec.max_lengths.items()
        ]
        unique_check = build_check(
            table, ",".join(spec.key), "unique", F.col("count") > 1
        )
        key_counts = df.where(all_not_null(*spec.key)).groupBy(*spec.key).count()
        result_dfs += [
            df.agg(F.array(*row_checks).alias("findings")),
            key_counts.agg(F.array(unique_check)),
        ]
    return reduce(DataFrame.union, result_dfs).select(F.inline("findings"))


def find_orphan_references(tables: CheckedTables) -> DataFrame:
    """Return each non-null foreign key with no matching `id` in its parent table.

    All references to the same parent are unioned, so there is one anti join per parent.
    """
    orphan_dfs = []
    for parent_spec, parent_df in tables.values():
        reference_dfs = [
            df.unpivot("id", fk_columns, "column_name", "missing_id").select(
                F.lit(table).alias("table_name"),
                F.col("id").alias("row_id"),
                "column_name",
                "missing_id",
            )
            for table, (spec, df) in tables.items()
            if (
                fk_columns := [
                    c
                    for c, target in spec.references.items()
                    if target == parent_spec.name
                ]
            )
        ]
        if reference_dfs:
            references = reduce(DataFrame.union, reference_dfs).where(
                all_not_null("missing_id")
            )
            orphan_dfs.append(
                references.join(
                    parent_df, F.col("missing_id") == F.col("id"), "left_anti"
                )
            )
    return reduce(DataFrame.union, orphan_dfs)


def audit_match_results(matches: DataFrame) -> DataFrame:
    """Return the data quality issues in finished matches that would silently distort team statistics."""
    finished = filter_finished_matches(matches)
    home = F.col("home_goals")
    away = F.col("away_goals")
    winner = F.col("winner")
    expected_winner = (
        F.when(home > away, HOME_TEAM)
        .when(home < away, AWAY_TEAM)
        .when(home == away, DRAW)
    )
    issue_conditions = {
        "missing_score": ~all_not_null("home_goals", "away_goals"),
        "missing_winner": winner.isNull() | ~winner.isin(*OUTCOMES),
        "winner_against_score": winner.isin(*OUTCOMES) & (winner != expected_winner),
        "missing_team": ~all_not_null("home_team_id", "away_team_id"),
        "same_team": F.col("home_team_id") == F.col("away_team_id"),
    }
    issue_labels = F.array(
        *(F.when(condition, label) for label, condition in issue_conditions.items())
    )
    issues = finished.select("id", F.explode(issue_labels).alias("flaw")).where(
        all_not_null("flaw")
    )

    fixture_key = ["home_team_id", "away_team_id", "match_date"]
    keyed_matches = finished.where(all_not_null(*fixture_key))
    duplicate_keys = (
        keyed_matches.groupBy(*fixture_key)
        .agg(F.min("id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    duplicates = (
        skew_join(keyed_matches, duplicate_keys, fixture_key)
        .where(F.col("id") > F.col("original_id"))
        .select("id", F.lit("duplicate").alias("flaw"), "original_id")
    )
    return issues.unionByName(duplicates, allowMissingColumns=True).withColumnRenamed(
        "id", "match_id"
    )


def compute_competition_freshness(
    competitions: DataFrame, matches: DataFrame, standings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each competition's recent and overdue match counts and latest result and standings times."""
    is_overdue = ~_is_recent(as_of) & F.col("status").isin(*OPEN_STATUSES)
    match_freshness = matches.groupBy("competition_id").agg(
        F.count_if(_is_recent(as_of)).alias("recent_matches"),
        F.count_if(is_overdue).alias("overdue_matches"),
        F.max(F.when(is_finished(), F.col("match_date"))).alias("last_finished"),
    )
    standings_freshness = standings.groupBy("competition_id").agg(
        F.max("updated_at").alias("last_standings")
    )
    return (
        competitions.select(F.col("id").alias("competition_id"))
        .join(match_freshness, "competition_id", "left")
        .join(standings_freshness, "competition_id", "left")
        .fillna(0, ["recent_matches", "overdue_matches"])
    )
