"""Column expressions for the match table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider's codes for a match's status and winner.
FINISHED = "FINISHED"
OPEN_STATUSES = ("SCHEDULED", "TIMED", "IN_PLAY", "PAUSED")
HOME_TEAM, DRAW, AWAY_TEAM = OUTCOMES = ("HOME_TEAM", "DRAW", "AWAY_TEAM")

HOME, AWAY = "HOME", "AWAY"
WIN_POINTS, DRAW_POINTS = 3, 1
SEASON_START_MONTH = 7


def is_finished() -> Column:
    return F.col("status") == FINISHED


def has_two_teams() -> Column:
    """Return true where both team ids are non-null and distinct."""
    return F.col("home_team_id") != F.col("away_team_id")


def has_outcome() -> Column:
    """Return true where the match is finished and `winner` is one of the provider's three codes."""
    return is_finished() & F.col("winner").isin(*OUTCOMES)


def match_goals() -> Column:
    """Return the sum of home and away goals, or null if either is null."""
    return F.col("home_goals").cast("bigint") + F.col("away_goals")


def season_year() -> Column:
    """Return the start year of the match's season."""
    return F.year("match_date") - (F.month("match_date") < SEASON_START_MONTH).cast(
        "int"
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(F.to_date(timestamp), "month")


def select_by_side(home: Column | str, away: Column | str) -> Column:
    """Select `home` or `away` based on the `side` column, or null if it matches neither."""
    home, away = (
        F.col(value) if isinstance(value, str) else value for value in (home, away)
    )
    return F.when(F.col("side") == HOME, home).when(F.col("side") == AWAY, away)
