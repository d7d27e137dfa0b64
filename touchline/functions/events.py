"""Column expressions for the event log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.matches import AWAY, HOME

# Event type codes from the feed that the reports reference explicitly.
GOAL = "GOAL"
YELLOW_CARD = "YELLOW_CARD"
RED_CARD = "RED_CARD"
VAR_REVIEW = "VAR_REVIEW"


def is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def event_team_side() -> Column:
    """Return HOME or AWAY if `team` exactly matches `home_team` or `away_team`, otherwise null."""
    team = F.col("team")
    return F.when(team == F.col("home_team"), HOME).when(
        team == F.col("away_team"), AWAY
    )


def normalize_team_name(name: Column | str) -> Column:
    """Trim and lowercase a team name for matching."""
    return F.lower(F.trim(name))
