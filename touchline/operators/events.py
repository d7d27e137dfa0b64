"""Reports over the log of live match events.

Producer retries can log the same event under several ids. Reports that count on-pitch events
first deduplicate on every column except the id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null
from touchline.functions.events import (
    GOAL,
    RED_CARD,
    YELLOW_CARD,
    event_team_side,
    is_event_type,
)
from touchline.functions.matches import AWAY, HOME, select_by_side, season_year
from touchline.operators.games import filter_finished_matches, explode_match_sides
from touchline.operators.joins import skew_join
from touchline.operators.ordered import (
    running_max,
    nulls_last,
    build_ordered_groups,
    total,
)
from touchline.schemas import EVENT_VALUE_COLUMNS
from touchline.session import checkpointed

TIME_BUCKET_MINUTES = 15
FULL_TIME_MINUTE = 90


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event, keeping the smallest `id` among its duplicates."""
    return events.groupBy(*EVENT_VALUE_COLUMNS).agg(F.min("id").alias("id"))


def count_events_per_match(
    events: DataFrame, is_relevant: Column, **conditions: Column
) -> DataFrame:
    """Count distinct events matching `is_relevant` and each condition, for every match `id` in the log.

    Conditions can reference the event columns and `side`. Irrelevant events only establish that the
    feed covered the match; their values are nulled so they are deduplicated before the shuffle.
    """
    detail_columns = [column for column in EVENT_VALUE_COLUMNS if column != "match_id"]
    return (
        events.where(all_not_null("match_id"))
        .withColumn("is_relevant", F.coalesce(is_relevant, F.lit(False)))
        .withColumns(
            {
                column: F.when(F.col("is_relevant"), F.col(column))
                for column in detail_columns
            }
        )
        .select("is_relevant", *EVENT_VALUE_COLUMNS)
        .distinct()
        .withColumn("side", event_team_side())
        .groupBy(F.col("match_id").alias("id"))
        .agg(
            *(
                F.count_if(F.col("is_relevant") & condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def reconcile_event_scores(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare the feed's goal counts with the final score of each finished match it covered."""
    side = F.col("side")
    conditions = {
        "feed_home_goals": side == HOME,
        "feed_away_goals": side == AWAY,
        "unassigned_goals": side.isNull(),
    }
    scores_agree = F.expr(
        "home_goals <=> feed_home_goals AND away_goals <=> feed_away_goals"
    )
    return (
        filter_finished_matches(matches)
        .join(count_events_per_match(events, is_event_type(GOAL), **conditions), "id")
        .withColumnRenamed("id", "match_id")
        .select(
            "match_id",
            "home_goals",
            "away_goals",
            *conditions,
            scores_agree.alias("agrees"),
        )
    )


def build_discipline_table(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Count cards per team, competition and season for matches covered by the feed."""
    is_home = F.col("side") == HOME
    is_away = F.col("side") == AWAY
    card_counts = count_events_per_match(
        events,
        is_event_type(YELLOW_CARD, RED_CARD),
        home_yellow=is_home & is_event_type(YELLOW_CARD),
        away_yellow=is_away & is_event_type(YELLOW_CARD),
        home_red=is_home & is_event_type(RED_CARD),
        away_red=is_away & is_event_type(RED_CARD),
    )
    return (
        explode_match_sides(
            matches.where(all_not_null("competition_id", "match_date")).join(
                card_counts, "id"
            )
        )
        .where(all_not_null("team_id"))
        .groupBy("competition_id", season_year().alias("season_year"), "team_id")
        .agg(
            F.count("*").alias("covered_games"),
            F.sum(select_by_side("home_yellow", "away_yellow")).alias("yellow_cards"),
            F.sum(select_by_side("home_red", "away_red")).alias("red_cards"),
        )
    )


def build_goal_timeline(events: DataFrame) -> DataFrame:
    """Return the running score after each goal, flagging goals that put a previously trailing team ahead."""
    raw_goals = events.where(
        is_event_type(GOAL) & all_not_null("match_id") & event_team_side().isNotNull()
    )
    goals = checkpointed(
        deduplicate_events(raw_goals).select(
            "id", "match_id", "minute", "event_time", event_team_side().alias("side")
        )
    )
    sort_keys = [*nulls_last("minute"), *nulls_last("event_time"), "id"]
    home_lead = F.col("home_score") - F.col("away_score")
    takes_lead = select_by_side(home_lead, -home_lead) == 1
    return (
        build_ordered_groups(goals, ["match_id"], sort_keys)
        .running(
            home_score=total((F.col("side") == HOME).cast("int")),
            away_score=total((F.col("side") == AWAY).cast("int")),
        )
        .running(
            home_trailed=running_max(home_lead < 0),
            away_trailed=running_max(home_lead > 0),
        )
        .rows()
        .select(
            F.col("id").alias("event_id"),
            "match_id",
            "minute",
            "side",
            "home_score",
            "away_score",
            (takes_lead & select_by_side("home_trailed", "away_trailed")).alias(
                "comeback"
            ),
        )
    )


def compute_red_card_impact(events: DataFrame) -> DataFrame:
    """Count the penalised team's goals scored and conceded up to and after each red card.

    To avoid joining cards to individual goals, each card is joined on its minute to cumulative
    per-minute goal counts. Each window partition therefore holds one row per match minute.
    """
    raw_events = events.where(
        is_event_type(GOAL, RED_CARD) & all_not_null("match_id", "team", "minute")
    )
    deduped = checkpointed(
        deduplicate_events(raw_events).select(
            "id", "match_id", "team", "minute", "event_type"
        )
    )

    def with_goal_counts(cards: DataFrame, prefix: str, *keys: str) -> DataFrame:
        match_window = Window.partitionBy(*keys)
        goals_before = F.sum("goals").over(match_window.orderBy("minute"))
        goals_after = F.sum("goals").over(match_window) - goals_before
        counts_by_minute = (
            deduped.groupBy(*keys, "minute")
            .agg(
                F.count_if(is_event_type(GOAL)).alias("goals"),
                F.bool_or(is_event_type(RED_CARD)).alias("has_card"),
            )
            .withColumns(
                {f"{prefix}_before": goals_before, f"{prefix}_after": goals_after}
            )
            .where("has_card")
            .drop("goals", "has_card")
        )
        return skew_join(cards, counts_by_minute, [*keys, "minute"])

    cards = with_goal_counts(
        deduped.where(is_event_type(RED_CARD)), "scored", "match_id", "team"
    )
    return with_goal_counts(cards, "all", "match_id").select(
        F.col("id").alias("event_id"),
        "match_id",
        "team",
        "minute",
        "scored_before",
        (F.col("all_before") - F.col("scored_before")).alias("conceded_before"),
        "scored_after",
        (F.col("all_after") - F.col("scored_after")).alias("conceded_after"),
    )


def event_minute_profile(events: DataFrame) -> DataFrame:
    """Compute the distribution of raw log rows across 15-minute buckets for each event type."""
    minute = F.col("minute")
    bucket = F.when(minute.isNull() | (minute < 1), "unknown")
    for end in range(TIME_BUCKET_MINUTES, FULL_TIME_MINUTE + 1, TIME_BUCKET_MINUTES):
        bucket = bucket.when(minute <= end, f"{end - TIME_BUCKET_MINUTES + 1}-{end}")
    type_total = F.sum("events").over(Window.partitionBy("event_type"))
    return (
        events.groupBy(
            "event_type", bucket.otherwise(f"{FULL_TIME_MINUTE + 1}+").alias("band")
        )
        .agg(F.count("*").alias("events"))
        .withColumn("share", F.col("events") / type_total)
    )


def enrich_events(
    events: DataFrame, matches: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Add competition, matchday and team id to each event, with nulls for unmatched lookups.

    The match table is first semi-joined to the ids in `events`, so a small batch does not shuffle it.
    """
    competition_names = competitions.selectExpr(
        "id AS competition_id", "name AS competition"
    )
    match_lookup = (
        matches.withColumnRenamed("id", "match_id")
        .join(events.select("match_id").distinct(), "match_id", "left_semi")
        .join(competition_names, "competition_id", "left")
        .withColumn("is_stored", F.lit(True))
    )
    return (
        skew_join(events, match_lookup, ["match_id"], "left")
        .withColumn("side", event_team_side())
        .select(
            "id",
            "match_id",
            "event_type",
            F.isnotnull("is_stored").alias("known_match"),
            "competition_id",
            "competition",
            "matchday",
            select_by_side("home_team_id", "away_team_id").alias("team_id"),
        )
    )
