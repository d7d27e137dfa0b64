"""Event feed monitoring: message loss, latency, coverage and hot keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null
from touchline.functions.matches import month_start
from touchline.functions.times import seconds_between
from touchline.operators.messages import decode_messages
from touchline.operators.ordered import as_of_join, running_max, build_ordered_groups
from touchline.session import materialise

LATE_THRESHOLD_SECONDS = 60
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Bounds the quantile rank error to 1/2000 of a day's messages.
QUANTILE_ACCURACY = 2000

# Each HyperLogLog sketch has 2^14 registers, for a standard error of about 0.8 percent.
HLL_LG_CONFIG_K = 14

# Offsets are aggregated in blocks of 2^14, which are then merged into ranges of 2^32.
_BLOCK_BITS, _STRETCH_BITS = 14, 32


def audit_topic_offsets(messages: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages and offset gaps for each topic partition.

    To avoid sorting a hot partition in a single task, offsets are aggregated in fixed-size blocks
    and only the summaries of adjacent blocks are compared.
    """
    offsets = F.col("offsets")
    gap_sizes = F.transform(
        offsets, lambda offset, i: offset - F.get(offsets, i - 1) - 1
    )
    blocks = (
        messages.groupBy("topic_partition", F.shiftright("topic_offset", _BLOCK_BITS))
        .agg(
            F.count("*").alias("deliveries"),
            F.sort_array(F.collect_set("topic_offset")).alias("offsets"),
        )
        .withColumn("holes", F.filter(gap_sizes, lambda gap_size: gap_size > 0))
        .select(
            "topic_partition",
            "deliveries",
            F.size(offsets).alias("messages"),
            F.array_min(offsets).alias("first_offset"),
            F.array_max(offsets).alias("last_offset"),
            F.size("holes").alias("gaps"),
            F.array_max("holes").alias("longest_gap"),
        )
    )
    range_id = F.shiftright("first_offset", _STRETCH_BITS)
    ranges = _merge_offset_ranges(
        blocks.withColumn("stretch", range_id), "topic_partition", "stretch"
    )
    return _merge_offset_ranges(ranges, "topic_partition")


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge the summaries of disjoint offset ranges per key, including the gaps between ranges."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    message_count = F.sum("messages")
    return (
        ranges.withColumn(
            "hole", F.col("first_offset") - F.lag("last_offset").over(offset_window) - 1
        )
        .groupBy(*keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            message_count.alias("messages"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset + 1 - message_count).alias("missing_offsets"),
            (F.sum("gaps") + F.count_if(F.col("hole") > 0)).alias("gaps"),
            F.greatest(F.max("longest_gap"), F.max("hole"), F.lit(0)).alias(
                "longest_gap"
            ),
        )
    )


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute a consumer group's lag on its topic partition at each offset commit.

    `offset_lag` is measured from `head_offset`, the broker's highest offset at commit time plus one.
    `wait_seconds` is the age of the next unread message. Commits and messages are sorted together, once by
    time and once by offset, which avoids a range join and splits hot partitions across tasks.
    """
    message_offsets = messages.select("topic_partition", "topic_offset", "broker_time")
    timeline = commits.where(all_not_null("next_offset")).unionByName(
        message_offsets.withColumnRenamed("broker_time", "committed_at"),
        allowMissingColumns=True,
    )
    # Messages have a null commit id, so they sort before commits with the same timestamp.
    commits_with_head = materialise(
        build_ordered_groups(
            timeline, ["topic_partition"], ["committed_at", "commit_id", "topic_offset"]
        )
        .running(head_offset=running_max(F.col("topic_offset") + 1))
        .where(all_not_null("commit_id"))
        .rows()
    )
    # Invert the offsets so the backward as-of join finds the first message at or after the committed offset.
    inverted_commits = commits_with_head.withColumn(
        "inverted", F.bitwise_not("next_offset")
    )
    inverted_messages = message_offsets.withColumn(
        "topic_offset", F.bitwise_not("topic_offset")
    )
    wait_seconds = seconds_between(F.col("latest.broker_time"), F.col("committed_at"))
    return as_of_join(
        inverted_commits,
        inverted_messages,
        ["topic_partition"],
        "inverted",
        ["topic_offset"],
    ).select(
        "commit_id",
        "group_name",
        "topic_partition",
        "committed_at",
        "head_offset",
        (F.col("head_offset") - F.col("next_offset")).alias("offset_lag"),
        F.greatest(wait_seconds, F.lit(0.0)).alias("wait_seconds"),
    )


def estimate_event_delays(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of the event-to-broker delay in seconds, per broker arrival date."""
    delay = seconds_between(F.col("event_time"), F.col("broker_time"))
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        decode_messages(messages)
        .where(all_not_null("event_time"))
        .withColumn("delay", delay)
        .groupBy(F.to_date("broker_time").alias("broker_day"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("delay") > LATE_THRESHOLD_SECONDS).alias("late_messages"),
            *(quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
        )
    )


def build_daily_coverage_sketches(events: DataFrame) -> DataFrame:
    """Summarise each day's match ids and team names in HyperLogLog sketches of bounded size."""
    # Names are hashed first because the sketch would skip an empty string.
    team_hash = F.when(all_not_null("team"), F.xxhash64("team"))
    return (
        events.where(all_not_null("event_time"))
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.max("id").alias("last_id"),
            F.hll_sketch_agg("match_id", HLL_LG_CONFIG_K).alias("matches"),
            F.hll_sketch_agg(team_hash, HLL_LG_CONFIG_K).alias("teams"),
        )
    )


def merge_coverage_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches for the same day, such as a stored sketch and one built from late-arriving events."""
    return sketches.groupBy("day").agg(
        F.sum("events").alias("events"),
        F.max("last_id").alias("last_id"),
        F.hll_union_agg("matches").alias("matches"),
        F.hll_union_agg("teams").alias("teams"),
    )


def estimate_coverage_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct matches and team names per day, per month and overall from daily sketches."""

    def estimate_distinct(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column)).alias(
            f"approx_{sketch_column}"
        )

    level = (
        F.when(all_not_null("day"), "day")
        .when(all_not_null("month"), "month")
        .otherwise("all")
    )
    return (
        sketches.withColumn("month", month_start("day"))
        .rollup("month", "day")
        .agg(
            F.sum("events").alias("events"),
            estimate_distinct("matches"),
            estimate_distinct("teams"),
        )
        .withColumns({"level": level, "period_start": F.coalesce("day", "month")})
        .select("level", "period_start", "events", "approx_matches", "approx_teams")
    )


def find_hot_matches(events: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find match ids that account for at least `1 / share_denominator` of the log rows with a match id.

    The counts are exact: partial aggregation reduces a hot key to one row per task, and a match's
    events are clustered in the log, so a sketch would save little.
    """
    match_events = events.where(all_not_null("match_id"))
    return (
        match_events.groupBy("match_id")
        .agg(F.count("*").alias("approx_events"))
        .withColumn("total_events", match_events.agg(F.count("*")).scalar())
        .where(F.col("approx_events") * share_denominator >= F.col("total_events"))
    )
