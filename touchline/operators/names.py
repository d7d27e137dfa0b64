"""Entity resolution between the event feed's free-text team names and stored teams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null
from touchline.functions.events import normalize_team_name
from touchline.session import checkpointed, ensure_parallelism


def _count_feed_names(events: DataFrame) -> DataFrame:
    return (
        events.where(all_not_null("team"))
        .groupBy(F.col("team").alias("feed_name"))
        .agg(F.count("*").alias("events"))
        .withColumn("plain", normalize_team_name("feed_name"))
    )


def resolve_event_teams(events: DataFrame, teams: DataFrame) -> DataFrame:
    """Match each feed name to teams by name, falling back to short name. Only a unique match gets an id."""
    name_variants = teams.unpivot(
        "id", ["name", "short_name"], "matched_on", "spelling"
    )
    # 'name' sorts before 'short_name', so the minimum struct is the preferred match.
    best_candidates = (
        name_variants.groupBy(
            normalize_team_name("spelling").alias("plain"), "matched_on"
        )
        .agg(F.count("*").alias("candidates"), F.min("id").alias("team_id"))
        .where(F.col("plain") != "")
        .groupBy("plain")
        .agg(F.min(F.struct("matched_on", "candidates", "team_id")).alias("best"))
    )
    return (
        _count_feed_names(events)
        .join(best_candidates, "plain", "left")
        .select(
            "feed_name",
            "events",
            "best.matched_on",
            F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
            F.when(F.col("best.candidates") == 1, F.col("best.team_id")).alias(
                "team_id"
            ),
        )
    )


def _digest(column: str) -> Column:
    return F.unhex(F.md5(column))


def _find_edit_candidates(texts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the digest pairs of all `text` and `target` values within edit distance 1.

    Two strings are one edit apart if deleting a character from one gives the other, or deleting the
    same position from both gives the same string. The join key is the hash of (position, remainder),
    with position 0 for an unmodified target, so strings that only share a prefix or a suffix are never
    paired. Digests replace the strings to keep the rows narrow regardless of name length.
    """
    position, no_deletion = F.col("at"), F.lit(0)

    def explode_positions(
        df: DataFrame, column: str, extra_positions: int
    ) -> DataFrame:
        positions = F.explode(
            F.sequence(no_deletion, F.length(column) + extra_positions)
        )
        return df.withColumn(f"{column}_digest", _digest(column)).withColumn(
            "at", positions
        )

    def delete_char(column: str) -> Column:
        return F.concat(F.left(column, position - 1), F.substr(column, position + 1))

    remainder = delete_char("text")
    substitution = (position, remainder)
    insertion = (no_deletion, remainder)
    deletion = (position, F.col("text"))
    join_keys = F.array(
        *(F.xxhash64(*edit) for edit in (substitution, insertion, deletion))
    )
    text_keys = explode_positions(texts, "text", 1).select(
        "text_digest", F.explode(join_keys).alias("key")
    )
    target_keys = explode_positions(targets, "target", 0).select(
        "target_digest", F.xxhash64(position, delete_char("target")).alias("key")
    )
    return (
        text_keys.join(target_keys, "key")
        .select("text_digest", "target_digest")
        .distinct()
    )


def find_misspelt_team_names(events: DataFrame, teams: DataFrame) -> DataFrame:
    """For each feed name that matches no team name, suggest all teams at Levenshtein distance 1."""
    known_teams = teams.select(
        F.col("id").alias("team_id"),
        F.col("name").alias("team_name"),
        normalize_team_name("name").alias("target"),
    )
    targets = checkpointed(known_teams.select("target").distinct())
    unmatched = checkpointed(
        _count_feed_names(events)
        .withColumnRenamed("plain", "text")
        .join(targets, F.col("text") == F.col("target"), "left_anti")
    )
    return (
        _find_edit_candidates(
            ensure_parallelism(unmatched), ensure_parallelism(targets)
        )
        .join(unmatched, F.col("text_digest") == _digest("text"))
        .join(known_teams, F.col("target_digest") == _digest("target"))
        .where(F.levenshtein("text", "target", 1) == 1)
        .select("feed_name", "team_id", "team_name", "events")
    )
