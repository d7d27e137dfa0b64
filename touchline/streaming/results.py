"""Incremental updates to match results and team form between daily loads, tolerant of out-of-order data."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.matches import season_year
from touchline.operators import payloads
from touchline.operators.form import (
    FORM_LENGTH,
    validate_form_length,
    collect_latest_results,
)
from touchline.operators.games import get_team_results
from touchline.operators.joins import null_safe_semi_join
from touchline.schemas import MATCHES, REJECTED_RECORDS, TableSpec, hash_bucket_sql
from touchline.session import ensure_parallelism
from touchline.sources.store import Store
from touchline.streaming.runner import cached, build_pruning_predicate, start_job

# Position of a result's source record in the provider's responses.
_LINEAGE_COLUMNS = {
    "sync_id": "bigint",
    "response_id": "bigint",
    "element_index": "int",
}

# A response covers one season of one competition, so the results that it updates share a partition. `league` is
# a hash of the competition id, or of the competition code if the match is not stored. Both columns are immutable.
_PARTITION_COLUMNS = {"season_year": "int", "league": "bigint"}

MATCH_RESULTS = TableSpec(
    "match_results",
    {
        "id": "bigint",
        **{name: MATCHES.columns[name] for name in MATCHES.updatable},
        **_LINEAGE_COLUMNS,
        **_PARTITION_COLUMNS,
    },
    key=("id",),
    partition_by=f"concat_ws('_', season_year, {hash_bucket_sql('league')})",
    sort_by=("id",),
)
MATCH_RESULT_REJECTS = replace(REJECTED_RECORDS, name="match_result_rejects")

# `games` holds the fields needed to order a late-arriving match correctly within the form.
LIVE_TEAM_FORM = TableSpec(
    "live_team_form",
    {
        "team_id": "bigint",
        "games_played": "bigint",
        "last_5_form": "array<string>",
        "games": "array<struct<match_date:timestamp_ntz,match_id:bigint,side:string,result:string>>",
    },
    key=("team_id",),
    partition_by=hash_bucket_sql("team_id"),
    sort_by=("team_id",),
)


def get_newer_results(results: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest record for each match, unless `results` already holds the same or a newer one by lineage."""
    partition_values = F.struct(
        season_year().alias("season_year"), F.xxhash64("code").alias("league")
    )
    latest = records.groupBy("id").agg(
        F.max(F.struct(*_LINEAGE_COLUMNS, *MATCHES.updatable)).alias("last"),
        F.min(partition_values).alias("new_folder"),
    )
    existing = results.join(latest.select("id"), "id", "left_semi").select(
        "id",
        F.struct(*_LINEAGE_COLUMNS).alias("applied"),
        F.struct(*_PARTITION_COLUMNS).alias("folder"),
    )
    return (
        latest.select("id", "last.*", "new_folder")
        .join(existing, "id", "left")
        .where(F.isnull("applied") | (F.struct(*_LINEAGE_COLUMNS) > F.col("applied")))
        .withColumn("folder", F.coalesce("folder", "new_folder"))
        .select("id", *MATCHES.updatable, *_LINEAGE_COLUMNS, "folder.*")
    )


def start_match_results(
    responses: DataFrame, tracked: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert statuses and scores into `match_results`, which is seeded from the stored matches."""
    partition_columns = {
        "season_year": season_year(),
        "league": F.xxhash64("competition_id"),
    }
    initial_results = store.read(MATCHES).withColumns(
        dict.fromkeys(_LINEAGE_COLUMNS, F.lit(None)) | partition_columns
    )
    results = store.table(MATCH_RESULTS, initial=initial_results)

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(
            payloads.with_json_text(
                payloads.match_records(ensure_parallelism(batch), tracked)
            )
        ) as records:
            store.table(MATCH_RESULT_REJECTS).append(
                payloads.get_rejected_records(records), label
            )
            incoming = payloads.filter_valid_records(records)
            existing = results.read().where(
                build_pruning_predicate(incoming.select("id"), "id")
            )
            with cached(get_newer_results(existing, incoming)) as changes:
                results.upsert(changes, label)

    match_responses = responses.where(F.col("kind") == "matches")
    return start_job(match_responses, store, MATCH_RESULTS.name, write_batch, every)


def compute_form_changes(form: DataFrame, results: DataFrame, length: int) -> DataFrame:
    """Return the updated `form` rows for the teams in a batch of `get_team_results` output."""
    batch_counts = results.groupBy("team_id").agg(F.count("*").alias("games_played"))
    existing = null_safe_semi_join(form, batch_counts, ["team_id"])
    totals = (
        batch_counts.unionByName(existing.select("team_id", "games_played"))
        .groupBy(F.col("team_id").alias("counted_team"))
        .agg(F.sum("games_played").alias("games_played"))
    )
    return (
        collect_latest_results(
            results.unionByName(existing.select("team_id", F.inline("games"))), length
        )
        .join(totals, F.col("team_id").eqNullSafe(F.col("counted_team")))
        .withColumn("last_5_form", F.col("games.result"))
    )


def start_team_form(
    matches: DataFrame,
    store: Store,
    every: str | None = None,
    length: int = FORM_LENGTH,
) -> StreamingQuery:
    """Incrementally update `live_team_form`. Each finished match must appear in the stream exactly once."""
    validate_form_length(length)
    form = store.table(LIVE_TEAM_FORM)

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(
            compute_form_changes(form.read(form.partitions_of(batch)), batch, length)
        ) as changes:
            form.upsert(changes, label)

    return start_job(
        get_team_results(matches), store, LIVE_TEAM_FORM.name, write_batch, every
    )
