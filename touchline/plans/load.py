"""The load: from saved responses to competitions, teams, matches and standings.

Every step can be repeated without effect, and responses are marked as loaded only after the last
step. A load that stops anywhere is therefore completed by simply running it again.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null
from touchline.operators import payloads
from touchline.operators.merge import get_changed_rows, to_signed_deltas
from touchline.schemas import (
    COMPETITIONS,
    LOADED_RESPONSES,
    MATCH_CHANGES,
    MATCHES,
    REJECTED_RECORDS,
    RESPONSE_KEY,
    STANDINGS,
    TEAMS,
    TableSpec,
)
from touchline.session import run_concurrently, materialise, staging
from touchline.sources.serial import append_with_serial_ids
from touchline.sources.store import Store

LOADED_TABLES = (COMPETITIONS, TEAMS, MATCHES, STANDINGS)


class RejectedInputError(ValueError):
    """Raised when a strict load encounters an invalid response or record."""


@dataclass(frozen=True)
class ChangeCounts:
    """The number of rows a load inserted and updated in a table."""

    inserted: int = 0
    changed: int = 0


class ResponseLoader:
    """Run the steps of a single load. Each response kind is parsed on first use and cached."""

    def __init__(
        self, store: Store, responses: DataFrame, tracked: DataFrame, stage: Callable
    ):
        self._store = store
        self._responses = responses
        self._tracked = tracked
        self._stage = stage

    @cached_property
    def competitions(self) -> DataFrame:
        return self._staged(
            payloads.parse_competition_records(self._responses, self._tracked)
        )

    @cached_property
    def teams(self) -> DataFrame:
        return self._staged(payloads.parse_team_records(self._responses, self._tracked))

    @cached_property
    def matches(self) -> DataFrame:
        return self._staged(
            self._linked(payloads.match_records(self._responses, self._tracked))
        )

    @cached_property
    def standings(self) -> DataFrame:
        return self._staged(
            self._linked(payloads.standing_records(self._responses, self._tracked))
        )

    @cached_property
    def syncs(self) -> list[int]:
        return [
            sync_id
            for (sync_id,) in self._responses.select("sync_id").distinct().collect()
        ]

    def parents(self) -> list[DataFrame]:
        """Parse competitions and teams concurrently."""
        return run_concurrently(
            self._store.spark, lambda: self.competitions, lambda: self.teams
        )

    def children(self) -> list[DataFrame]:
        """Parse matches and standings concurrently."""
        self.parents()
        return run_concurrently(
            self._store.spark, lambda: self.matches, lambda: self.standings
        )

    def upsert_competitions(self) -> ChangeCounts:
        return self._upsert(COMPETITIONS, self.competitions)

    def upsert_teams(self) -> ChangeCounts:
        return self._upsert(TEAMS, self.teams)

    def upsert_matches(self) -> ChangeCounts:
        return self._upsert(MATCHES, self.matches)

    def append_standings(self) -> ChangeCounts:
        """Append each valid record once as a new snapshot row, even if its values are unchanged."""
        table = self._store.table(STANDINGS)
        incoming_df = payloads.filter_valid_records(self.standings).withColumnRenamed(
            "fetched_at", "updated_at"
        )
        if table.exists():
            existing_df = table.read().where(F.col("sync_id").isin(self.syncs))
            incoming_df = self._stage(
                incoming_df.join(
                    existing_df, ["code", *payloads.LOAD_ORDER], "left_anti"
                )
            )
        if count := incoming_df.count():
            append_with_serial_ids(table, incoming_df, count, payloads.LOAD_ORDER)
        table.create()
        return ChangeCounts(inserted=count)

    def rejects(self, kind: str | None = None) -> DataFrame:
        """Return rejected records with their JSON text, optionally limited to `matches` or `standings`."""
        if kind:
            return payloads.get_rejected_records(getattr(self, kind))
        return payloads.get_rejected_records(
            *self.parents(),
            *self.children(),
            payloads.reject_unknown_responses(self._responses),
        )

    def quarantine(self, kind: str | None = None) -> None:
        """Write `rejects` to `rejected_records`, replacing earlier rejects from the same responses.

        This removes records that have become valid because of a late-arriving response.
        """
        table = self._store.table(REJECTED_RECORDS)
        rejected_df = self.rejects(kind)
        if not table.exists():
            table.replace(rejected_df)
            return
        sync_partitions = list(map(str, self.syncs))
        processed_df = (
            self._responses.where(F.col("kind") == kind) if kind else self._responses
        )
        table.replace(
            rejected_df.unionByName(
                table.read(sync_partitions).join(
                    processed_df, list(RESPONSE_KEY), "left_anti"
                )
            ),
            only=sync_partitions,
        )

    def mark_loaded(self) -> None:
        table = self._store.table(LOADED_RESPONSES)
        id_mappings_df = payloads.get_competition_id_mappings(self.competitions)
        loaded_df = self._responses.select(*RESPONSE_KEY).join(
            id_mappings_df, list(RESPONSE_KEY), "left"
        )
        table.append(
            loaded_df.join(self._loaded_before(), list(RESPONSE_KEY), "left_anti")
        )

    def _loaded_before(self) -> DataFrame:
        return self._store.table(LOADED_RESPONSES).read(list(map(str, self.syncs)))

    def _staged(self, records_df: DataFrame) -> DataFrame:
        return self._stage(payloads.with_json_text(records_df))

    def _linked(self, records_df: DataFrame) -> DataFrame:
        """Resolve competition and team foreign keys against both stored and incoming records."""
        competitions_df, teams_df = self.parents()
        id_mappings_df = (
            self._loaded_before()
            .where(all_not_null("competition_id"))
            .unionByName(payloads.get_competition_id_mappings(competitions_df))
        )
        team_ids_df = (
            self._store.read(TEAMS)
            .select("id")
            .union(payloads.filter_valid_records(teams_df).select("id"))
        )
        enriched_df = payloads.with_competition(records_df, id_mappings_df)
        return payloads.validate_team_references(enriched_df, team_ids_df.distinct())

    def _upsert(self, spec: TableSpec, records_df: DataFrame) -> ChangeCounts:
        table = self._store.table(spec)
        incoming_df = payloads.filter_valid_records(records_df).withColumnRenamed(
            "fetched_at", "created_at"
        )
        changes_df = self._stage(
            get_changed_rows(table.read(), incoming_df, spec, payloads.LOAD_ORDER)
        )
        counts = ChangeCounts(
            *changes_df.agg(
                F.count_if(F.isnull("stored_values")), F.count("stored_values")
            ).first()
        )
        if counts.inserted or counts.changed:
            if spec is MATCHES:
                write_match_changes(self._store, changes_df)
            else:
                table.upsert(changes_df)
        table.create()
        return counts


def write_match_changes(store: Store, changes_df: DataFrame) -> None:
    """Upsert match changes from `get_changed_rows` and log signed deltas for incremental statistics updates.

    The match table's `changes_since` metadata records the version after which `match_changes` has no gaps.
    """
    matches_table = store.table(MATCHES)
    state = matches_table.state()
    if state.version:
        deltas_df = to_signed_deltas(changes_df, MATCHES).withColumn(
            "version", F.lit(state.version + 1)
        )
        store.table(MATCH_CHANGES).replace(deltas_df, only=[str(state.version + 1)])
    matches_table.upsert(
        changes_df,
        changes_since=state.notes.get("changes_since", max(state.version, 1)),
    )


@contextmanager
def open_load(
    store: Store, responses: DataFrame, tracked: DataFrame
) -> Iterator[ResponseLoader]:
    """Yield a `ResponseLoader` whose parsed records stay staged until the context exits."""
    with staging(store.spark) as stage:
        yield ResponseLoader(store, responses, tracked, stage)


def get_pending_responses(
    store: Store, responses: DataFrame, tracked: DataFrame
) -> DataFrame | None:
    """Return responses from the earliest incompletely loaded sync onward, or None if all are loaded.

    Previously loaded responses in that range are reprocessed, so a late-arriving response cannot overwrite newer
    data and the records that depend on it get loaded. Responses for competitions that are no longer tracked are not
    reprocessed. Finding the earliest sync reads only keys; response bodies from older syncs are never read.
    """
    loaded_table = store.table(LOADED_RESPONSES)
    if not loaded_table.exists():
        return responses
    unloaded_df = responses.join(loaded_table.read(), list(RESPONSE_KEY), "left_anti")
    min_sync_id = unloaded_df.agg(F.min("sync_id")).first()[0]
    if min_sync_id is None:
        return None
    is_pending = F.col("sync_id") >= min_sync_id
    untracked_df = (
        loaded_table.read()
        .where(is_pending)
        .join(tracked, "code", "left_anti")
        .select(*RESPONSE_KEY)
    )
    return responses.where(is_pending).join(
        materialise(untracked_df), list(RESPONSE_KEY), "left_anti"
    )


def load_responses(
    store: Store, responses: DataFrame, tracked: DataFrame, strict: bool = False
) -> dict[str, ChangeCounts]:
    """Load all pending responses, parent tables first, and return the change counts by table name.

    Missing tables are created. Invalid responses and records are quarantined in `rejected_records`. In `strict`
    mode they raise `RejectedInputError` instead, before anything is written.
    """
    pending_df = get_pending_responses(store, responses, tracked)
    if pending_df is None:
        return {spec.name: ChangeCounts() for spec in LOADED_TABLES}
    with open_load(store, pending_df, tracked) as loader:
        if strict and (rejected_row := loader.rejects().drop("json_text").first()):
            raise RejectedInputError(f"rejected: {rejected_row.asDict()}")
        loader.parents()
        competition_counts, team_counts, _ = run_concurrently(
            store.spark,
            loader.upsert_competitions,
            loader.upsert_teams,
            loader.children,
        )
        match_counts, standings_counts, _ = run_concurrently(
            store.spark,
            loader.upsert_matches,
            loader.append_standings,
            loader.quarantine,
        )
        loader.mark_loaded()
    change_counts = (competition_counts, team_counts, match_counts, standings_counts)
    return {spec.name: counts for spec, counts in zip(LOADED_TABLES, change_counts)}
