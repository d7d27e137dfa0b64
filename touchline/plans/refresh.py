"""Full and incremental refreshes of the derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.feed_health import (
    build_daily_coverage_sketches,
    merge_coverage_sketches,
)
from touchline.operators.form import FORM_LENGTH, validate_form_length, team_form
from touchline.operators.games import (
    diff_team_aggregates,
    compute_team_aggregates,
    apply_match_deltas,
)
from touchline.operators.merge import DELETED
from touchline.operators.standings import build_standings_history
from touchline.schemas import (
    FEED_COVERAGE,
    LIVE_EVENTS,
    MATCH_CHANGES,
    MATCHES,
    STANDINGS,
    STANDINGS_HISTORY,
    TEAM_FORM,
    TEAM_MEASURES,
    TEAM_AGGREGATES,
)
from touchline.session import run_concurrently, materialise
from touchline.sources.store import Store


def refresh_team_stats(store: Store) -> None:
    """Recompute and overwrite `team_stats_agg`, recording the source match table version in its metadata."""
    matches_table = store.table(MATCHES)
    store.table(TEAM_AGGREGATES).replace(
        compute_team_aggregates(matches_table.read()),
        matches_version=matches_table.state().version,
    )


def refresh_derived(store: Store, form_length: int = FORM_LENGTH) -> None:
    """Recompute and overwrite `team_stats_agg` and `team_form`."""
    validate_form_length(form_length)
    form_df = team_form(store.read(MATCHES), form_length)
    run_concurrently(
        store.spark,
        lambda: refresh_team_stats(store),
        lambda: store.table(TEAM_FORM).replace(form_df),
    )


def update_team_stats(store: Store) -> DataFrame:
    """Incrementally update `team_stats_agg` and return the changed rows.

    The old and new versions of matches changed since the last update are applied as signed deltas, so no other
    matches are read. If the match table was written outside a load, such as by an import, no deltas are
    recorded and the statistics are fully recomputed.
    """
    matches_table = store.table(MATCHES)
    aggregates_table = store.table(TEAM_AGGREGATES)
    state = matches_table.state()
    applied_version = aggregates_table.state().notes.get("matches_version", -1)
    if applied_version >= state.notes.get("changes_since", state.version):
        pending_versions = [
            str(version) for version in range(applied_version + 1, state.version + 1)
        ]
        before_df, after_df = apply_match_deltas(
            aggregates_table.read(), store.table(MATCH_CHANGES).read(pending_versions)
        )
    else:
        before_df = aggregates_table.read()
        after_df = compute_team_aggregates(matches_table.read())
    changes_df = materialise(diff_team_aggregates(before_df, after_df))
    if applied_version != state.version:
        aggregates_table.upsert(
            changes_df.withColumn(DELETED, F.isnull("games_played")),
            matches_version=state.version,
        )
    return changes_df.where(F.isnotnull("change")).select(
        "team_id", "change", *TEAM_MEASURES
    )


def refresh_standings_history(store: Store) -> None:
    """Recompute and overwrite `standings_history`."""
    store.table(STANDINGS_HISTORY).replace(
        build_standings_history(store.read(STANDINGS))
    )


def update_feed_coverage(store: Store) -> None:
    """Merge the events ingested since the last update into the daily sketches in `feed_coverage`."""
    coverage_table = store.table(FEED_COVERAGE)
    events_df = store.read(LIVE_EVENTS)
    last_id = (
        coverage_table.read().agg(F.max("last_id")).first()[0]
        if coverage_table.exists()
        else None
    )
    if last_id is None:
        coverage_table.replace(build_daily_coverage_sketches(events_df))
    else:
        new_sketches_df = build_daily_coverage_sketches(
            events_df.where(F.col("id") > last_id)
        )
        coverage_table.replace(
            merge_coverage_sketches(coverage_table.read().unionByName(new_sketches_df))
        )
