"""Daily batch job: load responses, refresh derived tables, then run the quality gate."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame

from touchline.operators.form import FORM_LENGTH, validate_form_length
from touchline.operators.quality import RECENT_WINDOW, build_quality_report
from touchline.plans.load import load_responses
from touchline.plans.refresh import refresh_derived
from touchline.schemas import TEAM_STATS
from touchline.sources.lookups import read_matches_between
from touchline.sources.store import Store

RETRIES = 3
RETRY_DELAY = timedelta(minutes=5)

log = logging.getLogger(__name__)
Result = TypeVar("Result")


class QualityGateError(ValueError):
    """Raised when the derived tables fail the quality gate."""


@dataclass(frozen=True)
class QualityGateMetrics:
    recent_matches: int
    teams_computed: int


def pass_quality_gate(store: Store, as_of: datetime) -> QualityGateMetrics:
    """Return the quality gate metrics for the stored tables, or raise if no team has statistics."""
    report = build_quality_report(
        read_matches_between(store, as_of - RECENT_WINDOW),
        store.read(TEAM_STATS),
        as_of,
    ).first()
    if not report.passed:
        raise QualityGateError(f"{TEAM_STATS.name} has no rows")
    return QualityGateMetrics(report.recent_matches, report.teams_computed)


def run_daily(
    store: Store,
    responses: DataFrame,
    tracked: DataFrame,
    as_of: datetime,
    *,
    form_length: int = FORM_LENGTH,
    retries: int = RETRIES,
    retry_delay: timedelta = RETRY_DELAY,
) -> QualityGateMetrics:
    """Run the three stages in order, failing the job if a stage still fails after `retries` retries.

    Each stage is idempotent, so the job is safe to rerun after any failure.
    """
    validate_form_length(form_length)

    def run_with_retries(stage_name: str, stage_fn: Callable[[], Result]) -> Result:
        for attempt in range(1, retries + 1):
            try:
                return stage_fn()
            except Exception as error:
                log.warning(
                    "%s failed, retry %d of %d follows: %s",
                    stage_name,
                    attempt,
                    retries,
                    error,
                )
                time.sleep(retry_delay.total_seconds())
        return stage_fn()

    log.info(
        "loaded: %s",
        run_with_retries("load", lambda: load_responses(store, responses, tracked)),
    )
    run_with_retries("refresh", lambda: refresh_derived(store, form_length))
    return run_with_retries("quality gate", lambda: pass_quality_gate(store, as_of))
