"""Scheduled daily ingestion job."""

import logging
from collections import Counter
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from skyledger import files
from skyledger.functions.times import is_on_day
from skyledger.operators import stage
from skyledger.operators.keyed import join_skewed
from skyledger.plans.collection import collect, read_landed_documents
from skyledger.plans.loading import (
    LoadReport,
    load_current,
    load_history,
    load_staged,
    stage_rows,
)
from skyledger.schemas import RESPONSES_SCHEMA, FORECAST, HISTORY_SOURCE
from skyledger.scratch import workspace
from skyledger.sources.service import ResponseSource, Service
from skyledger.sources.stage_csv import daily_csv_name, write_stage_csv
from skyledger.sources.store import Store
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Load results for one run. `history` is None without a bootstrap. `unlanded` counts failed lists by reason."""

    history: LoadReport | None
    current: LoadReport
    unlanded: dict[str, int] = field(default_factory=dict)

    @property
    def refused(self) -> dict[str, int]:
        step_counts = [
            self.unlanded,
            self.current.refused,
            self.history.refused if self.history else {},
        ]
        return dict(sum(map(Counter, step_counts), Counter()))


def needs_bootstrap(store: Store) -> bool:
    """Return whether the store has no facts or a previous bootstrap was interrupted."""
    return (
        bool(files.read_marker(store.spark, _bootstrap_marker_path(store)))
        or not store.has_facts()
    )


def bootstrap(
    store: Store,
    history: DataFrame | None,
    source: str = HISTORY_SOURCE,
    kind: str = FORECAST,
) -> LoadReport | None:
    """Create any missing tables and load `history`, if provided, when the store needs bootstrapping."""
    if not needs_bootstrap(store.create()):
        log.info("%s has facts: no bootstrap", store.folder)
        return None
    if history is None:
        log.warning(
            "%s has no facts, and no history was given to bootstrap it", store.folder
        )
        return None
    log.info("%s has no history yet: bootstrapping", store.folder)
    files.write_marker(store.spark, _bootstrap_marker_path(store), "started")
    report = load_history(store, history, source, kind)
    files.write_marker(store.spark, _bootstrap_marker_path(store), "")
    return report


def collect_and_load(
    store: Store,
    locations: DataFrame,
    service_config: Service,
    response_source: ResponseSource,
    run_at: datetime,
    *,
    history: DataFrame | None = None,
    history_source: str = HISTORY_SOURCE,
    history_kind: str = FORECAST,
    csv_name: str | None = None,
    include_forecast: bool = True,
) -> RunReport:
    """Run the daily job for the UTC date of `run_at`: bootstrap if needed, fetch, land, write the stage CSV and load.

    Responses, the landing table and the CSV are written to the store's folder. Each location list is
    loaded in full or rejected and recorded in the store's `refusals` table. Forecasts are landed but
    not loaded. Rerunning a day inserts only missing observations.
    """
    run_at = run_at.astimezone(UTC)
    bootstrap_report = bootstrap(store, history, history_source, history_kind)
    failure_counts = collect(
        locations,
        service_config,
        response_source,
        store.folder,
        run_at,
        include_forecast,
    )
    landed = read_landed_documents(store.spark, store.folder, run_at.date())
    with workspace(store.spark) as materializer:
        staged = stage_rows(store, stage.from_current(landed, "list_id"), materializer)
        invalid_batches = (
            staged.rows.filter(isnotnull("fault")).select("batch").distinct()
        )
        valid_rows = join_skewed(staged.rows, invalid_batches, ["batch"], "left_anti")
        write_stage_csv(
            valid_rows, f"{store.folder}/stage", csv_name or daily_csv_name(run_at)
        )
        return RunReport(
            bootstrap_report,
            load_staged(store, staged, f"load {run_at.date()}", materializer),
            failure_counts,
        )


def run_day(
    store: Store,
    history: DataFrame | None,
    responses: DataFrame,
    run_date: date,
    timezone: str = "UTC",
) -> RunReport:
    """Run the daily job on previously fetched responses: bootstrap if needed, then load those for `run_date`.

    Responses from other dates are ignored, so missed days are not backfilled. The job is idempotent.
    """
    bootstrap_report = bootstrap(store, history)
    schema = f"{RESPONSES_SCHEMA}, file_path STRING, run_date DATE"
    landing_table = Table(
        store.spark, store.folder, "answers", schema, "run_date", many_partitions=False
    )
    daily_responses = responses.filter(is_on_day("fetched_at", run_date, timezone))
    if "file_path" not in responses.columns:
        daily_responses = daily_responses.withColumn("file_path", lit(None))
    landing_table.create().overwrite_partitions(
        daily_responses.withColumn("run_date", lit(run_date))
    )
    return RunReport(
        bootstrap_report, load_current(store, landing_table.read([run_date]), timezone)
    )


def _bootstrap_marker_path(store: Store) -> str:
    return f"{store.folder}/_bootstrap"
