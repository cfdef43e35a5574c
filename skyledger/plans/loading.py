"""Jobs that load data into the store.

Every load validates its input, upserts cities, then appends facts. Parquet has no multi-table
transactions, but this order preserves referential integrity. Both writes are idempotent, so an
interrupted load can be completed by rerunning it.
"""

import logging
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, lit, when

from skyledger.functions.times import utc_date
from skyledger.operators import merge, stage
from skyledger.operators.constraints import find_rejected_batches
from skyledger.operators.ids import assign_ids, get_max_id
from skyledger.operators.keyed import join_skewed
from skyledger.schemas import CURRENT, FORECAST, HISTORY_SOURCE, LIVE_SOURCE, PLACE_KEY
from skyledger.scratch import Materializer, materialize_with_metrics, workspace
from skyledger.sources.store import Store
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Result of a load. Inserted facts are in the `days` partitions and have ids greater than `after_id`."""

    after_id: int
    days: list[date]
    refused: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedLoad:
    """Stage rows materialized on shared storage, with the city partitions and fact range they may affect."""

    rows: DataFrame
    city_parts: list[int]
    extent: merge.Extent


def load_history(
    store: Store,
    documents: DataFrame,
    source: str = HISTORY_SOURCE,
    kind: str = FORECAST,
) -> LoadReport:
    """Load history files, accepting or rejecting each `batch_id` as a whole."""
    return load(
        store, stage.from_series(documents, "batch_id", source, kind), "history"
    )


def load_current(
    store: Store, documents: DataFrame, timezone: str = "UTC"
) -> LoadReport:
    """Load current-weather responses, accepting or rejecting each `run_id` as a whole.

    Observations are stored only if their date matches the fetch date in `timezone`. Stale
    observations still update the city table.
    """
    return load(store, stage.from_current(documents, zone=timezone), "current")


def load_forecasts(store: Store, documents: DataFrame) -> LoadReport:
    """Load forecast responses, accepting or rejecting each `run_id` as a whole.

    The first forecast for a timestamp is retained.
    """
    return load(
        store, stage.from_series(documents, "run_id", LIVE_SOURCE, FORECAST), "forecast"
    )


def load_csv(
    store: Store, records: DataFrame, source: str = HISTORY_SOURCE, kind: str = FORECAST
) -> LoadReport:
    """Load validated CSV records, accepting or rejecting each file as a whole.

    Rows from history files are tagged with `source` and `kind`.
    """
    return load(store, stage.from_csv(records, source, kind), "csv")


def load_rows(
    store: Store, df: DataFrame, source: str = LIVE_SOURCE, kind: str = CURRENT
) -> LoadReport:
    """Load typed stage rows for any date, accepting or rejecting each `batch_id` as a whole."""
    return load(store, stage.from_rows(df, source, kind), "rows")


def load(store: Store, prepared: DataFrame, job_name: str) -> LoadReport:
    """Load prepared stage rows and record rejected batches in the store's `refusals` table under `job_name`."""
    with workspace(store.spark) as materializer:
        return load_staged(
            store.create(),
            stage_rows(store, prepared, materializer),
            job_name,
            materializer,
        )


def stage_rows(
    store: Store, prepared: DataFrame, materializer: Materializer
) -> StagedLoad:
    """Materialize the prepared rows so that bodies are parsed once and validation and writes see the same data."""
    city_partitions = collect_set(when(isnotnull("name"), store.cities.part())).alias(
        "city_parts"
    )
    is_fact_row = isnotnull("name") & col("adds_fact")
    df, metrics = materialize_with_metrics(
        materializer, prepared, city_partitions, *merge.Extent.aggregates(is_fact_row)
    )
    return StagedLoad(df, metrics.pop("city_parts"), merge.Extent(**metrics))


def load_staged(
    store: Store, staged: StagedLoad, job_name: str, materializer: Materializer
) -> LoadReport:
    rejected = materializer(find_rejected_batches(staged.rows))
    rejection_counts = record_rejected_batches(store.refusals, rejected, job_name)
    accepted = join_skewed(
        stage.drop_unnamed_rows(staged.rows), rejected, ["batch"], "left_anti"
    )
    cities = write_cities(
        store, merge.get_latest_coordinates(accepted), materializer, staged.city_parts
    )
    return replace(
        write_facts(store, accepted, cities, staged.extent), refused=rejection_counts
    )


def load_places(store: Store, df: DataFrame) -> dict[str, int]:
    """Upsert only the cities in typed stage rows, ignoring timestamps. Return rejected batch counts by reason."""
    store.create()
    prepared = stage.from_rows(df).withColumn("fault", lit(None).cast("string"))
    with workspace(store.spark) as materializer:
        rejected = materializer(find_rejected_batches(prepared))
        rejection_counts = record_rejected_batches(store.refusals, rejected, "places")
        accepted = join_skewed(
            stage.drop_unnamed_rows(prepared), rejected, ["batch"], "left_anti"
        )
        write_cities(store, merge.get_latest_coordinates(accepted), materializer)
    return rejection_counts


def load_observations(store: Store, df: DataFrame) -> LoadReport:
    """Append only the facts from typed stage rows, in `row_id` order. Rows with no matching city are dropped."""
    prepared = stage.from_rows(df.withColumn("batch_id", lit(0)))
    return write_facts(
        store.create(), prepared, store.cities.read(), merge.Extent.of(prepared)
    )


def write_cities(
    store: Store,
    coordinates: DataFrame,
    materializer: Materializer,
    partitions: list[int] | None = None,
    may_move: Column | bool = True,
) -> DataFrame:
    """Upsert cities and their coordinates, and return the key and `city_id` of each input place.

    Only the given `partitions` of the city table are read, and only those with coordinate updates are rewritten.
    """
    table = store.cities
    needs_update = col("moves") & may_move
    is_new = isnull("city_id")
    matched, affected_partitions = materialize_with_metrics(
        materializer,
        merge.match_cities(table.read(partitions), coordinates),
        collect_set(when(needs_update, table.part())).alias("rewritten"),
        collect_set(when(is_new, table.part())).alias("extended"),
    )
    max_id = (
        get_max_id(table.read(), "city_id") if affected_partitions["extended"] else 0
    )
    inserts = table.conform(
        assign_ids(matched.filter(is_new), "city_id", PLACE_KEY, max_id)
    )
    in_rewritten_partition = table.part().isin(affected_partitions["rewritten"])
    if affected_partitions["rewritten"]:
        updates = table.conform(matched.filter(needs_update))
        unchanged = table.read(affected_partitions["rewritten"]).join(
            updates, "city_id", "left_anti"
        )
        table.replace_partitions(
            unchanged.union(updates).union(inserts.filter(in_rewritten_partition))
        )
    if set(affected_partitions["extended"]) - set(affected_partitions["rewritten"]):
        table.append(inserts.filter(~in_rewritten_partition))
    return (
        table.conform(matched.filter(~is_new))
        .union(inserts)
        .select(*PLACE_KEY, "city_id")
    )


def write_facts(
    store: Store, accepted: DataFrame, cities: DataFrame, extent: merge.Extent
) -> LoadReport:
    """Append accepted rows that are not already stored. Only facts within `extent` need checking for duplicates."""
    max_id = store.last_fact_id()
    existing_facts = extent.narrow(store.facts.read(extent.days))
    inserts = merge.filter_new_observations(
        merge.deduplicate_observations(accepted.filter("adds_fact"), cities),
        existing_facts,
    )
    store.append_facts(merge.build_fact_rows(inserts, max_id))
    return LoadReport(max_id, extent.days)


def collect_observation_dates(df: DataFrame) -> list[date]:
    """Collect the sorted, distinct UTC dates of `ts`. The result is bounded by the date range, not the row count."""
    return sorted(row[0] for row in df.select(utc_date("ts")).distinct().collect())


def read_added_observations(store: Store, report: LoadReport) -> DataFrame:
    """Return the facts inserted by the latest load, joined to the current city records."""
    return store.observations(report.days).filter(col("id") > report.after_id)


def record_rejected_batches(
    rejections_table: Table, rejected: DataFrame, job_name: str
) -> dict[str, int]:
    """Record each rejected `batch` and its `reason` idempotently, and return batch counts by reason."""
    rejection_counts = dict(rejected.groupBy("reason").count().collect())
    if rejection_counts:
        rejections_table.append_unseen(
            rejected.withColumn("job", lit(job_name)), ["job", "batch", "reason"]
        )
        log.warning(
            "%s: refused batches %s, listed in %s",
            job_name,
            rejection_counts,
            rejections_table.path,
        )
    return rejection_counts
