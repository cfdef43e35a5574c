"""Queries that create, load and maintain a store. Each query uses its own isolated store."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from skyledger.functions.readings import extract_payload_readings
from skyledger.functions.times import day_start
from skyledger.operators.keyed import join_skewed
from skyledger.operators.observations import temperatures
from skyledger.plans import daily_run, loading, maintenance, summaries
from skyledger.queries.collection import RECORDED_SERVICE, RUN_AT
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    FACT_KEY,
    HISTORY_SOURCE,
    LIVE_SOURCE,
    PLACE_KEY,
    READING_COLUMNS,
)
from skyledger.scratch import create_scratch_folder, materialize
from skyledger.sources.service import RecordedResponses
from skyledger.sources.stage_csv import parse_records
from skyledger.sources.store import Store
from skyledger.sources.tables import read_input, read_inputs


def create_store_copy(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store seeded with the cities and facts in `data_dir`."""
    return Store(spark, create_scratch_folder(spark)).import_tables(
        *read_inputs(spark, data_dir, "cities", "weather_raw")
    )


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun `create` on an imported store and return row counts and id ranges for cities and for facts per day."""
    store = create_store_copy(spark, data_dir).create()

    def build_stats_columns(id_column: str) -> list[Column]:
        return [
            count("*").alias("row_count"),
            F.min(id_column).alias("min_id"),
            F.max(id_column).alias("max_id"),
        ]

    null_date = lit(None).cast("date").alias("obs_date")
    city_stats = store.cities.read().agg(
        lit(store.cities.name).alias("table_name"),
        null_date,
        *build_stats_columns("city_id"),
    )
    fact_stats = (
        store.facts.read()
        .groupBy("obs_date")
        .agg(*build_stats_columns("id"))
        .select(lit(store.facts.name), "*")
    )
    return city_stats.union(fact_stats)


def bootstrap_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty store from the history files and return the inserted facts."""
    store = Store(spark, create_scratch_folder(spark))
    report = loading.load_history(store, read_input(spark, data_dir, "history_docs"))
    new_facts = loading.read_added_observations(store, report)
    return new_facts.select(
        *PLACE_KEY, *COORDINATE_COLUMNS, "ts", "source", "kind", "dt", *READING_COLUMNS
    )


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current weather responses run by run and return the inserted facts."""
    store = create_store_copy(spark, data_dir)
    report = loading.load_current(store, read_input(spark, data_dir, "current_docs"))
    return loading.read_added_observations(store, report).select(
        *PLACE_KEY, *COORDINATE_COLUMNS, "ts", "dt", *READING_COLUMNS
    )


def forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forecasts run by run and return the inserted facts."""
    store = create_store_copy(spark, data_dir)
    report = loading.load_forecasts(store, read_input(spark, data_dir, "forecast_docs"))
    return loading.read_added_observations(store, report).select(
        *PLACE_KEY, "ts", *READING_COLUMNS
    )


def load_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging CSV records file by file and return the inserted facts."""
    store = create_store_copy(spark, data_dir)
    report = loading.load_csv(
        store, parse_records(read_input(spark, data_dir, "csv_records"))
    )
    return loading.read_added_observations(store, report).select(
        *PLACE_KEY, *COORDINATE_COLUMNS, "ts", "source", "kind", *READING_COLUMNS
    )


def upsert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged places into the city table and label each city as inserted, updated or unchanged."""
    stage_rows, cities = read_inputs(spark, data_dir, "stage_rows", "cities")
    store = Store(spark, create_scratch_folder(spark)).import_tables(cities)
    loading.load_places(store, stage_rows)
    original_cities = cities.select(
        col("city_id").alias("stored_city_id"),
        struct(*COORDINATE_COLUMNS).alias("before"),
    )
    coordinates_changed = struct(*COORDINATE_COLUMNS) != col("before")
    outcome = (
        when(isnull("before"), "inserted")
        .when(coordinates_changed, "updated")
        .otherwise("unchanged")
    )
    joined = store.cities.read().join(
        original_cities, col("city_id") == col("stored_city_id"), "left"
    )
    return joined.select(
        *PLACE_KEY,
        "stored_city_id",
        "city_id",
        *COORDINATE_COLUMNS,
        outcome.alias("outcome"),
    )


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new staged observations for existing cities and return the inserted facts."""
    store = create_store_copy(spark, data_dir)
    report = loading.load_observations(store, read_input(spark, data_dir, "stage_rows"))
    new_facts = store.facts.read(report.days).filter(col("id") > report.after_id)
    return new_facts.select(
        "city_id",
        "ts",
        "id",
        "source",
        "kind",
        "payload.dt",
        *extract_payload_readings(),
    )


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2024, 6, 29), date(2024, 6, 30)),
) -> DataFrame:
    """Run the daily job for each run date, starting with no existing store, and count the facts per place."""
    history, responses = read_inputs(spark, data_dir, "history_docs", "current_docs")
    store = Store(spark, create_scratch_folder(spark))
    for run_date in run_dates:
        daily_run.run_day(store, history, responses, run_date)
    counts = (
        store.facts.read()
        .groupBy("city_id")
        .agg(
            count_if(col("source") == HISTORY_SOURCE).alias("bootstrap_facts"),
            count_if(col("source") == LIVE_SOURCE).alias("current_facts"),
            F.max("ts").alias("last_ts"),
        )
    )
    places = store.cities.read().join(counts, "city_id", "left")
    return places.fillna(0, ["bootstrap_facts", "current_facts"]).drop("city_id")


def collect_and_load(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2024, 6, 26), date(2024, 6, 30)),
) -> DataFrame:
    """Run the daily job end to end on each run date's recorded responses and return the inserted facts."""
    locations, current, forecasts = read_inputs(
        spark, data_dir, "locations", "current_docs", "forecast_docs"
    )
    store = create_store_copy(spark, data_dir)
    max_imported_id = store.last_fact_id()
    for run_date in run_dates:
        source = RecordedResponses(current, forecasts, run_date)
        run_at = datetime.combine(run_date, RUN_AT.timetz())
        daily_run.collect_and_load(store, locations, RECORDED_SERVICE, source, run_at)
    new_facts = store.observations(run_dates).filter(col("id") > max_imported_id)
    return new_facts.select(*PLACE_KEY, *COORDINATE_COLUMNS, "ts", *READING_COLUMNS)


class _FaultInjectingStore(Store):
    """A store for recovery testing that fails each load between the city write and the fact write."""

    def append_facts(self, facts: DataFrame) -> None:
        raise InterruptedError("stopped before the facts were written")


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by interrupting a load between its writes and retrying it. Return row counts per place."""
    stage_rows = read_input(spark, data_dir, "stage_rows")
    store = create_store_copy(spark, data_dir)
    max_imported_id = store.last_fact_id()
    with suppress(InterruptedError):
        loading.load_rows(_FaultInjectingStore(spark, store.folder), stage_rows)
    loading.load_rows(store, stage_rows)
    is_new = col("id") > max_imported_id
    counts = (
        store.facts.read()
        .groupBy("city_id")
        .agg(count("*").alias("facts"), count_if(is_new).alias("added"))
    )
    return (
        store.cities.read()
        .join(counts, "city_id", "left")
        .fillna(0, ["facts", "added"])
        .groupBy(*PLACE_KEY)
        .agg(
            *(min_by(column, "city_id").alias(column) for column in COORDINATE_COLUMNS),
            count("*").alias("city_rows"),
            F.sum("facts").alias("facts"),
            F.sum("added").alias("added_facts"),
        )
    )


def backfill_missed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill landed observations that are missing from the store and count them per city and day."""
    return maintenance.backfill(
        create_store_copy(spark, data_dir), read_input(spark, data_dir, "current_docs")
    )


def merge_duplicate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cities, merge their facts and return the outcome for each."""
    return maintenance.deduplicate_cities(create_store_copy(spark, data_dir))


def expire_old_facts(
    spark: SparkSession, data_dir: str, before: date = date(2024, 5, 15)
) -> DataFrame:
    """Archive facts older than `before` and count live and archived facts per city and kind."""
    store = Store(spark, create_scratch_folder(spark)).import_tables(
        facts=read_input(spark, data_dir, "weather_raw")
    )
    archive = maintenance.expire(store, before)
    live = store.facts.read().select("city_id", "kind", col("ts").alias("live_ts"))
    archived = archive.read().select("city_id", "kind", col("ts").alias("archived_ts"))
    return (
        live.unionByName(archived, allowMissingColumns=True)
        .groupBy("city_id", "kind")
        .agg(
            count("live_ts").alias("live_facts"),
            count("archived_ts").alias("archived_facts"),
            F.min("live_ts").alias("oldest_live_ts"),
            F.max("archived_ts").alias("newest_archived_ts"),
        )
    )


def compact_store(spark: SparkSession, data_dir: str, appends: int = 4) -> DataFrame:
    """Append facts in batches, compact them, and return each with its partition's file counts before and after."""
    store = Store(spark, create_scratch_folder(spark)).create()
    facts = read_input(spark, data_dir, "weather_raw")
    for batch_index in range(appends):
        store.append_facts(facts.filter(pmod("id", lit(appends)) == batch_index))
    files_before = materialize(
        maintenance.get_partition_stats(store).select(
            "obs_date", col("listed_files").alias("files_before")
        )
    )
    maintenance.compact(store)
    files_after = maintenance.get_partition_stats(store).select(
        "obs_date", col("listed_files").alias("files_after")
    )
    payload_columns = [
        col("payload.dt"),
        *extract_payload_readings(),
        array_size("payload.weather").alias("weather_count"),
    ]
    joined = join_skewed(
        store.facts.read(),
        materialize(files_before.join(files_after, "obs_date")),
        ["obs_date"],
    )
    return joined.select(
        "id", "obs_date", *FACT_KEY, *payload_columns, "files_before", "files_after"
    )


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, built_before: date = date(2024, 6, 15)
) -> DataFrame:
    """Build the daily summary as of just before the first fact from `built_before` onward, then refresh it."""
    facts = read_input(spark, data_dir, "weather_raw")
    cutoff_id = (
        temperatures(facts)
        .filter(col("ts") >= day_start(built_before))
        .agg(F.min("id"))
        .first()[0]
    )
    summary = summaries.DailySummary(spark, create_scratch_folder(spark))
    if cutoff_id is not None:
        summary.refresh(facts.filter(col("id") < cutoff_id))
    summary.refresh(facts)
    return summary.read().withColumn(
        "refreshed", lit(False) if cutoff_id is None else col("last_id") >= cutoff_id
    )


def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per source and day, then use them to estimate daily and weekly distinct city counts."""
    sketches = summaries.write_city_sketches(
        read_input(spark, data_dir, "weather_raw"), create_scratch_folder(spark)
    )
    return summaries.estimate_reporting_cities(sketches.read())
