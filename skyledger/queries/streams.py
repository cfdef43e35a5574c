"""Queries that replay recorded responses through the streaming jobs in batches, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.queries.loading import create_store_copy
from skyledger.schemas import COORDINATE_COLUMNS, PLACE_KEY, READING_COLUMNS
from skyledger.scratch import create_scratch_folder
from skyledger.sources.tables import read_input, read_inputs
from skyledger.streaming import boards, ingest, monitors
from skyledger.streaming.replay import replay


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current weather responses into a copy of the store and return the inserted facts."""
    store = create_store_copy(spark, data_dir)
    max_imported_id = store.last_fact_id()
    start_query = partial(
        ingest.start_loading, store=store, folder=create_scratch_folder(spark)
    )
    replay(start_query, read_input(spark, data_dir, "current_docs"))
    return (
        store.observations()
        .filter(col("id") > max_imported_id)
        .select(*PLACE_KEY, *COORDINATE_COLUMNS, "ts", *READING_COLUMNS)
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sink table with the latest observation per place."""
    folder = create_scratch_folder(spark)
    replay(
        partial(boards.start_conditions, folder=folder),
        read_input(spark, data_dir, "current_docs"),
    )
    return boards.conditions_table(spark, folder).read()


def stream_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sink table with temperature statistics per country and six-hour window."""
    folder = create_scratch_folder(spark)
    replay(
        partial(boards.start_windows, folder=folder),
        read_input(spark, data_dir, "current_docs"),
    )
    return boards.windows_table(spark, folder).read()


def stream_forecast_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sink table with the latest forecast per location and timestamp."""
    folder = create_scratch_folder(spark)
    replay(
        partial(boards.start_forecasts, folder=folder),
        read_input(spark, data_dir, "forecast_docs"),
    )
    return boards.forecast_table(spark, folder).read()


def stream_wind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strong-wind alerts for each location, including open alerts."""
    folder = create_scratch_folder(spark)
    replay(
        partial(monitors.start_wind_alerts, folder=folder),
        read_input(spark, data_dir, "current_docs"),
    )
    return monitors.alerts_table(spark, folder).read()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the earlier forecasts for its observation time."""
    folder = create_scratch_folder(spark)
    recorded_responses = read_inputs(spark, data_dir, "forecast_docs", "current_docs")
    replay(partial(monitors.start_forecast_errors, folder=folder), *recorded_responses)
    return monitors.read_forecast_errors(spark, folder)


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each location's failed requests into outages."""
    folder = create_scratch_folder(spark)
    replay(
        partial(monitors.start_outages, folder=folder),
        read_input(spark, data_dir, "current_docs"),
    )
    return monitors.read_outages(spark, folder)
