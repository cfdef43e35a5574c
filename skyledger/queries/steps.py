"""Queries that run each collection and load step in isolation so its output can be inspected."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, size, when

from skyledger.functions import readings, times
from skyledger.functions.text import utf8_length
from skyledger.operators import constraints, flatten, ids, merge, stage
from skyledger.plans.collection import fetch_responses
from skyledger.queries.collection import RECORDED_SERVICE, RUN_AT
from skyledger.reports import dataset
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    CURRENT,
    FORECAST,
    LIVE_SOURCE,
    PLACE_KEY,
    STAGE_COLUMNS,
)
from skyledger.scratch import create_scratch_folder, materialize
from skyledger.sources import stage_csv
from skyledger.sources.service import RecordedResponses
from skyledger.sources.tables import read_input, read_inputs


def fetch_current(
    spark: SparkSession, data_dir: str, day: date = RUN_AT.date()
) -> DataFrame:
    """Return the recorded current weather response for each location."""
    return _fetch_recorded_responses(spark, data_dir, day, include_forecast=False)


def fetch_forecast(
    spark: SparkSession, data_dir: str, day: date = RUN_AT.date()
) -> DataFrame:
    """Return the recorded response for each forecast request."""
    return _fetch_recorded_responses(
        spark, data_dir, day, include_forecast=True
    ).filter(col("kind") == FORECAST)


def write_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows to CSV and read them back."""
    path = stage_csv.write_stage_csv(
        _read_stage_rows(spark, data_dir), create_scratch_folder(spark), "stage.csv"
    )
    return stage_csv.scan_stage_csv(spark, path).select(*STAGE_COLUMNS)


def read_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV records into typed rows, skipping any file that contains an invalid record."""
    records = materialize(
        stage_csv.parse_records(read_input(spark, data_dir, "csv_records"))
    )
    invalid_files = records.filter(isnotnull("reason")).select("file_path").distinct()
    return records.join(invalid_files, "file_path", "left_anti").select(
        "file_path", "record_no", *STAGE_COLUMNS
    )


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid history file into one staged row per item."""
    rows = flatten.flatten_series(read_input(spark, data_dir, "history_docs"))
    return rows.filter("sound").select("doc_id", "item_no", *STAGE_COLUMNS)


def flatten_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid current weather response into a staged row."""
    return _read_current_rows(spark, data_dir).select("doc_id", *STAGE_COLUMNS)


def skip_empty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid history files that have both a city and items."""
    documents = flatten.prepare_series_documents(
        read_input(spark, data_dir, "history_docs")
    )
    return documents.filter("sound AND has_content").select(
        "doc_id", size("doc.list").alias("items")
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each valid current weather response, or null if its `dt` is not numeric."""
    return _read_current_rows(spark, data_dir).select("doc_id", "ts")


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one field per nested object from valid current weather responses; null if the object is missing."""
    return _read_current_rows(spark, data_dir).select(
        "doc_id", "country", "lat", "temp", "wind_speed"
    )


def first_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description of the first weather element in each valid current weather response."""
    return _read_current_rows(spark, data_dir).select("doc_id", "description")


def filter_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that have a city name."""
    return stage.drop_unnamed_rows(_read_stage_rows(spark, data_dir)).select(
        "row_id", *PLACE_KEY
    )


def filter_run_date(
    spark: SparkSession, data_dir: str, day: date = RUN_AT.date(), zone: str = "UTC"
) -> DataFrame:
    """Return the staged rows observed on the run date."""
    return stage.filter_by_day(_read_stage_rows(spark, data_dir), day, zone).select(
        "row_id", *PLACE_KEY, "ts"
    )


def tag_provenance(
    spark: SparkSession, data_dir: str, source: str = LIVE_SOURCE, kind: str = CURRENT
) -> DataFrame:
    """Tag the staged rows with their source and kind."""
    return stage.tag_provenance(
        _read_stage_rows(spark, data_dir).select("row_id", *PLACE_KEY, "ts"),
        source,
        kind,
    )


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged places and coordinates that are candidates for the city table."""
    return (
        stage.drop_unnamed_rows(_read_stage_rows(spark, data_dir))
        .select(*PLACE_KEY, *COORDINATE_COLUMNS)
        .distinct()
    )


def resolve_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the `city_id` of each staged row, dropping unmatched rows."""
    cities = read_input(spark, data_dir, "cities")
    return merge.resolve_city(_read_stage_rows(spark, data_dir), cities).select(
        "row_id", "city_id"
    )


def unseen_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new staged observations for existing cities, including duplicates within the batch."""
    cities, facts = read_inputs(spark, data_dir, "cities", "weather_raw")
    timestamped_rows = stage.tag_provenance(
        _read_stage_rows(spark, data_dir).filter(isnotnull("ts")), LIVE_SOURCE, CURRENT
    )
    candidate_facts = merge.Extent.of(timestamped_rows).narrow(facts)
    return merge.filter_new_observations(
        merge.resolve_city(timestamped_rows, cities), candidate_facts
    ).select("row_id", "city_id", "ts")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys that would be assigned to staged places not yet in the city table."""
    cities = read_input(spark, data_dir, "cities")
    places = (
        stage.drop_unnamed_rows(_read_stage_rows(spark, data_dir))
        .select(*PLACE_KEY)
        .distinct()
    )
    new_places = merge.resolve_city(places, cities, "left").filter(isnull("city_id"))
    return ids.assign_ids(
        new_places, "city_id", PLACE_KEY, ids.get_max_id(cities, "city_id")
    )


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each staged row's timestamp as an ISO 8601 string and parse it back."""
    formatted = times.iso_timestamp("ts")
    parsed = times.parse_iso_timestamp(formatted)
    return _read_stage_rows(spark, data_dir).select(
        "row_id", formatted.alias("ts_text"), parsed.alias("ts")
    )


def timestamp_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each staged row's timestamp to whole epoch seconds."""
    return _read_stage_rows(spark, data_dir).select(
        "row_id", times.timestamp_to_epoch("ts").alias("dt")
    )


def build_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested payload for each staged row, then extract its fields again."""
    payloads = _read_stage_rows(spark, data_dir).select(
        "row_id", readings.build_payload().alias("payload")
    )
    return payloads.select("row_id", "payload.dt", *readings.extract_payload_readings())


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the not-null, id, natural key and foreign key constraints in the stored tables."""
    return constraints.count_violations(
        *read_inputs(spark, data_dir, "cities", "weather_raw")
    )


def load_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily job's load mode (bootstrap or daily) and the fact count. Only file footers are read."""
    mode = when(count("*") == 0, "bootstrap").otherwise("daily")
    return read_input(spark, data_dir, "weather_raw").agg(
        mode.alias("mode"), count("*").alias("facts")
    )


def training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the input and target text for each staged row that has the required fields."""
    rows = dataset.filter_describable(_read_stage_rows(spark, data_dir))
    return dataset.with_training_texts(rows).select(
        "row_id", "input_text", "target_text"
    )


def dataset_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign a train, val or test split to each staged row that has the required fields."""
    return dataset.filter_describable(_read_stage_rows(spark, data_dir)).select(
        "row_id", dataset.assign_split(seed).alias("split")
    )


def _read_stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage.nullify_empty_strings(read_input(spark, data_dir, "stage_rows"))


def _read_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.deduplicate_document_rows(
        flatten.current_rows(read_input(spark, data_dir, "current_docs"))
    )


def _fetch_recorded_responses(
    spark: SparkSession, data_dir: str, day: date, include_forecast: bool
) -> DataFrame:
    locations, current, forecasts = read_inputs(
        spark, data_dir, "locations", "current_docs", "forecast_docs"
    )
    responses = fetch_responses(
        locations,
        RECORDED_SERVICE,
        RecordedResponses(current, forecasts, day),
        include_forecast,
    )
    return responses.select(
        "location_id", "kind", "http_status", utf8_length("body").alias("body_bytes")
    )
