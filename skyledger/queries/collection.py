"""Queries that collect, archive, flatten and export API responses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.functions.text import format_template, utf8_length
from skyledger.functions.times import format_utc_date
from skyledger.operators.flatten import (
    extract_current_details,
    forecast_items,
    deduplicate_document_rows,
)
from skyledger.operators.spatial import filter_valid_coordinates
from skyledger.operators.stage import drop_unnamed_rows
from skyledger.plans import collection, exports
from skyledger.schemas import PLACE_KEY, READING_COLUMNS
from skyledger.scratch import create_scratch_folder
from skyledger.sources.documents import union_current_and_forecasts
from skyledger.sources.service import RecordedResponses, Service, build_requests
from skyledger.sources.stage_csv import read_written_csv
from skyledger.sources.tables import read_input, read_inputs

RUN_AT = datetime(2024, 6, 30, 6, tzinfo=UTC)
# Recorded responses are replayed without calling the API, so a placeholder key is enough.
RECORDED_SERVICE = Service(api_key="recorded")


def request_plan(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """List a collection run's requests and file names for named locations with valid coordinates."""
    requests = build_requests(
        drop_unnamed_rows(
            filter_valid_coordinates(read_input(spark, data_dir, "locations"))
        ),
        Service(),
    )
    archive_path = format_template(
        "{}/{}", format_utc_date(lit(run_at)), col("file_name")
    )
    return requests.select(
        "location_id", "kind", "url", "file_name", archive_path.alias("archive_path")
    )


def collect_weather(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run a collection against the day's recorded responses and list the landed documents."""
    locations, current, forecasts = read_inputs(
        spark, data_dir, "locations", "current_docs", "forecast_docs"
    )
    folder = create_scratch_folder(spark)
    collection.collect(
        locations,
        RECORDED_SERVICE,
        RecordedResponses(current, forecasts, run_at.date()),
        folder,
        run_at,
    )
    landed = collection.landing_table(spark, folder).read()
    return landed.select(
        "list_id",
        "file_name",
        "kind",
        "location_id",
        utf8_length("body").alias("body_bytes"),
    )


def archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest response per day, kind and location, and return the archive index."""
    documents = union_current_and_forecasts(
        *read_inputs(spark, data_dir, "current_docs", "forecast_docs")
    )
    return collection.build_archive_index(
        collection.archive(documents, create_scratch_folder(spark)).read()
    )


def quarantine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid current-weather, forecast and history documents, and list each with its reason."""
    documents = read_inputs(
        spark, data_dir, "current_docs", "forecast_docs", "history_docs"
    )
    quarantined = collection.quarantine(*documents, create_scratch_folder(spark)).read()
    return quarantined.select(
        "kind", "doc_id", "reason", utf8_length("body").alias("body_bytes")
    )


def history_to_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export history files to a stage CSV and read its records back."""
    path = exports.export_history_csv(
        read_input(spark, data_dir, "history_docs"), create_scratch_folder(spark)
    )
    return read_written_csv(spark, path)


def current_to_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current-weather responses to a stage CSV and read its records back."""
    path = exports.export_current_csv(
        read_input(spark, data_dir, "current_docs"), create_scratch_folder(spark)
    )
    return read_written_csv(spark, path)


def export_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stage row's payload as JSON Lines and read the output back."""
    return exports.export_payloads(
        read_input(spark, data_dir, "stage_rows"), create_scratch_folder(spark)
    )


def flatten_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid forecasts into one typed row per item, including fields omitted from the stage schema."""
    items = deduplicate_document_rows(
        forecast_items(read_input(spark, data_dir, "forecast_docs"), details=True)
    )
    lineage_columns = ["doc_id", "item_no", "location_id", "fetched_at"]
    detail_columns = [
        "pressure",
        "cloud_cover",
        "wind_deg",
        "wind_gust",
        "pop",
        col("rain_3h").alias("rain_mm"),
    ]
    return items.select(
        *lineage_columns,
        *PLACE_KEY,
        "ts",
        "lead_hours",
        *READING_COLUMNS,
        *detail_columns,
        "utc_offset"
    )


def flatten_current_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields that the stage schema omits from each valid current-weather response."""
    responses = deduplicate_document_rows(
        extract_current_details(read_input(spark, data_dir, "current_docs"))
    )
    detail_columns = [
        "pressure",
        "visibility",
        "cloud_cover",
        "wind_deg",
        "wind_gust",
        col("rain_1h").alias("rain_mm"),
    ]
    derived_columns = ["conditions", "local_date", "daylight_seconds"]
    return responses.select(
        "doc_id", "location_id", *PLACE_KEY, "ts", *detail_columns, *derived_columns
    )
