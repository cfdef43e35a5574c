"""Read-only data quality checks on incoming and stored data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import intake, neighbours, quality
from skyledger.operators import constraints
from skyledger.sources.documents import union_current_and_forecasts
from skyledger.sources.tables import read_input, read_inputs


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize document outcomes for each daily run and report whether the load accepts it."""
    return intake.audit_runs(read_input(spark, data_dir, "current_docs"))


def check_stage_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loads would accept each staged batch."""
    return intake.validate_batches(
        *read_inputs(spark, data_dir, "stage_rows", "cities")
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged corrections that a load would discard because the fact key already exists."""
    return intake.find_ignored_corrections(
        *read_inputs(spark, data_dir, "stage_rows", "cities", "weather_raw")
    )


def stage_csv_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid records that prevent a stage CSV file from loading."""
    return intake.find_csv_errors(read_input(spark, data_dir, "csv_records"))


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in API responses to detect schema drift."""
    return intake.profile_json_fields(
        union_current_and_forecasts(
            *read_inputs(spark, data_dir, "current_docs", "forecast_docs")
        )
    )


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures and observation freshness per location list, kind and day."""
    return intake.summarize_health_by_list(
        *read_inputs(spark, data_dir, "current_docs", "forecast_docs", "locations")
    )


def location_place_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listed location to the place it resolves to in the store."""
    return intake.resolve_location_places(
        *read_inputs(spark, data_dir, "locations", "current_docs")
    )


def city_coordinate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinate change history of each place."""
    return intake.build_coordinate_history(read_input(spark, data_dir, "current_docs"))


def copied_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history files that contain the same time series for different places."""
    return intake.find_duplicate_series(read_input(spark, data_dir, "history_docs"))


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate a key constraint or data convention."""
    return constraints.audit_constraints(
        *read_inputs(spark, data_dir, "cities", "weather_raw")
    )


def coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 5, 1),
    last_day: date = date(2024, 6, 26),
) -> DataFrame:
    """Find date ranges with no observations for each city."""
    return quality.gaps(
        *read_inputs(spark, data_dir, "cities", "weather_raw"), first_day, last_day
    )


def flag_suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored readings that are physically impossible or isolated spikes."""
    facts = read_input(spark, data_dir, "weather_raw")
    return quality.find_out_of_range_readings(facts).unionByName(
        quality.find_temperature_spikes(facts)
    )


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a city's feed repeated the same readings."""
    return quality.find_stuck_sensor_periods(read_input(spark, data_dir, "weather_raw"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose temperature at the daily run is an outlier relative to nearby cities."""
    return neighbours.find_neighbour_outliers(
        *read_inputs(spark, data_dir, "weather_raw", "cities")
    )
