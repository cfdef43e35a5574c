"""Machine learning queries. Predictive models train on earlier data and score a later holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import clusters, conditions, temperature
from skyledger.sources.tables import read_input, read_inputs


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into six clusters by temperature, humidity and wind."""
    return clusters.cluster_cities(read_input(spark, data_dir, "weather_raw"))


def predict_next_day_temperature(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 6, 15)
) -> DataFrame:
    """Predict each city's mean temperature one day ahead."""
    return temperature.predict_next_day(
        read_input(spark, data_dir, "weather_raw"), held_out_from
    )


def correct_forecast_bias(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 6, 28)
) -> DataFrame:
    """Correct new forecasts for the bias estimated from earlier forecasts."""
    return temperature.correct_forecasts(
        *read_inputs(spark, data_dir, "forecast_docs", "current_docs"), held_out_from
    )


def impute_feels_like(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 6, 15)
) -> DataFrame:
    """Impute the feels-like temperature from the other readings."""
    return temperature.estimate_feels_like(
        read_input(spark, data_dir, "weather_raw"), held_out_from
    )


def infer_missing_conditions(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 6, 29)
) -> DataFrame:
    """Predict the weather condition group from the measured values."""
    return conditions.predict_condition_groups(
        read_input(spark, data_dir, "current_docs"), held_out_from
    )
