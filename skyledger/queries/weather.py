"""Analytical queries over weather observations and forecasts."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import climate, forecasts, geography, series
from skyledger.sources.tables import read_input, read_inputs


def latest_conditions(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 6, 26, 12, tzinfo=UTC),
) -> DataFrame:
    """Return each city's latest observation as of `moment`, alongside the one from a day earlier."""
    return series.get_conditions_as_of(
        *read_inputs(spark, data_dir, "cities", "weather_raw"), moment
    )


def condition_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's observations into episodes of the same condition, each with the next condition."""
    return series.sessionize_conditions(read_input(spark, data_dir, "weather_raw"))


def resample_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample observed temperatures to the three-hour forecast interval."""
    return series.resample_temperatures(read_input(spark, data_dir, "weather_raw"))


def blended_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one daily temperature series per city, using the best available source for each day."""
    return series.blend_daily_temperatures(read_input(spark, data_dir, "weather_raw"))


def smooth_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed level and trend of each city's daily mean temperature."""
    return series.smooth_daily_means(read_input(spark, data_dir, "weather_raw"))


def monthly_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly temperatures by city, by country and overall."""
    return climate.aggregate_monthly_temperatures(
        *read_inputs(spark, data_dir, "weather_raw", "cities")
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily temperature anomaly against a trailing two-week baseline."""
    return climate.compute_temperature_anomalies(
        read_input(spark, data_dir, "weather_raw")
    )


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive hot days for each city."""
    return climate.find_hot_spells(read_input(spark, data_dir, "weather_raw"))


def extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest and three coldest cities per country and day."""
    return climate.rank_temperature_extremes(
        *read_inputs(spark, data_dir, "weather_raw", "cities")
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date heating and cooling degree days."""
    return climate.compute_degree_days(read_input(spark, data_dir, "weather_raw"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper temperature quantiles per country and month."""
    return climate.compute_temperature_quantiles(
        *read_inputs(spark, data_dir, "weather_raw", "cities")
    )


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent weather descriptions in each country."""
    return climate.find_frequent_conditions(
        *read_inputs(spark, data_dir, "weather_raw", "cities")
    )


def approx_similar_cities(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 5, 1)
) -> DataFrame:
    """For each city, find the five cities with the most similar temperature series over eight weeks."""
    return climate.find_similar_cities(
        read_input(spark, data_dir, "weather_raw"), first_day
    )


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest stored city to each input location."""
    return geography.find_nearest_cities(
        *read_inputs(spark, data_dir, "locations", "cities")
    )


def estimate_at_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperatures at each input location from nearby cities."""
    return geography.interpolate_temperatures(
        *read_inputs(spark, data_dir, "locations", "cities", "weather_raw")
    )


def daily_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperatures on a one-degree grid."""
    return geography.build_temperature_grid(
        *read_inputs(spark, data_dir, "weather_raw", "cities")
    )


def group_nearby_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities that are close enough to share a request or a report into areas."""
    return geography.group_cities_into_areas(read_input(spark, data_dir, "cities"))


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each location's latest forecast by local date."""
    return forecasts.summarize_latest_forecasts(
        read_input(spark, data_dir, "forecast_docs")
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast changes between consecutive fetches for each location and timestamp."""
    return forecasts.compute_forecast_revisions(
        read_input(spark, data_dir, "forecast_docs")
    )


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast errors by country and lead time."""
    return forecasts.compute_forecast_errors(
        *read_inputs(spark, data_dir, "forecast_docs", "cities", "weather_raw")
    )


def rain_forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast precipitation probabilities with observed frequencies."""
    return forecasts.compute_precipitation_calibration(
        *read_inputs(spark, data_dir, "forecast_docs", "current_docs")
    )
