"""Base views of the fact table for the analyses. Column pruning ensures that unused columns are never read."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from skyledger.functions.readings import is_in_range, extract_payload_readings
from skyledger.functions.times import day_start, utc_date
from skyledger.schemas import CURRENT, FACT_KEY


def flatten_facts(facts: DataFrame) -> DataFrame:
    """Return facts of all kinds, with their readings as columns and their UTC date as `obs_date`."""
    obs_date = (
        col("obs_date")
        if "obs_date" in facts.columns
        else utc_date("ts").alias("obs_date")
    )
    return facts.select("id", *FACT_KEY, obs_date, *extract_payload_readings())


def observations(facts: DataFrame) -> DataFrame:
    """Return the flattened observations, excluding forecasts."""
    return flatten_facts(facts).filter(col("kind") == CURRENT)


def get_city_observations(facts: DataFrame) -> DataFrame:
    return observations(facts).filter(isnotnull("city_id"))


def temperatures(facts: DataFrame) -> DataFrame:
    """Return the city observations whose temperature is within the valid range."""
    return get_city_observations(facts).filter(is_in_range("temp"))


def filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to an inclusive UTC date range. `obs_date` prunes partitions and `ts` prunes row groups."""
    in_period = (col("ts") >= day_start(start_date)) & (
        col("ts") < day_start(end_date + timedelta(days=1))
    )
    return df.filter(col("obs_date").between(start_date, end_date) & in_period)


def filter_to_time_span(
    df: DataFrame, other_df: DataFrame, margin_seconds: int = 0
) -> DataFrame:
    """Filter to the `ts` range of `other_df` plus a margin, so that a join with it skips all other facts."""
    span = other_df.agg(
        F.min(unix_seconds("ts")) - margin_seconds,
        F.max(unix_seconds("ts")) + margin_seconds + 1,
    )
    start, end = (
        timestamp_seconds(lit(seconds).cast("long")) for seconds in span.first()
    )
    return df.filter(
        col("ts").between(start, end)
        & col("obs_date").between(utc_date(start), utc_date(end))
    )


def aggregate_daily_temperatures(facts: DataFrame) -> DataFrame:
    """Compute `temp_mean`, `temp_min` and `temp_max` per city and UTC day.

    The result has one row per city and day regardless of reporting frequency, so windows
    partitioned by city are safe from skew.
    """
    return (
        temperatures(facts)
        .groupBy("city_id", "obs_date")
        .agg(
            avg("temp").alias("temp_mean"),
            F.min("temp").alias("temp_min"),
            F.max("temp").alias("temp_max"),
        )
    )
