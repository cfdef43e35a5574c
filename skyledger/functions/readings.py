"""Payload structure, valid ranges and aggregation helpers for the five weather readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, struct, when

from skyledger.functions.times import timestamp_to_epoch

# Physically possible ranges (inclusive), in degrees Celsius, percent and metres per second.
VALID_RANGES = {
    "temp": (-90, 60),
    "feels_like": (-120, 90),
    "humidity": (0, 100),
    "wind_speed": (0, 115),
}


def is_in_range(col_name: str) -> Column:
    """Check whether a reading is within its valid range. Returns null for null and false for NaN."""
    return col(col_name).between(*VALID_RANGES[col_name])


def null_if_out_of_range(col_name: str) -> Column:
    return when(is_in_range(col_name), col(col_name))


def null_if_not_finite(number: Column) -> Column:
    return when(F.abs(number) < float("inf"), number)


def snap_to_zero(number: Column) -> Column:
    """Replace near-zero values with zero to remove floating-point noise."""
    return when(F.abs(number) <= 1e-9, 0.0).otherwise(number)


def build_payload() -> Column:
    """Build the nested payload for a staging row. Every nesting level is present, even if a reading is null."""
    return struct(
        timestamp_to_epoch("ts").alias("dt"),
        struct("temp", "feels_like", "humidity").alias("main"),
        struct(col("wind_speed").alias("speed")).alias("wind"),
        array(struct("description")).alias("weather"),
    )


def extract_payload_readings() -> list[Column]:
    """Extract the five readings from a stored payload, with null wherever a nested field is missing."""
    return [
        col("payload.main.temp").alias("temp"),
        col("payload.main.feels_like").alias("feels_like"),
        col("payload.main.humidity").alias("humidity"),
        col("payload.wind.speed").alias("wind_speed"),
        get(col("payload.weather.description"), 0).alias("description"),
    ]
