"""Data quality checks for missing, invalid or stuck readings in a city's feed."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lag,
    lit,
    shiftright,
    struct,
    when,
)

from skyledger.functions.readings import is_in_range
from skyledger.functions.times import HOUR, seconds_between
from skyledger.operators.keyed import get_first_per_key
from skyledger.operators.observations import (
    filter_date_range,
    get_city_observations,
    temperatures,
)
from skyledger.operators.sequences import five_minute_bucket, runs, with_adjacent_rows

_RANGE_CHECKS = {
    "temp_range": "temp",
    "humidity_range": "humidity",
    "wind_range": "wind_speed",
}


def gaps(
    cities: DataFrame, facts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find each city's runs of consecutive days without observations within an inclusive date range."""
    one_day = timedelta(days=1)
    observed_days = (
        filter_date_range(get_city_observations(facts), start_date, end_date)
        .select("city_id", "obs_date")
        .distinct()
    )
    # A sentinel date just after the range closes the trailing gap, even for a city without facts.
    sentinel_days = cities.select("city_id", lit(end_date + one_day).alias("obs_date"))
    days = observed_days.join(cities, "city_id", "left_semi").union(sentinel_days)
    previous_date = lag("obs_date").over(
        Window.partitionBy("city_id").orderBy("obs_date")
    )
    gap_ranges = days.select(
        "city_id",
        coalesce(date_add(previous_date, 1), lit(start_date)).alias("gap_start"),
        date_sub("obs_date", 1).alias("gap_end"),
    ).filter("gap_start <= gap_end")
    is_leading = col("gap_start") == start_date
    is_trailing = col("gap_end") == end_date
    gap_type = (
        when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return gap_ranges.withColumns(
        {"gap_days": datediff("gap_end", "gap_start") + 1, "gap_type": gap_type}
    )


def find_out_of_range_readings(facts: DataFrame) -> DataFrame:
    """Return one row for each reading of an observation that is outside its physically valid range."""
    violation_cols = [
        when(~is_in_range(reading), col(reading).cast("double")).alias(check)
        for check, reading in _RANGE_CHECKS.items()
    ]
    checked = get_city_observations(facts).select(
        "id", "city_id", "ts", *violation_cols
    )
    unpivoted = checked.unpivot(
        ["id", "city_id", "ts"], list(_RANGE_CHECKS), "check_name", "reading"
    )
    return unpivoted.filter(isnotnull("reading")).select(
        "id", "check_name", "city_id", "ts", "reading"
    )


def find_temperature_spikes(
    facts: DataFrame, threshold: float = 15, max_gap_hours: int = 48
) -> DataFrame:
    """Find temperatures at least `threshold` degrees above, or below, both adjacent observations of their city."""
    rows = temperatures(facts).select("id", "city_id", "ts", "temp")
    # Duplicates are kept, so even a single timestamp can be skewed; split it into buckets of about a million ids.
    buckets = [struct("ts", shiftright("id", 20)), five_minute_bucket("ts")]
    with_adjacent = with_adjacent_rows(
        rows, ["city_id"], ["ts", "id"], ["ts", "temp"], buckets
    )

    def temp_delta(adjacent_col: str) -> Column:
        within_max_gap = (
            F.abs(seconds_between("ts", f"{adjacent_col}.ts")) <= max_gap_hours * HOUR
        )
        delta = col("temp") - col(f"{adjacent_col}.temp")
        # Rounding is expensive, so skip differences that are well below the threshold.
        return when(within_max_gap & (F.abs(delta) > threshold - 1), F.round(delta, 6))

    prev_delta = temp_delta("previous")
    next_delta = temp_delta("following")
    spikes = with_adjacent.filter(
        ((prev_delta >= threshold) & (next_delta >= threshold))
        | ((prev_delta <= -threshold) & (next_delta <= -threshold))
    )
    return spikes.select(
        "id",
        lit("temp_spike").alias("check_name"),
        "city_id",
        "ts",
        col("temp").alias("reading"),
    )


def find_stuck_sensor_periods(
    facts: DataFrame, min_observations: int = 3, min_hours: int = 24
) -> DataFrame:
    """Find periods in which a city reported identical temperature, humidity and wind at consecutive timestamps."""
    reading_cols = ["temp", "humidity", "wind_speed"]
    rows = (
        get_city_observations(facts)
        .filter(isnotnull("temp"))
        .select("city_id", "ts", "id", *reading_cols)
    )
    constant_runs = runs(
        get_first_per_key(rows, ["city_id", "ts"], ["id"]),
        ["city_id"],
        "ts",
        reading_cols,
    )
    is_stuck = (col("length") >= min_observations) & (
        seconds_between("first_at", "last_at") >= min_hours * HOUR
    )
    return constant_runs.filter(is_stuck).select(
        "city_id",
        col("first_at").alias("first_ts"),
        col("last_at").alias("last_ts"),
        col("length").alias("observations"),
        *reading_cols,
    )
