"""Time series analytics over each city's observations."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    desc,
    element_at,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    trim,
    unix_date,
    when,
)

from skyledger.functions.readings import is_in_range, snap_to_zero
from skyledger.functions.text import normalize_text
from skyledger.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    seconds_between,
    time_slot,
)
from skyledger.operators.keyed import (
    get_first_per_key,
    get_last_per_key,
    descending_sort_key,
)
from skyledger.operators.observations import (
    get_city_observations,
    aggregate_daily_temperatures,
    flatten_facts,
    temperatures,
)
from skyledger.operators.partitions import is_hot_key, estimate_partition_count
from skyledger.operators.sequences import runs
from skyledger.schemas import CURRENT, FORECAST, HISTORY_SOURCE, READING_COLUMNS
from skyledger.scratch import materialize

_DAYS_PER_PART = 16
_SOURCE_PRIORITY = ["observed", "history", "forecast"]


def get_conditions_as_of(
    cities: DataFrame, facts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each city's latest observation at `as_of`, and the latest one at least 24 hours older than it."""
    is_within_cutoff = (col("ts") <= as_of) & (
        col("obs_date") <= as_of.astimezone(UTC).date()
    )
    observations = (
        get_city_observations(facts)
        .filter(is_within_cutoff)
        .select("city_id", "obs_date", "ts", "id", *READING_COLUMNS)
    )
    order_by = ["ts", descending_sort_key("id")]
    # The earlier observation is either on the day before the latest one, or the last observation of an earlier day.
    rank = row_number().over(Window.partitionBy("city_id").orderBy(desc("obs_date")))
    last_per_day = materialize(
        get_last_per_key(observations, ["city_id", "obs_date"], order_by)
        .withColumn("rank", rank)
        .filter("rank <= 3")
    )
    latest = last_per_day.filter("rank = 1")
    lookback_keys = latest.select(
        "city_id",
        date_sub("obs_date", 1).alias("obs_date"),
        col("ts").alias("latest_ts"),
    )
    columns = ["city_id", "ts", "id", "temp", "latest_ts"]
    candidates = (
        observations.join(lookback_keys, ["city_id", "obs_date"])
        .select(*columns)
        .union(
            last_per_day.join(lookback_keys.drop("obs_date"), "city_id").select(
                *columns
            )
        )
    )
    earlier = get_last_per_key(
        candidates.filter(seconds_between("ts", "latest_ts") >= DAY),
        ["city_id"],
        order_by,
    )
    age_hours = seconds_between("ts", lit(as_of)) / HOUR
    return (
        cities.select("city_id", "name")
        .join(
            latest.select(
                "city_id", "ts", *READING_COLUMNS, age_hours.alias("age_hours")
            ),
            "city_id",
            "left",
        )
        .join(
            earlier.select("city_id", "ts", "temp").toDF(
                "city_id", "earlier_ts", "earlier_temp"
            ),
            "city_id",
            "left",
        )
    )


def sessionize_conditions(facts: DataFrame, max_gap_hours: int = 30) -> DataFrame:
    """Group each city's observations into sessions with the same sky condition.

    `next_sky` is the next session's condition, or null if none starts within `max_gap_hours`.
    """
    max_gap_seconds = max_gap_hours * HOUR
    with_description = get_city_observations(facts).filter(trim("description") != "")
    conditions = with_description.select(
        "city_id", "ts", "id", normalize_text("description").alias("sky")
    )
    deduplicated = get_first_per_key(conditions, ["city_id", "ts"], ["id"])
    is_next_within_gap = (
        seconds_between("last_at", "next_run.first_at") <= max_gap_seconds
    )
    return runs(
        deduplicated, ["city_id"], "ts", ["sky"], max_pause_seconds=max_gap_seconds
    ).select(
        "city_id",
        col("first_at").alias("first_ts"),
        col("last_at").alias("last_ts"),
        "sky",
        col("length").alias("observations"),
        when(is_next_within_gap, col("next_run.value.sky")).alias("next_sky"),
    )


def resample_temperatures(
    facts: DataFrame, step_hours: int = 3, max_gap_hours: int = 25
) -> DataFrame:
    """Resample temperatures to a regular time grid, interpolating linearly across gaps of up to `max_gap_hours`."""
    step_seconds = step_hours * HOUR
    reading = struct("ts", "temp")
    # Only the first and last readings in a time slot can be adjacent to a grid point.
    slots = (
        temperatures(facts)
        .groupBy("city_id", time_slot("ts", step_seconds).alias("slot"))
        .agg(
            min_by(reading, struct("ts", "id")).alias("first"),
            max_by(reading, struct("ts", descending_sort_key("id"))).alias("last"),
        )
        .withColumn(
            "next", lead("first").over(Window.partitionBy("city_id").orderBy("slot"))
        )
    )
    can_interpolate = seconds_between("last.ts", "next.ts") <= max_gap_hours * HOUR
    last_point = when(can_interpolate, time_slot("next.ts", step_seconds)).otherwise(
        col("slot")
    )
    points = slots.withColumn("point", explode(sequence("slot", last_point)))
    points = points.withColumn(
        "grid_ts", timestamp_micros(col("point") * (step_seconds * MICROS_PER_SECOND))
    )

    is_exact_match = col("first.ts") == col("grid_ts")
    is_between = (col("last.ts") < col("grid_ts")) & (col("grid_ts") < col("next.ts"))
    weight = seconds_between("last.ts", "grid_ts") / seconds_between(
        "last.ts", "next.ts"
    )
    interpolated = col("last.temp") + (col("next.temp") - col("last.temp")) * weight
    return points.filter(is_exact_match | is_between).select(
        "city_id",
        "grid_ts",
        when(is_exact_match, col("first.temp")).otherwise(interpolated).alias("temp"),
        when(is_exact_match, col("grid_ts"))
        .otherwise(col("last.ts"))
        .alias("before_ts"),
        when(is_exact_match, col("grid_ts"))
        .otherwise(col("next.ts"))
        .alias("after_ts"),
    )


def blend_daily_temperatures(facts: DataFrame) -> DataFrame:
    """Aggregate temperatures per city and day, preferring observations, then history, then forecasts.

    Each (city, day) key is aggregated in a single task unless it is a hot key. Hot keys are also
    partitioned by timestamp to avoid skew, and only their partial aggregates are merged.
    """
    priority = (
        when(col("kind") == CURRENT, 0)
        .when(col("source") == HISTORY_SOURCE, 1)
        .otherwise(2)
    )
    is_valid = (
        isnotnull("city_id") & is_in_range("temp") & col("kind").isin(CURRENT, FORECAST)
    )
    keys = ["city_id", "obs_date"]
    num_partitions = estimate_partition_count(facts)
    readings = (
        flatten_facts(facts)
        .filter(is_valid)
        .select(*keys, "ts", priority.alias("preference"), "id", "temp")
    )
    is_hot = is_hot_key(readings, keys, num_partitions)
    regular_rows = readings.filter(~is_hot).repartition(num_partitions, *keys)
    hot_key_rows = readings.filter(is_hot).repartition(num_partitions, *keys, "ts")
    return _blend_sources(regular_rows).union(_blend_sources(hot_key_rows))


def _blend_sources(readings: DataFrame) -> DataFrame:
    deduplicated = readings.groupBy("city_id", "obs_date", "ts", "preference").agg(
        min_by("temp", "id").alias("temp")
    )

    def aggregate_source(priority: int, basis: str) -> Column:
        temp = when(col("preference") == priority, col("temp"))
        stats = struct(
            lit(basis).alias("basis"),
            count(temp).alias("facts"),
            F.min(temp).alias("temp_min"),
            F.max(temp).alias("temp_max"),
            avg(temp).alias("temp_mean"),
            (count("*") - count(temp)).alias("overruled_facts"),
        )
        return when(count(temp) > 0, stats)

    preferred_stats = coalesce(
        *(
            aggregate_source(priority, basis)
            for priority, basis in enumerate(_SOURCE_PRIORITY)
        )
    )
    return (
        deduplicated.groupBy("city_id", "obs_date")
        .agg(preferred_stats.alias("best"))
        .select("city_id", "obs_date", "best.*")
    )


def smooth_daily_means(
    facts: DataFrame, level_weight: float = 0.5, trend_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing to each city's daily means, resetting after a day without data.

    The recurrence runs over an array with one entry per day in a run of consecutive days. Appending
    to an array copies it, so the results are accumulated in small chunks.
    """

    def build_state(
        day: Column, expected: Column, level: Column, trend: Column
    ) -> Column:
        metrics = {
            "temp_mean": day["temp_mean"],
            "expected_temp": expected,
            "temp_level": level,
            "temp_trend": trend,
        }
        return struct(
            day["obs_date"].alias("obs_date"),
            *(value.alias(name) for name, value in metrics.items())
        )

    def append_state(states: Column, day: Column) -> Column:
        previous = element_at(states, -1)
        expected = previous["temp_level"] + previous["temp_trend"]
        level = level_weight * day["temp_mean"] + (1 - level_weight) * expected
        trend = (
            trend_weight * (level - previous["temp_level"])
            + (1 - trend_weight) * previous["temp_trend"]
        )
        return concat(states, array(build_state(day, expected, level, trend)))

    def append_chunk(chunks: Column, offset: Column) -> Column:
        last_state = F.slice(element_at(chunks, -1), -1, 1)
        chunk = aggregate(
            F.slice("days", offset + 1, _DAYS_PER_PART), last_state, append_state
        )
        return concat(chunks, array(F.slice(chunk, 2, _DAYS_PER_PART)))

    run_id = unix_date("obs_date") - row_number().over(
        Window.partitionBy("city_id").orderBy("obs_date")
    )
    consecutive_runs = (
        aggregate_daily_temperatures(facts)
        .withColumn("stretch", run_id)
        .groupBy("city_id", "stretch")
        .agg(sort_array(collect_list(struct("obs_date", "temp_mean"))).alias("days"))
    )
    first_day = get("days", 0)
    initial_chunk = array(
        build_state(
            first_day, lit(None).cast("double"), first_day["temp_mean"], lit(0.0)
        )
    )
    offsets = sequence(lit(1), size("days"), lit(_DAYS_PER_PART))
    states = consecutive_runs.select(
        "city_id",
        inline(flatten(aggregate(offsets, array(initial_chunk), append_chunk))),
    )
    return states.withColumns(
        {name: snap_to_zero(col(name)) for name in states.columns[2:]}
    )
