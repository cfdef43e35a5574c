"""Forecast summaries, revisions and accuracy metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    when,
)

from skyledger.functions.times import MINUTE, utc_date
from skyledger.operators.flatten import (
    extract_current_details,
    forecast_items,
    deduplicate_document_rows,
)
from skyledger.operators.keyed import (
    get_first_per_key,
    join_without_broadcast,
    join_skewed,
)
from skyledger.operators.merge import resolve_city
from skyledger.operators.observations import filter_to_time_span, temperatures
from skyledger.operators.sequences import (
    five_minute_bucket,
    find_nearest_in_time,
    with_adjacent_rows,
)
from skyledger.scratch import materialize

# Maximum difference between a forecast time and the observation matched to it.
MATCH_TOLERANCE_SECONDS = 30 * MINUTE
# The weather API's condition groups that indicate precipitation.
PRECIPITATION_GROUPS = ["Rain", "Drizzle", "Thunderstorm", "Snow"]


def summarize_latest_forecasts(documents: DataFrame) -> DataFrame:
    """Summarize each location's latest forecast by local date."""
    local_date = utc_date("ts", coalesce("utc_offset", lit(0))).alias("local_date")
    reading_cols = ["temp", "wind_speed", "pop", "rain_3h", "description"]
    items = materialize(
        forecast_items(documents, details=True)
        .filter(isnotnull("ts"))
        .select(
            "location_id",
            "doc_id",
            "fetched_at",
            "item_no",
            "ts",
            local_date,
            *reading_cols,
        )
    )
    latest_docs = items.groupBy("location_id").agg(
        F.max(struct("fetched_at", "doc_id"))["doc_id"].alias("doc_id")
    )
    latest_items = get_first_per_key(
        join_skewed(items, latest_docs.select("doc_id"), ["doc_id"]),
        ["doc_id", "ts"],
        ["item_no"],
    )
    group_keys = ["location_id", "local_date", "doc_id"]
    per_description = latest_items.groupBy(*group_keys, "description").agg(
        count("*").alias("items"),
        F.min("ts").alias("first_ts"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.max("wind_speed").alias("wind_max"),
        F.max("pop").alias("pop_max"),
        F.sum(coalesce("rain_3h", lit(0.0))).alias("rain_mm"),
    )
    description_sort_key = when(
        isnotnull("description"), struct(-col("items"), "first_ts")
    )
    return per_description.groupBy(*group_keys).agg(
        F.sum("items").cast("int").alias("item_count"),
        F.min("temp_min").alias("temp_min"),
        *(F.max(name).alias(name) for name in ("temp_max", "wind_max", "pop_max")),
        F.sum("rain_mm").alias("rain_mm"),
        min_by("description", description_sort_key).alias("top_description"),
    )


def compute_forecast_revisions(documents: DataFrame) -> DataFrame:
    """Summarize how the forecast for each location and time changed between consecutive fetches."""
    group_keys = ["location_id", "ts"]
    order_cols = ["fetched_at", "doc_id"]
    items = forecast_items(documents).filter(isnotnull("ts") & isnotnull("temp"))
    versions = get_first_per_key(
        items.select(*group_keys, *order_cols, "item_no", "temp", "description"),
        ["doc_id", "ts"],
        ["item_no"],
    )
    with_adjacent = with_adjacent_rows(
        versions,
        group_keys,
        order_cols,
        ["temp", "description"],
        [five_minute_bucket("fetched_at")],
    )
    description_changed = isnotnull("previous") & ~col("description").eqNullSafe(
        col("previous.description")
    )
    summary = with_adjacent.groupBy(*group_keys).agg(
        count("*").alias("issues"),
        F.max(when(isnull("previous"), col("temp"))).alias("first_temp"),
        F.max(when(isnull("following"), col("temp"))).alias("last_temp"),
        F.max(F.abs(col("temp") - col("previous.temp"))).alias("largest_change"),
        count_if(description_changed).alias("description_changes"),
    )
    return summary.filter("issues > 1")


def compute_forecast_errors(
    documents: DataFrame, cities: DataFrame, facts: DataFrame, lead_step_hours: int = 12
) -> DataFrame:
    """Compute temperature forecast bias, MAE and RMSE against stored observations, by country and lead time."""
    future_items = deduplicate_document_rows(
        forecast_items(documents).filter(isnotnull("temp") & (col("lead_hours") > 0))
    )
    items = materialize(
        resolve_city(future_items, cities).select(
            "city_id", "country", "ts", "lead_hours", "temp"
        )
    )
    observed = filter_to_time_span(temperatures(facts), items, MATCH_TOLERANCE_SECONDS)
    nearest = find_nearest_in_time(
        items,
        observed.select("city_id", "ts", "id", "temp"),
        ["city_id"],
        "id",
        MATCH_TOLERANCE_SECONDS,
    )
    error = col("temp") - col("nearest.temp")
    lead_bin = (floor(col("lead_hours") / lead_step_hours) * lead_step_hours).cast(
        "int"
    )
    return (
        join_without_broadcast(items, nearest, ["city_id", "ts"])
        .groupBy("country", lead_bin.alias("lead_hours"))
        .agg(
            count("*").alias("pairs"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def compute_precipitation_calibration(
    forecasts: DataFrame, current: DataFrame
) -> DataFrame:
    """Compute observed precipitation frequency and Brier score by lead day and 10% forecast probability bin."""
    items = forecast_items(forecasts, details=True).filter(
        (col("lead_hours") > 0) & col("pop").between(0, 1)
    )
    items = materialize(
        deduplicate_document_rows(items).select(
            "location_id", "ts", "lead_hours", "pop"
        )
    )
    observations = (
        extract_current_details(current)
        .filter(isnotnull("ts") & isnotnull("condition_group"))
        .select(
            "location_id",
            col("condition_group").isin(PRECIPITATION_GROUPS).alias("wet"),
            "ts",
            "doc_id",
        )
    )
    # Matching only the nearest wet and nearest dry observation gives the same outcome as matching all of them.
    lookups = items.withColumn("wet", explode(lit([False, True])))
    outcomes = (
        find_nearest_in_time(
            lookups,
            observations,
            ["location_id", "wet"],
            "doc_id",
            MATCH_TOLERANCE_SECONDS,
        )
        .groupBy("location_id", "ts")
        .agg(F.max("wet").cast("double").alias("outcome"))
    )
    lead_day = floor(col("lead_hours") / 24).cast("int")
    pop_bin = least(floor(F.round(col("pop") * 10, 6)), lit(9)).cast("int")
    return (
        join_without_broadcast(items, outcomes, ["location_id", "ts"])
        .groupBy(lead_day.alias("lead_day"), pop_bin.alias("pop_bin"))
        .agg(
            count("*").alias("forecasts"),
            avg("pop").alias("pop_mean"),
            avg("outcome").alias("wet_share"),
            avg(F.pow(col("pop") - col("outcome"), 2)).alias("brier"),
        )
    )
