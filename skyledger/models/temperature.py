"""Regression models for next-day mean temperature, forecast bias correction and feels-like temperature."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    date_add,
    isnotnull,
    lit,
    max_by,
    pmod,
    sin,
    struct,
    unix_date,
    unix_seconds,
)

from skyledger.analytics.forecasts import MATCH_TOLERANCE_SECONDS
from skyledger.functions.readings import is_in_range
from skyledger.functions.times import DAY, day_start
from skyledger.models.linear import clip, fit_linear
from skyledger.operators.flatten import (
    current_rows,
    forecast_items,
    deduplicate_document_rows,
)
from skyledger.operators.keyed import join_without_broadcast, join_skewed
from skyledger.operators.observations import observations, temperatures
from skyledger.operators.sequences import find_nearest_in_time
from skyledger.scratch import materialize

# Errors larger than this many degrees are treated as faulty readings during training.
_OUTLIER_DEGREES = 8.0


def predict_next_day(facts: DataFrame, holdout_start: date) -> DataFrame:
    """Predict each daily mean on or after `holdout_start` from the city's facts up to the previous day.

    The model learns the day-over-day change: a city's temperature reverts to its rolling means, more
    strongly after a day with few observations, and the day's last reading indicates the direction.
    """
    daily_stats = (
        temperatures(facts)
        .groupBy("city_id", "obs_date")
        .agg(
            avg("temp").alias("mean"),
            count("*").alias("observations"),
            max_by("temp", struct("ts", "id")).alias("closing"),
        )
    )
    city_window = Window.partitionBy("city_id").orderBy(unix_date("obs_date"))
    mean = col("mean")
    closing_deviation = col("closing") - col("mean")

    def rolling_mean(value: Column, window_days: int) -> Column:
        return avg(value).over(city_window.rangeBetween(1 - window_days, 0))

    examples = daily_stats.select(
        "city_id",
        date_add("obs_date", 1).alias("obs_date"),
        mean.alias("previous_temp"),
        F.max(mean).over(city_window.rangeBetween(1, 1)).alias("actual_temp"),
        (rolling_mean(mean, 7) - mean).alias("to_week"),
        (rolling_mean(mean, 28) - mean).alias("to_month"),
        (closing_deviation - rolling_mean(closing_deviation, 28)).alias("drift"),
        "observations",
    )
    examples = materialize(examples.filter(isnotnull("actual_temp")))
    weekly_delta = col("to_week")
    monthly_delta = col("to_month")
    drift = col("drift")
    features = [
        weekly_delta,
        clip(weekly_delta, 4.0),
        monthly_delta,
        monthly_delta / col("observations"),
        clip(drift, 4.0),
    ]
    training_df = examples.filter(col("obs_date") < holdout_start)
    predicted_change = fit_linear(
        training_df, features, col("actual_temp") - col("previous_temp")
    )
    return examples.filter(col("obs_date") >= holdout_start).select(
        "city_id",
        "obs_date",
        "previous_temp",
        "actual_temp",
        (col("previous_temp") + predicted_change).alias("predicted_temp"),
    )


def correct_forecasts(
    forecast_documents: DataFrame,
    current_documents: DataFrame,
    holdout_start: date,
    prior_weight: float = 3.0,
) -> DataFrame:
    """Bias-correct the forecasts fetched on or after `holdout_start`, using the errors of earlier forecasts.

    The bias has a global component, based on temperature and local time of day, and a per-location
    component. The latter is shrunk as if there were `prior_weight` additional forecast-observation
    pairs with zero residual, and is zero for an unseen location.
    """
    is_valid = isnotnull("ts") & is_in_range("temp")
    is_training = (col("fetched_at") < day_start(holdout_start)).alias("is_training")
    time_of_day_angle = pmod(
        unix_seconds("ts") + coalesce("utc_offset", lit(0)), lit(DAY)
    ) * (2 * math.pi / DAY)
    join_keys = ["location_id", "ts"]
    items = deduplicate_document_rows(
        forecast_items(forecast_documents, details=True).filter(is_valid)
    )
    items = materialize(
        items.select(
            "doc_id",
            "item_no",
            *join_keys,
            "temp",
            time_of_day_angle.alias("clock"),
            is_training,
        )
    )
    observed = materialize(
        current_rows(current_documents)
        .filter(is_valid)
        .select(*join_keys, "doc_id", "temp", is_training)
    )

    def join_nearest_observation(
        forecast_df: DataFrame, readings: DataFrame, how: str
    ) -> DataFrame:
        nearest = find_nearest_in_time(
            forecast_df, readings, ["location_id"], "doc_id", MATCH_TOLERANCE_SECONDS
        )
        return join_without_broadcast(forecast_df, nearest, join_keys, how)

    training_df = materialize(
        join_nearest_observation(
            items.filter("is_training"), observed.filter("is_training"), "inner"
        )
    )
    error = clip(col("temp") - col("nearest.temp"), _OUTLIER_DEGREES)
    global_bias = fit_linear(
        training_df, [col("temp"), sin("clock"), cos("clock")], error, ridge=1e-2
    )
    location_bias = training_df.groupBy("location_id").agg(
        (F.sum(error - global_bias) / (count("*") + prior_weight)).alias("local")
    )
    holdout_df = join_nearest_observation(
        items.filter(~col("is_training")), observed, "left"
    )
    return join_skewed(holdout_df, location_bias, ["location_id"], "left").select(
        "doc_id",
        "item_no",
        *join_keys,
        col("temp").alias("forecast_temp"),
        col("nearest.temp").alias("observed_temp"),
        (col("temp") - global_bias - coalesce("local", lit(0.0))).alias(
            "corrected_temp"
        ),
    )


def estimate_feels_like(facts: DataFrame, holdout_start: date) -> DataFrame:
    """Estimate the feels-like temperature of every observation that lacks one or is on or after `holdout_start`.

    The offset from the air temperature is modelled as a polynomial: cubic in temperature, to
    approximate saturation vapour pressure, and linear in humidity and wind.
    """
    valid_observations = observations(facts).filter(
        is_in_range("temp") & is_in_range("humidity") & is_in_range("wind_speed")
    )
    is_training = is_in_range("feels_like") & (col("ts") < day_start(holdout_start))
    temp = col("temp") / 30
    humidity = col("humidity") / 100
    wind = col("wind_speed") / 10
    powers = [temp, temp * temp, temp * temp * temp]
    features = [
        *powers,
        humidity,
        *(humidity * power for power in powers),
        wind,
        wind * temp,
    ]
    offset = col("feels_like") - col("temp")
    initial_fit = fit_linear(valid_observations.filter(is_training), features, offset)
    # Outliers bias the initial fit, so refit without the rows that have large residuals.
    refined_fit = fit_linear(
        valid_observations.filter(
            is_training & (F.abs(offset - initial_fit) <= _OUTLIER_DEGREES)
        ),
        features,
        offset,
    )
    scoring_df = valid_observations.filter(~is_training.eqNullSafe(True))
    return scoring_df.select(
        "id", "feels_like", (col("temp") + refined_fit).alias("estimated_feels_like")
    )
