"""Temperature and weather condition statistics by day, month and country."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    floor,
    forall,
    greatest,
    grouping,
    inline,
    lit,
    min_by,
    percentile_approx,
    row_number,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
)

from skyledger.functions.readings import snap_to_zero
from skyledger.functions.text import normalize_text
from skyledger.operators.keyed import join_null_safe
from skyledger.operators.observations import (
    filter_date_range,
    get_city_observations,
    aggregate_daily_temperatures,
    temperatures,
)
from skyledger.operators.similarity import find_nearest_vectors
from skyledger.scratch import materialize


def aggregate_monthly_temperatures(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate monthly temperatures per city, per country and overall, weighting each city-day equally."""
    city_months = (
        aggregate_daily_temperatures(facts)
        .groupBy("city_id", _month_start())
        .agg(
            count("*").alias("days"),
            F.sum("temp_mean").alias("sum_of_means"),
            F.min("temp_min").alias("low"),
            F.max("temp_max").alias("high"),
        )
        .join(cities.select("city_id", "country"), "city_id")
    )
    group_keys = ["month_start", "country", "city_id"]
    level = (
        when(grouping("country") == 1, "all")
        .when(grouping("city_id") == 1, "country")
        .otherwise("city")
    )
    rolled_up = city_months.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(
        level.alias("area_level"),
        F.sum("days").alias("city_days"),
        (F.sum("sum_of_means") / F.sum("days")).alias("temp_mean"),
        F.min("low").alias("temp_min"),
        F.max("high").alias("temp_max"),
    )
    return rolled_up.select(
        "month_start",
        "area_level",
        *group_keys[1:],
        "city_days",
        "temp_mean",
        "temp_min",
        "temp_max"
    )


def compute_temperature_anomalies(
    facts: DataFrame, lookback_days: int = 14, min_baseline_days: int = 7
) -> DataFrame:
    """Compute the z-score of each daily mean against a rolling baseline of the city's preceding days."""
    baseline_window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("obs_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_stats = aggregate_daily_temperatures(facts).select(
        "city_id",
        "obs_date",
        "temp_mean",
        count("*").over(baseline_window).cast("int").alias("baseline_days"),
        avg("temp_mean").over(baseline_window).alias("baseline_mean"),
        stddev_samp("temp_mean").over(baseline_window).alias("baseline_sd"),
    )
    # A nearly constant baseline would turn any small change into a huge z-score.
    stddev = when(col("baseline_sd") >= 0.1, col("baseline_sd"))
    return daily_stats.filter(col("baseline_days") >= min_baseline_days).withColumns(
        {
            "temp_mean": snap_to_zero(col("temp_mean")),
            "baseline_mean": snap_to_zero(col("baseline_mean")),
            "baseline_sd": stddev,
            "z_score": snap_to_zero((col("temp_mean") - col("baseline_mean")) / stddev),
        }
    )


def find_hot_spells(
    facts: DataFrame, threshold: float = 30, min_days: int = 3
) -> DataFrame:
    """Find each city's runs of consecutive days that reached `threshold`, with their peak temperature."""
    hot_days = aggregate_daily_temperatures(
        facts.filter(col("payload.main.temp") >= threshold)
    )
    # Gaps and islands: the date minus its row number is constant within a run of consecutive dates.
    spell_id = unix_date("obs_date") - row_number().over(
        Window.partitionBy("city_id").orderBy("obs_date")
    )
    spells = (
        hot_days.withColumn("spell", spell_id)
        .groupBy("city_id", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").cast("int").alias("hot_days"),
            F.max("temp_max").alias("peak_temp"),
            min_by("obs_date", struct(-col("temp_max"), "obs_date")).alias("peak_date"),
        )
    )
    return spells.filter(col("hot_days") >= min_days).drop("spell")


def rank_temperature_extremes(
    facts: DataFrame, cities: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank the `top_n` hottest and coldest cities per country and day."""

    def most_extreme(label: str, sort_key: Column) -> Column:
        return F.min(
            struct(
                sort_key.alias("mildness"), "ts", "temp", lit(label).alias("extreme")
            )
        )

    extremes = array(
        most_extreme("hottest", -col("temp")), most_extreme("coldest", col("temp"))
    )
    city_days = (
        temperatures(facts).groupBy("city_id", "obs_date").agg(extremes.alias("both"))
    )
    candidates = city_days.join(cities, "city_id").select(
        "country", "obs_date", "city_id", "name", inline("both")
    )
    # Spark applies the limit in each task before the shuffle, so no task receives all rows of a large country.
    rank_window = Window.partitionBy("country", "obs_date", "extreme").orderBy(
        "mildness", "city_id"
    )
    ranked = candidates.withColumn("city_rank", row_number().over(rank_window)).filter(
        col("city_rank") <= top_n
    )
    return ranked.select(
        "country", "obs_date", "extreme", "city_rank", "city_id", "name", "temp", "ts"
    )


def compute_degree_days(facts: DataFrame, base_temp: float = 18) -> DataFrame:
    """Compute heating and cooling degree days per city and day, with month-to-date totals."""
    midpoint = (col("temp_min") + col("temp_max")) / 2
    degree_days = aggregate_daily_temperatures(facts).select(
        "city_id",
        "obs_date",
        snap_to_zero(midpoint).alias("temp_mid"),
        snap_to_zero(greatest(base_temp - midpoint, lit(0.0))).alias("heating"),
        snap_to_zero(greatest(midpoint - base_temp, lit(0.0))).alias("cooling"),
        _month_start(),
    )
    month_to_date = (
        Window.partitionBy("city_id", "month_start")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return degree_days.withColumns(
        {
            "heating_to_date": F.sum("heating").over(month_to_date),
            "cooling_to_date": F.sum("cooling").over(month_to_date),
            "days_to_date": count("*").over(month_to_date).cast("int"),
        }
    ).drop("month_start")


def compute_temperature_quantiles(
    facts: DataFrame, cities: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per country and month, with rank error at most 1/`accuracy`."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    percentiles = percentile_approx("temp", list(probabilities.values()), accuracy)
    country_months = (
        temperatures(facts)
        .join(cities.select("city_id", "country"), "city_id")
        .groupBy("country", _month_start())
        .agg(count("*").alias("observations"), percentiles.alias("found"))
    )
    return country_months.withColumns(
        {name: col("found")[i] for i, name in enumerate(probabilities)}
    ).drop("found")


def find_frequent_conditions(
    facts: DataFrame, cities: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Find the descriptions that account for at least `min_percent` of a country's observations.

    Pre-aggregating by city leaves so few rows that exact counts cost no more than a frequency sketch.
    """
    per_city = get_city_observations(facts).groupBy("city_id", "description").count()
    counts = (
        per_city.withColumn("sky", normalize_text("description"))
        .filter(col("sky") != "")
        .join(cities.select("city_id", "country"), "city_id")
        .groupBy("country", "sky")
        .agg(F.sum("count").alias("estimated_rows"))
    )
    counts = materialize(counts)
    totals = counts.groupBy("country").agg(
        F.sum("estimated_rows").alias("country_rows")
    )
    counts_with_totals = join_null_safe(counts, totals, ["country"])
    return counts_with_totals.filter(
        col("estimated_rows") * 100 >= col("country_rows") * min_percent
    )


def find_similar_cities(
    facts: DataFrame, start_date: date, weeks: int = 8, top_n: int = 5
) -> DataFrame:
    """Find each city's nearest neighbours by weekly mean temperatures, among cities with data for every week."""
    readings = filter_date_range(
        temperatures(facts), start_date, start_date + timedelta(weeks=weeks, days=-1)
    )
    readings = readings.withColumn(
        "week", floor(datediff("obs_date", lit(start_date)) / 7)
    )
    weekly_means = array(
        *(avg(when(col("week") == week, col("temp"))) for week in range(weeks))
    )
    vectors = readings.groupBy(col("city_id").alias("id")).agg(
        weekly_means.alias("vector")
    )
    complete_vectors = vectors.filter(forall("vector", lambda mean: mean.isNotNull()))
    return find_nearest_vectors(complete_vectors, top_n).toDF(
        "city_id", "similar_rank", "similar_city_id", "distance"
    )


def _month_start() -> Column:
    return trunc("obs_date", "month").alias("month_start")
