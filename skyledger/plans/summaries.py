"""Pre-aggregated tables that serve common queries without rescanning the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from skyledger.operators.ids import get_max_id
from skyledger.operators.observations import get_city_observations, temperatures
from skyledger.scratch import workspace
from skyledger.sources.tables import Table

# A sketch keeps at most 2**14 hashes, about 130 kB. Counts are exact up to that limit; above it the
# standard error is 0.8 percent.
_SKETCH_LOG_SIZE = 14
_WEEK_DAYS = 7


class DailySummary:
    """Temperature aggregates per city and UTC date, updated incrementally from facts that arrive in `id` order."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = """city_id BIGINT, observations BIGINT, temp_min DOUBLE, temp_max DOUBLE, temp_sum DOUBLE,
            last_id BIGINT, obs_date DATE"""
        self.table = Table(
            spark, folder, "daily_summary", schema, "obs_date", sort_by=("city_id",)
        )
        self.progress = Table(spark, folder, "daily_summary_progress", "read_to BIGINT")

    def read(self) -> DataFrame:
        temp_mean = (col("temp_sum") / col("observations")).alias("temp_mean")
        return self.table.read().select(
            "city_id",
            "obs_date",
            "observations",
            "temp_min",
            "temp_max",
            temp_mean,
            "last_id",
        )

    def read_to(self) -> int | None:
        """Return the high-water mark (the highest aggregated fact id), or None if nothing has been aggregated.

        The summary table is the source of truth, since a refresh may be interrupted before recording
        its progress. The recorded id lets the scan skip older data using Parquet statistics.
        """
        recorded_id = get_max_id(self.progress.read(), "read_to", default=None)
        return get_max_id(
            _filter_above(self.table.read(), "last_id", recorded_id),
            "last_id",
            default=recorded_id,
        )

    def refresh(self, facts: DataFrame) -> None:
        """Merge unprocessed facts into the summary, rewriting only the affected date partitions."""
        self.table.create()
        self.progress.create()
        new_rows = temperatures(_filter_above(facts, "id", self.read_to())).select(
            "city_id",
            "obs_date",
            lit(1).alias("observations"),
            *(col("temp").alias(name) for name in ("temp_min", "temp_max", "temp_sum")),
            col("id").alias("last_id"),
        )
        with workspace(self.table.spark) as materializer:
            increment = materializer(_merge_partial_summaries(new_rows))
            dates = [
                row.obs_date
                for row in increment.select("obs_date").distinct().collect()
            ]
            if dates:
                self.table.replace_partitions(
                    _merge_partial_summaries(
                        self.table.read(dates).unionByName(increment)
                    )
                )
                self.progress.append(increment.agg(F.max("last_id").alias("read_to")))


def _filter_above(df: DataFrame, column: str, lower_bound: int | None) -> DataFrame:
    return df if lower_bound is None else df.filter(col(column) > lower_bound)


def _merge_partial_summaries(partial_summaries: DataFrame) -> DataFrame:
    return partial_summaries.groupBy("city_id", "obs_date").agg(
        F.sum("observations").alias("observations"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        F.sum("temp_sum").alias("temp_sum"),
        F.max("last_id").alias("last_id"),
    )


def write_city_sketches(facts: DataFrame, folder: str) -> Table:
    """Write a theta sketch of the reporting cities per source and date, overwriting the dates present in `facts`.

    A theta sketch depends only on the set of cities, so row order and duplicates do not affect it.
    """
    spark = facts.sparkSession
    table = Table(
        spark,
        folder,
        "city_sketches",
        "source STRING, obs_date DATE, observations BIGINT, sketch BINARY",
    )
    sketches = (
        get_city_observations(facts)
        .groupBy("source", "obs_date")
        .agg(
            count("*").alias("observations"),
            theta_sketch_agg("city_id", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    with workspace(spark) as materializer:
        new_sketches = materializer(sketches)
        table.replace(
            new_sketches.unionByName(
                table.create().read().join(new_sketches, "obs_date", "left_anti")
            )
        )
    return table


def estimate_reporting_cities(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct city counts per source, using only the sketches."""
    week_end = explode(sequence("obs_date", date_add("obs_date", _WEEK_DAYS - 1)))
    is_window_end = col("obs_date") == col("week_end")
    rolling_counts = (
        sketches.withColumn("week_end", week_end)
        .groupBy("source", "week_end")
        .agg(
            F.max(when(is_window_end, col("observations"))).alias("observations"),
            F.max(when(is_window_end, theta_sketch_estimate("sketch"))).alias(
                "day_cities"
            ),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LOG_SIZE)).alias(
                "week_cities"
            ),
        )
    )
    return rolling_counts.filter(isnotnull("observations")).withColumnRenamed(
        "week_end", "obs_date"
    )
