"""Streaming tables of the latest observations, the latest forecasts and temperature statistics by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.readings import is_in_range
from skyledger.functions.times import HOUR, time_slot, utc_date
from skyledger.operators.flatten import current_rows, forecast_items
from skyledger.operators.keyed import (
    get_first_per_key,
    join_null_safe,
    get_last_per_key,
    descending_sort_key,
)
from skyledger.operators.stage import drop_unnamed_rows
from skyledger.schemas import COORDINATE_COLUMNS, PLACE_KEY, READING_COLUMNS
from skyledger.scratch import workspace
from skyledger.sources.tables import Table
from skyledger.streaming.runtime import (
    UpsertTable,
    start_update_stream,
    materialize_batch_with_history,
    with_optional_watermark,
)


def conditions_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/conditions", PLACE_KEY)


def start_conditions(
    answers: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest observation for each place. State holds one row per place."""
    observations = (
        drop_unnamed_rows(current_rows(answers))
        .filter(isnotnull("ts"))
        .select(*PLACE_KEY, "doc_id", *COORDINATE_COLUMNS, "ts", *READING_COLUMNS)
    )
    latest_df = get_last_per_key(
        observations, PLACE_KEY, ["ts", descending_sort_key("doc_id")]
    )
    return start_update_stream(
        latest_df,
        folder,
        interval,
        conditions_table(answers.sparkSession, folder).upsert,
    )


def forecast_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/forecasts", ["location_id", "ts"])


def start_forecasts(
    answers: DataFrame,
    folder: str,
    horizon: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the most recently fetched forecast per location and timestamp. A `horizon` watermark bounds state."""
    table = forecast_table(answers.sparkSession, folder)
    items = forecast_items(answers, details=True).filter(isnotnull("ts"))
    items = items.select(
        *table.key,
        "doc_id",
        "fetched_at",
        "item_no",
        "temp",
        "wind_speed",
        "description",
        "pop",
    )
    order_by = ["fetched_at", "doc_id", descending_sort_key("item_no")]
    latest_df = get_last_per_key(
        with_optional_watermark(items, "ts", horizon), table.key, order_by
    )
    return start_update_stream(
        latest_df.drop("item_no"), folder, interval, table.upsert
    )


def windows_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/windows", ["country", "window_start"])


def start_windows(
    answers: DataFrame, folder: str, hours: int = 6, interval: str | None = None
) -> StreamingQuery:
    """Maintain temperature statistics per country and tumbling window, deduplicated by place and timestamp.

    Unbounded deduplication needs one row per observation, too much for the state store, so the keys are
    stored in a table. Each batch looks up the keys in its time range and merges only new observations into
    the stored statistics. It reads only what earlier batches wrote, so a retry does not double-count.
    """
    spark = answers.sparkSession
    dedup_key = [*PLACE_KEY, "ts"]
    schema = "name STRING, country STRING, ts TIMESTAMP, batch_no BIGINT, obs_date DATE"
    dedup_table = Table(
        spark, folder, "observations", schema, "obs_date", sort_by=("ts",)
    ).create()
    stats_table = windows_table(spark, folder)
    observations = (
        drop_unnamed_rows(current_rows(answers))
        .filter(isnotnull("ts") & is_in_range("temp"))
        .select(*dedup_key, "doc_id", "temp")
    )
    window_start = timestamp_seconds(
        time_slot("ts", hours * HOUR) * (hours * HOUR)
    ).alias("window_start")

    def update_window_stats(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark) as materialize:
            incoming_df, history_df = materialize_batch_with_history(
                get_first_per_key(batch_df, dedup_key, ["doc_id"]),
                "ts",
                dedup_table,
                batch_id,
                materialize,
            )
            new_df = materialize(
                join_null_safe(
                    incoming_df, history_df.select(*dedup_key), dedup_key, "left_anti"
                )
            )
            dedup_table.append(
                new_df.withColumns(
                    {"batch_no": lit(batch_id), "obs_date": utc_date("ts")}
                )
            )
            temp_columns = (
                col("temp").alias(name)
                for name in ("temp_min", "temp_max", "temp_mean")
            )
            partial_stats = new_df.select(
                "country", window_start, lit(1).alias("observations"), *temp_columns
            )
            if batch_id:
                partial_stats = partial_stats.unionByName(
                    stats_table.look_up(
                        partial_stats.select(*stats_table.key), batch_id
                    )
                )
            stats_table.upsert(_merge_window_statistics(partial_stats), batch_id)

    return start_update_stream(observations, folder, interval, update_window_stats)


def _merge_window_statistics(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy("country", "window_start").agg(
        F.sum("observations").alias("observations"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        (F.sum(col("temp_mean") * col("observations")) / F.sum("observations")).alias(
            "temp_mean"
        ),
    )
