"""Streaming monitors for strong winds, forecast errors and failed requests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    shiftright,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.analytics.forecasts import MATCH_TOLERANCE_SECONDS
from skyledger.functions.readings import is_in_range
from skyledger.functions.times import HOUR, seconds_between, utc_date
from skyledger.operators.flatten import (
    current_rows,
    forecast_items,
    deduplicate_document_rows,
)
from skyledger.operators.keyed import join_skewed
from skyledger.operators.sequences import five_minute_bucket, with_preceding_aggregates
from skyledger.scratch import workspace
from skyledger.sources.tables import Table
from skyledger.streaming.runtime import (
    UpsertTable,
    start_update_stream,
    materialize_batch_with_history,
)

# Sentinel `item_no` that distinguishes observations from forecast items.
_OBSERVED = -1


def alerts_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/alerts", ["location_id", "opened_at"])


def start_wind_alerts(
    answers: DataFrame,
    folder: str,
    open_at: float = 10.8,
    close_below: float = 8.0,
    interval: str | None = None,
) -> StreamingQuery:
    """Open an alert when a location's wind speed reaches `open_at`, and close it only below `close_below`.

    Each location's responses are processed in `doc_id` order, dropping any whose timestamp does not
    advance. The rules use running maxima rather than a sequential loop per location, so a skewed
    location is spread across many tasks. One state row per location carries its latest timestamp
    and any open alert to the next batch.
    """
    spark = answers.sparkSession
    alerts_sink = alerts_table(spark, folder)
    state_table = UpsertTable(spark, f"{folder}/states", ["location_id"])
    wind_df = current_rows(answers).filter(isnotnull("ts") & is_in_range("wind_speed"))
    # Readings and carryover state share a schema: a state row is a single reading that summarizes many.
    wind_df = wind_df.select(
        "location_id",
        "doc_id",
        "ts",
        "wind_speed",
        col("ts").alias("since"),
        lit(1).cast("long").alias("weight"),
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark) as materialize:
            readings = materialize(batch_df.distinct())
            if batch_id:
                previous_state = state_table.look_up(
                    readings.select("location_id"), batch_id
                )
                readings = readings.unionByName(
                    previous_state, allowMissingColumns=True
                )
            segments = materialize(
                _build_alert_segments(
                    materialize(_drop_out_of_order_readings(readings)),
                    open_at,
                    close_below,
                )
            )
            alerts_sink.upsert(
                segments.filter(isnotnull("opened_at")).drop("last_ts"), batch_id
            )
            state_table.upsert(_build_carryover_state(segments), batch_id)

    return start_update_stream(wind_df, folder, interval, update_alerts)


def _drop_out_of_order_readings(readings: DataFrame) -> DataFrame:
    # The carryover state row has a null doc_id, so it sorts first.
    aggregates = {"newest": (F.max, col("ts"))}
    running_max_df = with_preceding_aggregates(
        readings, ["location_id"], ["doc_id"], shiftright("doc_id", 20), aggregates
    )
    return running_max_df.filter("newest IS NULL OR ts > newest").drop(
        "newest", "doc_id"
    )


def _build_alert_segments(
    readings: DataFrame, open_at: float, close_below: float
) -> DataFrame:
    """Return one row per segment. A calm reading ends a segment, and its first strong reading opens an alert."""
    is_calm = col("wind_speed") < close_below
    is_strong = col("wind_speed") >= open_at
    aggregates = {
        "last_calm": (F.max, when(is_calm, col("ts"))),
        "last_strong": (F.max, when(is_strong, col("ts"))),
    }
    running_max_df = with_preceding_aggregates(
        readings, ["location_id"], ["ts"], five_minute_bucket("ts"), aggregates
    )
    was_open = isnotnull("last_strong") & (
        isnull("last_calm") | (col("last_strong") > col("last_calm"))
    )

    def when_in_alert(column: str) -> Column:
        return when(is_strong | (was_open & ~is_calm), col(column))

    segments = running_max_df.groupBy("location_id", "last_calm").agg(
        F.min(when_in_alert("since")).alias("opened_at"),
        F.max(when(is_calm, col("ts"))).alias("closed_at"),
        F.sum(when_in_alert("weight")).alias("observations"),
        F.max(when_in_alert("wind_speed")).alias("peak_speed"),
        F.max("ts").alias("last_ts"),
    )
    return segments.drop("last_calm")


def _build_carryover_state(segments: DataFrame) -> DataFrame:
    """Return one state row per location: a strong reading summarizing its open alert, or a calm reading if none."""

    def get_open_alert_value(column: str) -> Column:
        return F.max(when(isnull("closed_at"), col(column)))

    return segments.groupBy("location_id").agg(
        F.max("last_ts").alias("ts"),
        coalesce(get_open_alert_value("peak_speed"), lit(float("-inf"))).alias(
            "wind_speed"
        ),
        get_open_alert_value("opened_at").alias("since"),
        get_open_alert_value("observations").alias("weight"),
    )


def _errors_table(spark: SparkSession, folder: str) -> Table:
    schema = """forecast_doc_id BIGINT, item_no INT, current_doc_id BIGINT, location_id BIGINT, forecast_ts TIMESTAMP,
        forecast_temp DOUBLE, observed_temp DOUBLE, temp_error DOUBLE"""
    return Table(
        spark,
        folder,
        "errors",
        f"{schema}, batch_no BIGINT",
        "batch_no",
        many_partitions=False,
    )


def read_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    return _errors_table(spark, folder).read().drop("batch_no")


def start_forecast_errors(
    forecasts: DataFrame, current: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Join observations to earlier forecasts for the same time, regardless of arrival order or lateness.

    The query is stateless. Both sides are stored in a date-partitioned table, and each batch joins its
    new rows to the history in their time range, on location and hour. A retried batch overwrites the
    matches from its previous attempt, so each match appears exactly once.
    """
    spark = forecasts.sparkSession
    dedup_key = ["doc_id", "item_no", "period"]
    schema = """doc_id BIGINT, item_no INT, period TIMESTAMP, location_id BIGINT, fetched_at TIMESTAMP, ts TIMESTAMP,
        temp DOUBLE, batch_no BIGINT, day DATE"""
    history_table = Table(
        spark, folder, "temperatures", schema, "day", sort_by=("period",)
    ).create()
    errors_sink = _errors_table(spark, folder).create()
    observations = current_rows(current).withColumn("item_no", lit(_OBSERVED))
    temperatures = _explode_time_buckets(
        forecast_items(forecasts), MATCH_TOLERANCE_SECONDS
    ).union(_explode_time_buckets(observations, 0))

    def update_forecast_errors(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark) as materialize:
            incoming_df, history_df = materialize_batch_with_history(
                batch_df.distinct(), "period", history_table, batch_id, materialize
            )
            # Deduplicate the history, since a retried batch may have appended its rows twice.
            history_df = history_df.select(*temperatures.columns).distinct()
            new_df = materialize(incoming_df.join(history_df, dedup_key, "left_anti"))
            matched_df = _match_forecasts_to_observations(
                new_df, new_df.unionByName(history_df)
            ).union(_match_forecasts_to_observations(history_df, new_df))
            errors_sink.overwrite_partitions(
                matched_df.withColumn("batch_no", lit(batch_id))
            )
            history_table.append(
                new_df.withColumns(
                    {"batch_no": lit(batch_id), "day": utc_date("period")}
                )
            )

    return start_update_stream(temperatures, folder, interval, update_forecast_errors)


def _explode_time_buckets(df: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Explode each valid temperature reading into one row per time bucket within `tolerance_seconds` of it."""
    bucket_seconds = 2 * MATCH_TOLERANCE_SECONDS
    bucket_bounds = (
        floor((unix_seconds("ts") + offset) / bucket_seconds)
        for offset in (-tolerance_seconds, tolerance_seconds)
    )
    exploded_df = df.filter(isnotnull("ts") & is_in_range("temp")).withColumn(
        "slot", explode(sequence(*bucket_bounds))
    )
    bucket_start = timestamp_seconds(col("slot") * bucket_seconds).alias("period")
    return exploded_df.select(
        "doc_id", "item_no", bucket_start, "location_id", "fetched_at", "ts", "temp"
    )


def _match_forecasts_to_observations(
    forecast_source: DataFrame, observation_source: DataFrame
) -> DataFrame:
    column_mapping = {
        "doc_id": "forecast_doc_id",
        "ts": "forecast_ts",
        "temp": "forecast_temp",
    }
    forecasts = forecast_source.filter(col("item_no") != _OBSERVED).withColumnsRenamed(
        column_mapping
    )
    observations = observation_source.filter(col("item_no") == _OBSERVED).drop(
        "item_no", "fetched_at"
    )
    observations = observations.withColumnsRenamed(
        {"doc_id": "current_doc_id", "temp": "observed_temp"}
    )
    is_match = (
        F.abs(seconds_between("ts", "forecast_ts")) <= MATCH_TOLERANCE_SECONDS
    ) & (col("fetched_at") < col("ts"))
    matched_df = join_skewed(observations, forecasts, ["location_id", "period"]).filter(
        is_match
    )
    return matched_df.withColumn(
        "temp_error", col("forecast_temp") - col("observed_temp")
    )


def _daily_outages_table(spark: SparkSession, folder: str) -> UpsertTable:
    # Each row holds the outage that starts on that day, or null once it has been merged into an earlier outage.
    return UpsertTable(spark, f"{folder}/outages", ["location_id", "day"])


def read_outages(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _daily_outages_table(spark, folder)
        .read()
        .filter(isnotnull("outage"))
        .select("location_id", "outage.*")
    )


def start_outages(
    answers: DataFrame,
    folder: str,
    max_pause_hours: int = 25,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each location's failed requests into outages. A late-arriving failure can merge outages.

    Failures on the same UTC day always belong to one outage, so the stream aggregates them by day, and
    each batch sessionizes the daily aggregates of the affected locations.
    """
    if max_pause_hours < 24:
        raise ValueError("the pause that ends an outage must be at least 24 hours")
    spark = answers.sparkSession
    failures_table = UpsertTable(
        spark, f"{folder}/failure_days", ["location_id", "day"]
    )
    outages_sink = _daily_outages_table(spark, folder)
    daily_failures = (
        deduplicate_document_rows(
            answers.filter(~col("http_status").eqNullSafe(200)).drop("body")
        )
        .groupBy("location_id", utc_date("fetched_at").alias("day"))
        .agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            count("*").alias("failures"),
            count_if(isnull("http_status")).alias("timeouts"),
        )
    )
    location_window = Window.partitionBy("location_id").orderBy("day")
    gap_seconds = seconds_between(
        lag("last_failure").over(location_window), "first_failure"
    )
    outage_window = Window.partitionBy("location_id", "outage_no")
    outage = struct(
        "first_failure",
        F.max("last_failure").over(outage_window).alias("last_failure"),
        F.sum("failures").over(outage_window).alias("failures"),
        F.sum("timeouts").over(outage_window).alias("timeouts"),
    )

    def update_outages(batch_df: DataFrame, batch_id: int) -> None:
        failures_table.upsert(batch_df, batch_id)
        sessionized_df = (
            failures_table.look_up(
                failures_table.changes(batch_id).select("location_id"), batch_id + 1
            )
            .withColumn(
                "starts", coalesce(gap_seconds > max_pause_hours * HOUR, lit(True))
            )
            .withColumn("outage_no", count_if("starts").over(location_window))
        )
        outages_sink.upsert(
            sessionized_df.select(
                "location_id", "day", when(col("starts"), outage).alias("outage")
            ),
            batch_id,
        )

    return start_update_stream(daily_failures, folder, interval, update_outages)
