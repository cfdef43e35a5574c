"""Exports for downstream systems: stage CSV files and JSON Lines payloads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger import files
from skyledger.functions.readings import build_payload, null_if_not_finite
from skyledger.functions.times import iso_timestamp, timestamp_to_epoch
from skyledger.operators.flatten import (
    flatten_current,
    flatten_series,
    deduplicate_document_rows,
)
from skyledger.operators.keyed import join_skewed
from skyledger.operators.stage import nullify_empty_strings
from skyledger.plans.loading import record_rejected_batches
from skyledger.schemas import STAGE_COLUMNS
from skyledger.scratch import workspace
from skyledger.sources.stage_csv import daily_csv_name, write_stage_csv
from skyledger.sources.store import rejected_batches_table


def export_history_csv(
    documents: DataFrame, folder: str, csv_name: str | None = None
) -> str:
    """Flatten history files into a stage CSV and return its path. Batches with a malformed file are excluded."""
    return _export_csv(
        flatten_series(documents), "batch_id", folder, csv_name or "init_db.csv"
    )


def export_current_csv(
    documents: DataFrame, folder: str, csv_name: str | None = None
) -> str:
    """Flatten current-weather responses into a stage CSV and return its path.

    Runs with a malformed response are excluded. The default file name is derived from the job's
    UTC time, which identifies it as that day's file.
    """
    csv_name = csv_name or daily_csv_name(datetime.now(UTC))
    return _export_csv(
        deduplicate_document_rows(flatten_current(documents)),
        "run_id",
        folder,
        csv_name,
    )


def _export_csv(
    flattened: DataFrame, batch_column: str, folder: str, csv_name: str
) -> str:
    spark = flattened.sparkSession
    with workspace(spark) as materializer:
        df = materializer(
            flattened.select(col(batch_column).alias("batch"), "sound", *STAGE_COLUMNS)
        )
        rejected = (
            df.filter(~col("sound"))
            .select("batch", lit("broken_document").alias("reason"))
            .distinct()
        )
        record_rejected_batches(
            rejected_batches_table(spark, folder).create(), rejected, csv_name
        )
        return write_stage_csv(
            join_skewed(df, rejected, ["batch"], "left_anti"), folder, csv_name
        )


def export_payloads(df: DataFrame, folder: str) -> DataFrame:
    """Write each stage row's `row_id`, timestamp and nested payload as JSON Lines, and read the output back.

    Null fields are retained. JSON does not support NaN or infinity, so these are written as null.
    """
    path = files.reserve_output_path(
        df.sparkSession, folder, "payloads", "payloads as JSON lines"
    )
    finite_columns = {
        name: null_if_not_finite(col(name))
        for name in ("temp", "feels_like", "wind_speed")
    }
    payloads = (
        nullify_empty_strings(df)
        .withColumns(finite_columns)
        .select(
            "row_id",
            iso_timestamp("ts").alias("ts_text"),
            timestamp_to_epoch("ts").alias("dt"),
            build_payload().alias("payload"),
        )
    )
    payloads.write.json(
        path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False
    )
    schema = "row_id BIGINT, ts_text STRING, dt BIGINT, payload STRING"
    return df.sparkSession.read.json(path, schema, mode="FAILFAST")
