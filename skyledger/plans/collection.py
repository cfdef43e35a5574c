"""Ingest raw API responses into the response, landing, archive and quarantine tables."""

import json
from datetime import UTC, date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from skyledger import files
from skyledger.functions.text import utf8_length
from skyledger.functions.times import format_utc_date, epoch_to_timestamp, is_on_day
from skyledger.operators.flatten import (
    flatten_current,
    deduplicate_document_rows,
    prepare_series_documents,
)
from skyledger.operators.keyed import join_skewed
from skyledger.plans.loading import record_rejected_batches
from skyledger.schemas import RESPONSES_SCHEMA, CURRENT, FORECAST
from skyledger.scratch import workspace
from skyledger.sources.documents import (
    filter_successful_responses,
    union_current_and_forecasts,
    request_succeeded,
    with_is_object,
)
from skyledger.sources.service import ResponseSource, Service, build_requests
from skyledger.sources.store import rejected_batches_table
from skyledger.sources.tables import Table

_RESPONSE_COLUMNS = [field.split()[0] for field in RESPONSES_SCHEMA.split(",")]


def responses_table(spark: SparkSession, folder: str, kind: str) -> Table:
    """Return the table of all fetched responses of a kind, including failures, partitioned by collection run."""
    return Table(
        spark,
        folder,
        f"{kind}_docs",
        f"{RESPONSES_SCHEMA}, _collection STRING",
        "_collection",
    )


def landing_table(spark: SparkSession, folder: str) -> Table:
    schema = """list_id BIGINT, file_name STRING, kind STRING, doc_id BIGINT, run_id BIGINT, location_id BIGINT,
        fetched_at TIMESTAMP, body STRING, fetch_date DATE"""
    return Table(spark, folder, "landing", schema, "fetch_date", many_partitions=False)


def fetch_responses(
    locations: DataFrame,
    service: Service,
    source: ResponseSource,
    include_forecast: bool = True,
) -> DataFrame:
    """Send one request per location and kind, and return each request with its `http_status` and `body`."""
    if not service.api_key:
        raise ValueError("the weather service needs an API key")
    return source(build_requests(locations, service, include_forecast), service)


def collect(
    locations: DataFrame,
    service: Service,
    source: ResponseSource,
    folder: str,
    run_at: datetime,
    include_forecast: bool = True,
) -> dict[str, int]:
    """Fetch and persist responses for each location list, land the valid lists, and count rejections by reason.

    Each list lands atomically and replaces its earlier rows for the same UTC day. Lists that
    fail, or are not part of this run, keep their existing rows.
    """
    spark = locations.sparkSession
    run_date = run_at.astimezone(UTC).date()
    incomplete_lists = (
        locations.filter(isnull("name") | isnull("lat") | isnull("lon"))
        .select("list_id")
        .distinct()
    )
    fetched = fetch_responses(
        join_skewed(locations, incomplete_lists, ["list_id"], "left_anti"),
        service,
        source,
        include_forecast,
    )
    landing = landing_table(spark, folder).create()
    metadata_cols = {**_allocate_ids(locations, folder), "fetched_at": lit(run_at)}
    responses = _persist_responses(fetched.withColumns(metadata_cols), folder, run_date)
    with workspace(spark) as materialize:
        # Select the rows to land using only narrow columns; the bodies are reread only for the final write.
        skipped_lists = incomplete_lists.withColumn(
            "reason", lit("incomplete_location")
        )
        errors = responses.select("list_id", "reason").dropna().union(skipped_lists)
        failed_lists = materialize(
            errors.groupBy("list_id").agg(F.min("reason").alias("reason"))
        )
        file_keys = ["list_id", "file_name"]
        file_stats = responses.groupBy(*file_keys).agg(
            F.max("location_id").alias("winner"), count("*").alias("n")
        )
        duplicates = materialize(file_stats.filter("n > 1"))
        valid_responses = join_skewed(responses, failed_lists, ["list_id"], "left_anti")
        deduped = join_skewed(valid_responses, duplicates, file_keys, "left").filter(
            "n IS NULL OR location_id = winner"
        )
        new_rows = landing.conform(deduped.withColumn("fetch_date", lit(run_date)))
        if (existing := landing.read([run_date])).inputFiles():
            unchanged = join_skewed(
                existing,
                valid_responses.select("list_id").distinct(),
                ["list_id"],
                "left_anti",
            )
            landing.replace_partitions(new_rows.unionByName(unchanged))
        else:
            landing.overwrite_partitions(new_rows)
        rejected_table = rejected_batches_table(spark, folder).create()
        return record_rejected_batches(
            rejected_table,
            failed_lists.withColumnRenamed("list_id", "batch"),
            f"collect {run_date}",
        )


def read_landed_documents(
    spark: SparkSession,
    folder: str,
    day: date | None = None,
    kind: str = CURRENT,
    zone: str = "UTC",
) -> DataFrame:
    """Read landed responses for one day or all days, in the loaders' input schema. A run is one fetch of one list."""
    table = landing_table(spark, folder)
    if day is None:
        landed = table.read()
    else:
        landed = table.read(
            day + timedelta(days=offset) for offset in (-1, 0, 1)
        ).filter(is_on_day("fetched_at", day, zone))
    responses = landed.filter(col("kind") == kind).withColumn("http_status", lit(200))
    return responses.select(
        *_RESPONSE_COLUMNS, "list_id", col("file_name").alias("file_path")
    )


def archive(documents: DataFrame, folder: str) -> Table:
    """Archive the latest successful response per UTC day, `kind` and location, overwriting only the input's days."""
    schema = """kind STRING, location_id BIGINT, doc_id BIGINT, fetched_at TIMESTAMP, body STRING,
        replaced BIGINT, folder STRING"""
    table = Table(
        documents.sparkSession,
        folder,
        "archive",
        schema,
        "folder",
        sort_by=("kind", "location_id"),
    ).create()
    table.overwrite_partitions(get_latest_responses(documents))
    return table


def get_latest_responses(documents: DataFrame) -> DataFrame:
    """Build the archive rows. Counting separately lets partial aggregation drop older bodies before the shuffle."""
    keys = ["folder", "kind", "location_id"]
    grouped = (
        filter_successful_responses(documents)
        .withColumn("folder", format_utc_date("fetched_at"))
        .groupBy(*keys)
    )
    latest = grouped.agg(F.max(struct("fetched_at", "doc_id", "body")).alias("last"))
    counts = grouped.agg((count_distinct("doc_id") - 1).alias("replaced"))
    return latest.join(counts, keys).select(*keys, "last.*", "replaced")


def build_archive_index(archived: DataFrame) -> DataFrame:
    """Return archive metadata without the bodies. `is_latest` flags the latest response per location and kind."""
    latest_folder = F.max("folder").over(Window.partitionBy("kind", "location_id"))
    metadata = archived.select(
        "folder",
        "kind",
        "location_id",
        "doc_id",
        "fetched_at",
        utf8_length("body").alias("body_bytes"),
        "replaced",
    )
    return metadata.withColumn("is_latest", col("folder") == latest_folder)


def quarantine(
    current: DataFrame, forecasts: DataFrame, history: DataFrame, folder: str
) -> Table:
    """Idempotently quarantine documents that a load would reject or silently drop, with the first matching reason."""
    schema = "kind STRING, doc_id BIGINT, reason STRING, body STRING"
    table = Table(current.sparkSession, folder, "quarantine", schema).create()
    missing_name_reason = when(isnull("name"), "nameless")
    current_reason = missing_name_reason.when(isnull("ts"), "no_time")
    series_reason = coalesce(
        when(isnull("doc.list") | (size("doc.list") == 0), "no_items"),
        missing_name_reason.when(
            exists("doc.list", lambda item: epoch_to_timestamp(item["dt"]).isNull()),
            "no_time",
        ),
    )
    current_rows = flatten_current(
        current.withColumn("raw", col("body"))
    ).withColumnRenamed("raw", "body")
    invalid_docs = (
        _select_invalid_documents(current_rows, CURRENT, current_reason)
        .union(
            _select_invalid_documents(
                prepare_series_documents(forecasts), FORECAST, series_reason
            )
        )
        .union(
            _select_invalid_documents(
                prepare_series_documents(history), "history", series_reason
            )
        )
    )
    table.append_unseen(deduplicate_document_rows(invalid_docs), ["kind", "doc_id"])
    return table


def _allocate_ids(locations: DataFrame, folder: str) -> dict[str, Column]:
    """Allocate `doc_id` and `run_id` values above the folder's high-water marks, in location and list order."""
    spark = locations.sparkSession
    marker_path = f"{folder}/_last_answer_ids"
    source_cols = {"doc_id": "location_id", "run_id": "list_id"}
    last_ids = json.loads(files.read_marker(spark, marker_path) or "{}")
    if not last_ids and responses_table(spark, folder, CURRENT).exists():
        existing = union_current_and_forecasts(
            *(
                responses_table(spark, folder, kind).create().read()
                for kind in (CURRENT, FORECAST)
            )
        )
        last_ids = (
            existing.agg(*(F.max(name).alias(name) for name in source_cols))
            .first()
            .asDict()
        )
    id_ranges = locations.agg(
        *(array(F.min(column), F.max(column)) for column in source_cols.values())
    ).first()
    offsets = {
        name: (last_ids.get(name) or 0) + 1 - (min_id or 0)
        for name, (min_id, _) in zip(source_cols, id_ranges)
    }
    high_water_marks = {
        name: offsets[name] + (max_id or 0)
        for name, (_, max_id) in zip(source_cols, id_ranges)
    }
    files.write_marker(spark, marker_path, json.dumps(high_water_marks))
    return {
        name: col(column).cast("long") + offsets[name]
        for name, column in source_cols.items()
    }


def _persist_responses(responses: DataFrame, folder: str, run_date: date) -> DataFrame:
    """Append to the response tables in one write, and read the rows back with a `reason` for each unusable one."""
    spark = responses.sparkSession
    partition_dir = f"_collection={run_date}-{uuid4().hex}"
    metadata = struct(
        "list_id", "kind", "file_name", _unusable_reason(responses).alias("reason")
    ).alias("_notes")
    df = with_is_object(responses).select(*_RESPONSE_COLUMNS, metadata, "kind")
    paths = []
    with files.working_folder(spark, f"{folder}/_staging/collections") as staging_dir:
        df.write.partitionBy("kind").parquet(f"{staging_dir}/answers")
        for kind in (CURRENT, FORECAST):
            table = responses_table(spark, folder, kind).create()
            if files.exists(spark, staged_path := f"{staging_dir}/answers/kind={kind}"):
                paths.append(f"{table.path}/{partition_dir}")
                files.move_path(spark, staged_path, paths[-1])
            elif not files.list_directory(spark, table.path):
                # Write an empty file so readers can infer the schema of a table that has no responses yet.
                df.drop("kind").limit(0).write.parquet(f"{table.path}/{partition_dir}")
    return (
        spark.read.schema(df.drop("kind").schema)
        .parquet(*paths)
        .select(*_RESPONSE_COLUMNS, "_notes.*")
    )


def _unusable_reason(documents: DataFrame) -> Column:
    return when(~request_succeeded(documents), "request_failed").when(
        ~col("is_object"), "not_object"
    )


def _select_invalid_documents(
    parsed: DataFrame, kind: str, missing_reason: Column
) -> DataFrame:
    # Only the few invalid documents are parsed a second time, to distinguish syntax errors from type mismatches.
    invalid_docs = with_is_object(
        parsed.withColumn("gap", missing_reason).filter(
            ~col("sound") | isnotnull("gap")
        )
    )
    reason = (
        _unusable_reason(parsed).when(~col("sound"), "wrong_type").otherwise(col("gap"))
    )
    return invalid_docs.select(
        lit(kind).alias("kind"), "doc_id", reason.alias("reason"), "body"
    )
