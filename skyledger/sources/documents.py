"""File discovery and parsing for raw JSON documents.

A document is valid (the `sound` column) if its request succeeded, its body is exactly one JSON object
and every staging field, including its parent fields, is null or has the expected JSON type.
A `dt` or detail field of the wrong type does not invalidate a document; it is read as null.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    get,
    lit,
    regexp_replace,
    replace,
    to_json,
    url_decode,
    when,
    xxhash64,
)

from skyledger import files
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.json_values import (
    is_object_or_null,
    is_text_or_null,
    json_field,
    parse_object,
    is_valid_parse,
    parsed_value,
)
from skyledger.schemas import CURRENT, FORECAST

log = logging.getLogger(__name__)

# Spark counts each file as at least 4 MB, so by default it would start a task for every 32 files.
_FILES_PER_TASK = 2000

_COORD_FIELD = "coord: STRUCT<lat: DOUBLE, lon: DOUBLE>"

# The fields of a staging row. The parser skips all other fields without deserializing them.
_READING_FIELDS = """dt: VARIANT, weather: ARRAY<VARIANT>, wind: STRUCT<speed: DOUBLE>,
    main: STRUCT<temp: DOUBLE, feels_like: DOUBLE, humidity: INT>"""
_CURRENT_SCHEMA = (
    f"{_READING_FIELDS}, {_COORD_FIELD}, name: VARIANT, sys: STRUCT<country: VARIANT>"
)
_SERIES_SCHEMA = f"list: ARRAY<STRUCT<{_READING_FIELDS}>>, city: STRUCT<name: VARIANT, country: VARIANT, {_COORD_FIELD}>"

# The same schemas, extended with the detail fields that a staging row omits.
_DETAILED_READING_FIELDS = """dt: VARIANT, weather: ARRAY<VARIANT>, wind: STRUCT<speed: DOUBLE, deg: VARIANT, gust: VARIANT>,
    main: STRUCT<temp: DOUBLE, feels_like: DOUBLE, humidity: INT, pressure: VARIANT>,
    clouds: VARIANT, rain: VARIANT, visibility: VARIANT"""
_DETAILED_CURRENT_SCHEMA = f"""{_DETAILED_READING_FIELDS}, {_COORD_FIELD}, name: VARIANT, timezone: VARIANT,
    sys: STRUCT<country: VARIANT, sunrise: VARIANT, sunset: VARIANT>"""
_DETAILED_SERIES_SCHEMA = f"""list: ARRAY<STRUCT<{_DETAILED_READING_FIELDS}, pop: VARIANT>>,
    city: STRUCT<name: VARIANT, country: VARIANT, timezone: VARIANT, {_COORD_FIELD}>"""


def scan_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `*_init.json` files as a single batch of documents."""
    return _scan_files(spark, folder, "*_init.json").withColumn(
        "batch_id", lit(0).cast("long")
    )


def scan_response_files(
    spark: SparkSession, folder: str, fetched_at: datetime, kind: str = CURRENT
) -> DataFrame:
    """A folder's `*_current.json` or `*_forecast.json` files as the answers of one run."""
    return _scan_files(spark, folder, f"*_{kind}.json").withColumns(
        {
            "run_id": lit(0).cast("long"),
            "location_id": col("doc_id"),
            "fetched_at": lit(fetched_at),
            "http_status": lit(200),
        }
    )


def _scan_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read all files matching `pattern`. Files that Spark skips become invalid documents, so none is silently dropped."""
    files_df = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    listed_paths = files.list_input_files(files_df, _FILES_PER_TASK).select(
        _normalise_file_path(col("file_path"))
    )
    path = _normalise_file_path(col("_metadata.file_path"))
    contents = files_df.select(
        path, col("content").cast("string").alias("body")
    ).coalesce(listed_paths.rdd.getNumPartitions())
    empty_files = listed_paths.join(
        contents.select("file_path").hint("merge"), "file_path", "left_anti"
    ).withColumn("body", lit(""))
    if hidden_paths := files.glob_hidden_files(spark, folder, pattern):
        log.warning(
            "files that start with _ or a dot cannot be read; rename %s",
            ", ".join(hidden_paths),
        )
    documents = contents.union(empty_files).union(
        files.paths_to_dataframe(spark, hidden_paths).withColumn("body", lit(None))
    )
    return documents.select(xxhash64("file_path").alias("doc_id"), "file_path", "body")


def _normalise_file_path(uri: Column) -> Column:
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"^(\w+):///", "$1:/").alias("file_path")


def union_current_and_forecasts(current: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union current and forecast rows, adding a `kind` column to distinguish them."""
    return current.withColumn("kind", lit(CURRENT)).unionByName(
        forecasts.withColumn("kind", lit(FORECAST))
    )


def request_succeeded(documents: DataFrame) -> Column:
    """Check whether a document has HTTP status 200. History files have no status and always count as successful."""
    return (
        col("http_status").eqNullSafe(200)
        if "http_status" in documents.columns
        else lit(True)
    )


def with_is_object(documents: DataFrame) -> DataFrame:
    """Add `is_object`: whether the body is exactly one JSON object, regardless of its fields."""
    return (
        _with_parsed_body(documents, "")
        .withColumn("is_object", is_valid_parse(col("parsed")))
        .drop("parsed")
    )


def filter_successful_responses(documents: DataFrame) -> DataFrame:
    """Return the documents whose request succeeded and whose body is exactly one JSON object."""
    return (
        with_is_object(documents.filter(request_succeeded(documents)))
        .filter("is_object")
        .drop("is_object")
    )


def parse_current(documents: DataFrame, details: bool = False) -> DataFrame:
    """Parse current weather responses into `doc` and add the validity flag `sound`. Use `doc` only for valid rows."""
    doc = col("doc")
    has_valid_strings = (
        is_text_or_null(doc["name"])
        & is_text_or_null(doc["sys"]["country"])
        & _is_valid_condition(doc)
    )
    return _parse_and_validate(
        documents,
        _CURRENT_SCHEMA,
        _DETAILED_CURRENT_SCHEMA if details else None,
        has_valid_strings,
    )


def parse_series(documents: DataFrame, details: bool = False) -> DataFrame:
    """Like `parse_current`, for forecasts and history files, which contain a city and a list of items."""
    city = col("doc.city")
    has_valid_items = coalesce(forall("doc.list", _is_valid_condition), lit(True))
    has_valid_strings = (
        is_text_or_null(city["name"])
        & is_text_or_null(city["country"])
        & has_valid_items
    )
    return _parse_and_validate(
        documents,
        _SERIES_SCHEMA,
        _DETAILED_SERIES_SCHEMA if details else None,
        has_valid_strings,
    )


def _parse_and_validate(
    documents: DataFrame,
    schema: str,
    detailed_schema: str | None,
    has_valid_strings: Column,
) -> DataFrame:
    parsed = col("parsed")
    parsed_df = _with_parsed_body(documents, detailed_schema or schema)
    if detailed_schema:
        # Only the staging fields determine validity. If the parser rejects a detail field, such as an object
        # with a duplicate key, fall back to parsing the document without its detail fields.
        base_parsed = parse_object(col("body"), schema)
        fallback = parse_object(
            when(is_valid_parse(base_parsed), to_json(parsed_value(base_parsed))),
            detailed_schema,
        )
        parsed_df = parsed_df.withColumn(
            "parsed",
            evaluate_once(when(is_valid_parse(parsed), parsed).otherwise(fallback)),
        )
    is_valid = request_succeeded(documents) & is_valid_parse(parsed) & has_valid_strings
    return (
        parsed_df.withColumn("doc", parsed_value(parsed))
        .withColumn("sound", is_valid)
        .drop("parsed")
    )


def _with_parsed_body(documents: DataFrame, schema: str) -> DataFrame:
    return documents.withColumn(
        "parsed", evaluate_once(parse_object(col("body"), schema))
    )


def _is_valid_condition(reading: Column) -> Column:
    first_condition = get(reading["weather"], 0)
    return is_text_or_null(
        json_field(first_condition, "description"),
        if_missing=is_object_or_null(first_condition),
    )
