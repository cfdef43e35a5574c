"""Prepare staging rows for loading.

Every input is normalized to the same schema, so that one loader handles them all. In addition
to the ten staging columns, `source` and `kind`, a prepared row has:

- `batch`: the unit that is loaded atomically; later batches sort higher
- `position`: the row's order within the batch
- `fault`: the reason the row causes its batch to be rejected, or null
- `adds_fact`: false if the row may update its city but must not be stored as an observation
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from skyledger.functions.text import empty_to_null
from skyledger.functions.times import format_utc_date, local_date, is_on_day
from skyledger.operators.flatten import flatten_current, flatten_series
from skyledger.schemas import (
    CURRENT,
    FORECAST,
    HISTORY_SOURCE,
    LIVE_SOURCE,
    STAGE_COLUMNS,
)

_DAILY_FILE_PATTERN = r"(?:^|/)today_(\d{8})_\d{6}\.csv\z"
_POSITION_COLUMNS = ["file_path", "doc_id", "item_no", "record_no", "row_id"]


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in the staging text columns."""
    return df.withColumns(
        {name: empty_to_null(col(name)) for name in ("name", "country", "description")}
    )


def drop_unnamed_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null `name`, which match no city and are never loaded."""
    return df.filter(isnotnull("name"))


def filter_by_day(df: DataFrame, day: date, zone: str = "UTC") -> DataFrame:
    """Return the rows observed on `day` in the given time zone."""
    return df.filter(is_on_day("ts", day, zone))


def tag_provenance(
    df: DataFrame, source: Column | str, kind: Column | str
) -> DataFrame:
    return df.withColumns({"source": lit(source), "kind": lit(kind)})


def from_series(
    documents: DataFrame, batch_col: str, source: str, kind: str
) -> DataFrame:
    """Stage history files or forecasts. Every item adds a fact, regardless of its date."""
    df = tag_provenance(flatten_series(documents), source, kind)
    return _prepare_stage_rows(
        df,
        batch_col,
        coalesce(_broken_document_reason(), _missing_time_reason()),
        lit(True),
    )


def from_current(
    documents: DataFrame, batch_col: str = "run_id", zone: str = "UTC"
) -> DataFrame:
    """Stage current-weather responses. Only observations made on their fetch date add a fact."""
    df = tag_provenance(flatten_current(documents), LIVE_SOURCE, CURRENT)
    return _prepare_stage_rows(
        df,
        batch_col,
        _broken_document_reason(),
        local_date("ts", zone) == local_date("fetched_at", zone),
    )


def from_csv(
    records: DataFrame,
    history_source: str = HISTORY_SOURCE,
    history_kind: str = FORECAST,
) -> DataFrame:
    """Stage validated CSV records. Files named today_YYYYMMDD_HHMMSS.csv hold that day's data; others are history."""
    df = records.withColumn(
        "file_day", regexp_extract("file_path", _DAILY_FILE_PATTERN, 1)
    )
    is_history = col("file_day") == ""
    df = tag_provenance(
        df,
        when(is_history, history_source).otherwise(LIVE_SOURCE),
        when(is_history, history_kind).otherwise(CURRENT),
    )
    reject_reason = when(isnotnull("reason"), "bad_record").when(
        is_history, _missing_time_reason()
    )
    return _prepare_stage_rows(
        df,
        "file_path",
        reject_reason,
        is_history | (format_utc_date("ts") == col("file_day")),
    )


def from_rows(
    df: DataFrame, source: str = LIVE_SOURCE, kind: str = CURRENT
) -> DataFrame:
    """Stage typed rows that have a `batch_id` and a `row_id`. Every row adds a fact, regardless of its date."""
    return _prepare_stage_rows(
        tag_provenance(nullify_empty_strings(df), source, kind),
        "batch_id",
        _missing_time_reason(),
        lit(True),
    )


def _broken_document_reason() -> Column:
    return when(~col("sound"), "broken_document")


def _missing_time_reason() -> Column:
    return when(isnotnull("name") & isnull("ts"), "missing_time")


def _prepare_stage_rows(
    df: DataFrame, batch_col: str, reject_reason: Column, is_fact_eligible: Column
) -> DataFrame:
    return df.select(
        col(batch_col).alias("batch"),
        struct(*(name for name in _POSITION_COLUMNS if name in df.columns)).alias(
            "position"
        ),
        *STAGE_COLUMNS,
        "source",
        "kind",
        reject_reason.alias("fault"),
        (isnotnull("ts") & is_fact_eligible).alias("adds_fact"),
    )
