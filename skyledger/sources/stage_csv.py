"""The staging CSV format: a header, then the ten staging columns by position, in UTF-8."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from skyledger import files
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.readings import null_if_not_finite
from skyledger.functions.text import empty_to_null
from skyledger.functions.times import iso_timestamp, parse_iso_timestamp
from skyledger.schemas import STAGE_COLUMNS, STAGE_TYPES

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_FIELD_AND_COMMA_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
_QUOTED_PART_PATTERN = r'"((?:[^"]++|"")*+)"'
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def daily_csv_name(written_at: datetime) -> str:
    """Return the file name that identifies a CSV as one day's observations."""
    return f"today_{written_at:%Y%m%d_%H%M%S}.csv"


def write_stage_csv(stage_df: DataFrame, folder: str, name: str) -> str:
    """Write staging rows as CSV part files under `folder/name`, overwriting existing ones, and return that path."""
    path = files.reserve_output_path(
        stage_df.sparkSession, folder, name, "stage rows as CSV"
    )
    records = stage_df.select(*STAGE_COLUMNS).withColumn("ts", iso_timestamp("ts"))
    records.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(path)
    return path


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_stage_csv`, leaving `ts` as an unparsed string."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**STAGE_TYPES, "ts": "STRING"}.items()
    )
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse, validate and cast a table of raw CSV records (`file_path`, `record_no`, `record_text`).

    Returns the staging columns of every record except the header. For an invalid record, `reason` is
    'open_quote', 'field_count' or 'bad_value', and `bad_column` names the first column with an invalid value.
    """
    text = col("record_text")
    has_open_quote = _count_quotes(text) % 2 == 1
    unescaped_fields = transform(
        regexp_extract_all(concat(text, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1),
        lambda field: replace(
            regexp_replace(field, _QUOTED_PART_PATTERN, "$1"), lit('""'), lit('"')
        ),
    )
    fields = when(~text.contains('"'), split(text, ",")).when(
        ~has_open_quote, unescaped_fields
    )
    split_df = records.filter(col("record_no") != 0).withColumn(
        "fields", evaluate_once(fields)
    )
    reason = when(has_open_quote, "open_quote").when(
        size("fields") != len(STAGE_COLUMNS), "field_count"
    )
    return _cast_records(
        split_df.select(
            "file_path",
            "record_no",
            reason.alias("reason"),
            *(
                get("fields", position).alias(name)
                for position, name in enumerate(STAGE_COLUMNS)
            ),
        )
    )


def scan_stage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read, validate and cast the `*.csv` files at or below a path, returning the same columns as `parse_records`.

    A directory named `*.csv`, as written by `write_stage_csv`, counts as one file. `record_no` increases
    within a file but is not consecutive. Blank records, unterminated quotes, and files that Spark cannot read
    because their names start with `_` or a dot are each reported as an invalid record with a null `record_no`.
    """
    scan_options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
    file_path = regexp_replace(
        "_metadata.file_path", r"(?<=\.csv)/part-[^/]*$", ""
    ).alias("file_path")
    schema = ", ".join(f"{name} STRING" for name in [*STAGE_COLUMNS, "malformed"])
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **scan_options, multiLine=True
    )
    records = reader.csv(path, columnNameOfCorruptRecord="malformed").select(
        file_path,
        monotonically_increasing_id().alias("record_no"),
        # The reader checks the field count only if all fields are read; a generator prevents column pruning.
        inline(array(struct(*STAGE_COLUMNS, "malformed"))),
    )
    records = records.withColumn(
        "reason", when(isnotnull("malformed"), "field_count")
    ).drop("malformed")
    lines = (
        spark.read.options(**scan_options)
        .text(path)
        .select(file_path, "_metadata", "value")
    )
    hidden_files = files.paths_to_dataframe(
        spark, files.glob_hidden_files(spark, path, "*.csv")
    ).withColumn("reason", lit("hidden_file"))
    return _cast_records(
        records.unionByName(
            _find_blank_and_unterminated_records(lines).union(hidden_files),
            allowMissingColumns=True,
        )
    )


def _find_blank_and_unterminated_records(lines: DataFrame) -> DataFrame:
    """Return the `file_path` and `reason` of blank records and records with an unterminated quote.

    Spark's CSV reader silently skips blank records and closes unterminated quotes.
    Only blank lines and those that open or close a quote are shuffled.
    """
    flagged_lines = lines.select(
        "file_path",
        col("_metadata.file_name").alias("part"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        (col("value") == "").alias("blank"),
        (_count_quotes(col("value")) % 2 == 1).alias("toggles"),
    ).filter("blank OR toggles")
    file_window = Window.partitionBy("file_path", "part").orderBy("place")
    in_quotes = count_if("toggles").over(file_window) % 2 == 1
    is_last = lead("place").over(file_window).isNull()
    reason = when(in_quotes & is_last, "open_quote").when(
        ~in_quotes & col("blank"), "field_count"
    )
    return flagged_lines.select("file_path", reason.alias("reason")).dropna()


def _count_quotes(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit('"')))


def _cast_value(text: Column, data_type: str) -> Column:
    if data_type == "DOUBLE":
        return null_if_not_finite(
            when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
        )
    if data_type == "INT":
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))
    if data_type == "TIMESTAMP":
        return parse_iso_timestamp(text)
    return empty_to_null(text)


def _cast_records(raw_records: DataFrame) -> DataFrame:
    typed_values = struct(
        *(
            _cast_value(col(name), data_type).alias(name)
            for name, data_type in STAGE_TYPES.items()
        )
    )
    first_invalid_column = coalesce(
        *(
            when((col(name) != "") & isnull(f"values.{name}"), name)
            for name in STAGE_COLUMNS
        )
    )
    return raw_records.withColumn("values", evaluate_once(typed_values)).select(
        "file_path",
        "record_no",
        "values.*",
        coalesce("reason", when(first_invalid_column.isNotNull(), "bad_value")).alias(
            "reason"
        ),
        when(isnull("reason"), first_invalid_column).alias("bad_column"),
    )
