"""Document keys and helpers for computing narrow results without the text column and joining them back."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, inline, lit, xxhash64
from pyspark.sql.types import ArrayType, StructType

DOC_KEY = ("doc_id", "version")

ColumnDeriver = Callable[[Column], Mapping[str, Column]]


def key_columns() -> list[Column]:
    """Return the `DOC_KEY` columns: the document id and a hash that distinguishes texts sharing that id."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("version"),
    ]


def annotate_documents(
    docs: DataFrame, annotations: DataFrame, derive_columns: ColumnDeriver
) -> DataFrame:
    """Left join `annotations` and add the columns `derive_columns` builds from each row's struct (null if unmatched).

    `annotations` must have at most one row per `DOC_KEY`. Its columns are nested, so they never collide with `docs`.
    """
    key_col = temp_column_name()
    annotation_col = temp_column_name()
    # Put the join key in its own column so the text is shuffled only if the output needs it.
    keyed = docs.withColumn(key_col, F.struct(*key_columns()))
    join_condition = [
        col(key_col)[field].eqNullSafe(col(annotation_col)[field]) for field in DOC_KEY
    ]
    joined = keyed.join(
        annotations.select(F.struct("*").alias(annotation_col)), join_condition, "left"
    )
    return joined.withColumns(dict(derive_columns(col(annotation_col)))).drop(
        key_col, annotation_col
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    struct_col = temp_column_name()
    with_struct = df.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def temp_column_name() -> str:
    return f"_{uuid4().hex}"


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Embed a small config table in the query plan as a literal, so executors need no Python worker to read it."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query finishes instead of waiting for garbage collection.

    A job that writes each step to shared storage then needs only enough local disk for its largest step.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
