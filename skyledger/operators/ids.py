"""Surrogate ids for new rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

NUM_ID_BUCKETS = 1 << 15


def get_max_id(df: DataFrame, id_column: str, default: int | None = 0) -> int | None:
    max_id = df.agg(F.max(id_column)).first()[0]
    return default if max_id is None else max_id


def assign_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], after_id: int
) -> DataFrame:
    """Assign unique ids greater than `after_id` to rows with distinct keys.

    Rows are bucketed by a hash of their key. Each bucket uses every `NUM_ID_BUCKETS`-th id and numbers
    its rows in key order, so no single task processes all rows and no upfront count is needed. The ids
    have gaps, but they are deterministic regardless of partitioning and retries.
    """
    index_in_bucket = (
        row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("long") - 1
    )
    bucketed = df.withColumn("_lane", pmod(xxhash64(*keys), lit(NUM_ID_BUCKETS)))
    return bucketed.withColumn(
        id_column, index_in_bucket * NUM_ID_BUCKETS + col("_lane") + (after_id + 1)
    ).drop("_lane")
