"""Sizing a shuffle by its input, since adaptive execution merges the partitions of an aggregation but splits none."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from skyledger.operators.keyed import join_skewed
from skyledger.scratch import materialize

ROWS_PER_TASK = 500_000
_BUCKETS_PER_TASK = 64
_SALTS_PER_TASK = 16


def estimate_partition_count(rows: DataFrame) -> int:
    """Enough tasks to use every core and to bound the share of each. Counting a stored table reads no column."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(rows.count() / ROWS_PER_TASK),
    )


def is_hot_key(rows: DataFrame, keys: Sequence[str], tasks: int) -> Column:
    """Whether a row's key would fill over a quarter of a task, found by one pass over `rows`. Never null.

    Hash buckets are counted instead of keys, which keeps the pass small. The few keys that share
    a bucket with a crowded one count as crowded too.
    """
    bucket = pmod(xxhash64(*keys), lit(tasks * _BUCKETS_PER_TASK))
    full = (
        rows.groupBy(bucket.alias("bucket"))
        .count()
        .filter(col("count") > ROWS_PER_TASK // 4)
    )
    return bucket.isin([row["bucket"] for row in full.collect()])


def repartition_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle stored `rows` once, to tasks of bounded size in which equal keys, null ones too, follow each other.

    A key that would crowd its task is cut into shares by the other columns, so it may turn up in several.
    As in `is_crowded`, hash buckets are counted instead of keys.
    """
    tasks = estimate_partition_count(rows)
    bucketed = rows.withColumn(
        "_bucket", pmod(xxhash64(*keys), lit(tasks * _BUCKETS_PER_TASK))
    )
    shares = F.ceil(count("*") * _SALTS_PER_TASK / ROWS_PER_TASK).alias("_shares")
    # Once written, these few rows have a known size, so joining them takes no shuffle of its own.
    crowded = materialize(bucketed.groupBy("_bucket").agg(shares).filter("_shares > 1"))
    share = pmod(xxhash64(*rows.columns), "_shares")
    dealt = join_skewed(bucketed, crowded, ["_bucket"], "left").select(
        *rows.columns, share.alias("_share")
    )
    return (
        dealt.repartition(tasks, *keys, "_share")
        .drop("_share")
        .sortWithinPartitions(*keys)
    )
