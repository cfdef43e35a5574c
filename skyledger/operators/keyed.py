"""Deduplication and join helpers for keys that may be null or heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, max_by, min_by, struct


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`.

    This is an aggregation, so each task partially aggregates a hot key to one row before the
    shuffle. It also works on streaming DataFrames.
    """
    return _select_one_per_key(df, keys, order_by, min_by)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key according to `order_by`; see `get_first_per_key`."""
    return _select_one_per_key(df, keys, order_by, max_by)


def descending_sort_key(integer_column: Column | str) -> Column:
    """Return a sort key that reverses an integer column's order. Unlike negation, it cannot overflow."""
    return bitwise_not(integer_column)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_picked")
    )
    return aggregated.select(*keys, "_picked.*")


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `left.join(right, keys, how)`, for a left side whose join keys may be skewed.

    Adaptive query execution splits a hot key across tasks, but not in a join that shares its
    partitioning with an upstream or downstream aggregation. Adding a hash of the keys to the join
    condition gives the join its own partitioning.
    """
    key_hash = F.hash(*(col(key).try_cast(left.schema[key].dataType) for key in keys))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (left, right))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def join_without_broadcast(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_skewed`, but never broadcasts either side. Use it when both sides scale with the input.

    Spark bases size estimates on compressed file sizes and ignores the rows that a generator adds,
    so it can estimate millions of rows at only a few megabytes.
    """
    return join_skewed(left, right.hint("merge"), keys, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_skewed`, but null keys match each other. The null-safe condition already gives the join its own partitioning."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def has_multiple_values(column: str) -> Column:
    """Return an aggregate expression that checks whether a group has multiple distinct values, counting null as a value."""
    is_partially_null = count(column).between(1, count("*") - 1)
    return is_partially_null | ~F.min(column).eqNullSafe(F.max(column))
