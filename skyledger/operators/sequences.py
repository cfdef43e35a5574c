"""Ordered operations for skewed keys that have too many rows for one task.

A plain window sends all rows of a key to one task. These operators split each key's ordered rows
into *buckets*, process each bucket separately, and pass only one or two rows per bucket to a window
over the whole key. A bucket expression must be non-decreasing in the sort order, such as a
five-minute time bucket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from skyledger.functions.times import MINUTE, seconds_between, time_slot
from skyledger.operators.keyed import (
    get_first_per_key,
    join_without_broadcast,
    join_null_safe,
)


def five_minute_bucket(ts_col: str) -> Column:
    return time_slot(ts_col, 5 * MINUTE)


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    buckets: Sequence[Column],
) -> DataFrame:
    """Add `previous` and `following` structs with the `value_cols` of the adjacent rows of the same key.

    `buckets` go from fine to coarse, each nested in the next. Only the first and last row of a
    bucket still lack a neighbour and move to the next level; the others stay distributed.
    """
    row_values = struct(*value_cols)
    df = df.withColumn("_slice", buckets[0])
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    df = df.withColumns(
        {
            "previous": lag(row_values).over(window),
            "following": lead(row_values).over(window),
        }
    )
    is_boundary = isnull("previous") | isnull("following")
    window = Window.partitionBy(*keys, "_settled", "_open").orderBy(*order_by)
    for bucket in [*buckets[1:], lit(0)]:
        df = df.withColumns(
            {
                "_settled": when(~is_boundary, col("_slice")),
                "_open": when(is_boundary, bucket),
            }
        )
        df = df.withColumns(
            {
                "previous": coalesce("previous", lag(row_values).over(window)),
                "following": coalesce("following", lead(row_values).over(window)),
            }
        )
    return df.drop("_slice", "_settled", "_open")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    measures: Mapping[str, tuple[Callable[[str], Column], Column]],
) -> DataFrame:
    """Add running aggregates over all preceding rows of the same key; they are null on its first row.

    Each measure pairs `F.sum`, `F.min` or `F.max` with the value to aggregate. Each bucket is seeded
    with one extra row holding the aggregates of all earlier buckets. `df` is read twice.
    """
    bucketed = df.withColumns(
        {"_slice": bucket, **{name: value for name, (_, value) in measures.items()}}
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding_window)
            for name, (agg_func, _) in measures.items()
        }

    totals = bucketed.groupBy(*keys, "_slice").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items())
    )
    seed_rows = totals.withColumns(
        aggregate_preceding(Window.partitionBy(*keys).orderBy("_slice"))
    )
    seeded = bucketed.withColumn("_real", lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(
        asc_nulls_first("_real"), *order_by
    )
    return (
        seeded.withColumns(aggregate_preceding(window))
        .filter("_real")
        .drop("_slice", "_real")
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value_cols: Sequence[str],
    tie_break: str | None = None,
    max_pause_seconds: int | None = None,
) -> DataFrame:
    """Collapse each key's rows into maximal runs of null-safe equal `value_cols` (gaps and islands).

    Rows are ordered by `ts_col`, then by `tie_break`. A gap longer than `max_pause_seconds` also
    ends a run. Each output row has the run's keys and values, `first_at`, `last_at`, `length`,
    the `tie_break` of its first row and `next_run` (`first_at` and `value` of the following run).
    """
    segments = df.select(
        *keys,
        five_minute_bucket(ts_col).alias("_group"),
        (col(tie_break) if tie_break else lit(0)).alias("tie_break"),
        struct(*value_cols).alias("value"),
        col(ts_col).alias("first_at"),
        col(ts_col).alias("last_at"),
        lit(1).alias("length"),
        lit(True).alias("_may_continue"),
    )
    bucket_runs = _merge_run_segments(segments, keys, max_pause_seconds)
    # Only the first and last run of a bucket can merge with runs in other buckets.
    is_interior = ~col("_may_continue") & isnotnull("next_run")
    merged = _merge_run_segments(
        bucket_runs.withColumn("_group", when(is_interior, col("_group"))),
        keys,
        max_pause_seconds,
    )
    return merged.select(
        *keys, "value.*", "first_at", "last_at", "length", "tie_break", "next_run"
    )


def _merge_run_segments(
    segments: DataFrame, keys: Sequence[str], max_pause_seconds: int | None
) -> DataFrame:
    """Within each group, forward-fill the start of each run and keep only its last segment."""
    window = Window.partitionBy(*keys, "_group").orderBy("first_at", "tie_break")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    continues_run = col("_may_continue") & lag("value").over(window).eqNullSafe(
        col("value")
    )
    if max_pause_seconds is not None:
        continues_run &= (
            seconds_between(lag("last_at").over(window), "first_at")
            <= max_pause_seconds
        )
    next_run = lead(struct("first_at", "value")).over(window)
    rows_before = F.sum("length").over(running_window) - col("length")
    flagged = segments.withColumns(
        {
            "_rows_before": rows_before,
            "_starts": ~continues_run,
            "next_run": (
                coalesce("next_run", next_run)
                if "next_run" in segments.columns
                else next_run
            ),
        }
    )
    run_start = last(
        when(col("_starts"), struct("first_at", "tie_break", "_rows_before")),
        ignorenulls=True,
    )
    filled = flagged.withColumns(
        {
            "_start": run_start.over(running_window),
            "_ends": lead("_starts", 1, True).over(window),
        }
    )
    return filled.filter("_ends").select(
        *keys,
        "_group",
        "value",
        "_start.first_at",
        "_start.tie_break",
        "last_at",
        (col("_rows_before") + col("length") - col("_start._rows_before")).alias(
            "length"
        ),
        (col("_start._rows_before") == 0).alias("_may_continue"),
        "next_run",
    )


def find_nearest_in_time(
    probes: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    tie_break: str,
    tolerance_seconds: int,
) -> DataFrame:
    """For each distinct key and `ts` in `probes`, return the reading closest in time as the struct `nearest`.

    Ties go to the lowest `tie_break`, and probes with no reading within the tolerance are dropped.
    Probes and readings are unioned and sorted within short periods, which avoids a pairwise join.
    """
    period_seconds = 2 * tolerance_seconds
    value_cols = [name for name in readings.columns if name not in keys]
    probe_times = probes.select(
        *keys, time_slot("ts", period_seconds).alias("_period"), "ts"
    ).distinct()
    # A reading can match probes in two periods, one at each end of its tolerance interval.
    first_period = floor((unix_seconds("ts") - tolerance_seconds) / period_seconds)
    exploded = readings.withColumn(
        "_period", explode(array(first_period, first_period + 1))
    )
    matched = join_without_broadcast(
        exploded,
        probe_times.select(*keys, "_period").distinct(),
        [*keys, "_period"],
        "left_semi",
    )
    candidates = get_first_per_key(matched, [*keys, "_period", "ts"], [tie_break])
    merged = probe_times.unionByName(
        candidates.select(
            *keys, "_period", "ts", struct(*value_cols).alias("_reading")
        ),
        allowMissingColumns=True,
    )

    def get_last_reading(sort_order: Column) -> Column:
        window = Window.partitionBy(*keys, "_period").orderBy(
            sort_order, isnull("_reading")
        )
        return last("_reading", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def build_sort_key(reading_col: str) -> Column:
        gap = F.abs(seconds_between("ts", f"{reading_col}.ts"))
        sort_key = struct(
            gap.alias("gap"),
            col(reading_col)[tie_break].alias("tie"),
            col(reading_col).alias("reading"),
        )
        return when(gap <= tolerance_seconds, sort_key)

    filled = merged.withColumns(
        {
            "_earlier": get_last_reading(asc("ts")),
            "_later": get_last_reading(desc("ts")),
        }
    )
    nearest = least(build_sort_key("_earlier"), build_sort_key("_later"))[
        "reading"
    ].alias("nearest")
    return (
        filled.filter(isnull("_reading"))
        .select(*keys, "ts", nearest)
        .filter(isnotnull("nearest"))
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_width: float
) -> DataFrame:
    """Compute the exact `median` of a column per key, without sending all of a key's values to one task."""
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("weight"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("weight").alias("total"))
    bucket = floor(col(value_col) / slice_width)
    ranked = with_preceding_aggregates(
        counts, keys, [value_col], bucket, {"below": (F.sum, col("weight"))}
    ).fillna(0, ["below"])
    # The midpoint falls either within one value's rank range or on the boundary between two.
    middle_values = join_null_safe(ranked, totals, keys).filter(
        "total BETWEEN 2 * below AND 2 * (below + weight)"
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))
