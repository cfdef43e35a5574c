from collections import Counter
from datetime import date
from unittest.mock import patch

from pyspark.sql.functions import lit, spark_partition_id

from skyledger.analytics import series
from skyledger.operators import partitions
from skyledger.schemas import FORECAST, HISTORY_SOURCE
from tests.builders import facts
from tests.compare import to_sorted_rows


def test_blend_parallelism_scales_with_fact_count(spark):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    ids = range(20 * num_partitions)
    with patch.object(partitions, "ROWS_PER_TASK", 20):
        daily_df = series.blend_daily_temperatures(
            facts(spark, *((n, n, "06-01", 1.0) for n in ids))
        )
    assert to_sorted_rows(daily_df) == sorted(
        ((n, date(2024, 6, 1), "observed", 1, 1.0, 1.0, 1.0, 0) for n in ids), key=str
    )
    assert (
        len(set(to_sorted_rows(daily_df.select(spark_partition_id()))))
        == num_partitions
    )


def test_blend_spreads_skewed_day_across_partitions(spark):
    timestamps = [f"06-01 {minute // 60:02}:{minute % 60:02}" for minute in range(400)]
    original_df = facts(spark, *((n, 1, ts, n / 8) for n, ts in enumerate(timestamps)))
    duplicates_df = facts(
        spark, *((1000 + n, 1, ts, -50.0) for n, ts in enumerate(timestamps[:100]))
    )
    history_df = duplicates_df.union(original_df).withColumns(
        {"kind": lit(FORECAST), "source": lit(HISTORY_SOURCE)}
    )
    forecasts_df = facts(
        spark, *((2000 + n, 1, ts, 55.0) for n, ts in enumerate(timestamps[-30:]))
    )
    sparse_df = facts(spark, (3000, 1, "06-02", 1.0), (3001, 2, "06-01", 2.0))
    facts_df = history_df.union(forecasts_df.withColumn("kind", lit(FORECAST))).union(
        sparse_df
    )

    group_by_patch = patch.object(
        type(facts_df), "groupBy", autospec=True, side_effect=type(facts_df).groupBy
    )
    with patch.object(partitions, "ROWS_PER_TASK", 20), group_by_patch as group_by_spy:
        daily_df = series.blend_daily_temperatures(facts_df)
    assert to_sorted_rows(daily_df) == [
        (1, date(2024, 6, 1), "history", 400, 0.0, 49.875, 24.9375, 30),
        (1, date(2024, 6, 2), "observed", 1, 1.0, 1.0, 1.0, 0),
        (2, date(2024, 6, 1), "observed", 1, 2.0, 2.0, 2.0, 0),
    ]
    group_by_ts_inputs = [
        call.args[0]
        for call in group_by_spy.call_args_list
        if "ts" in map(str, call.args[1:])
    ]
    partition_sizes = [
        size
        for df in group_by_ts_inputs
        for size in Counter(to_sorted_rows(df.select(spark_partition_id()))).values()
    ]
    assert sum(partition_sizes) == 532 and max(partition_sizes) <= 60
