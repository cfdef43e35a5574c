"""Test the bucketed sequence operators against plain Python references, on random rows skewed into a few buckets."""

import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct

from skyledger.operators import sequences
from tests.builders import at, make_df
from tests.compare import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def series():
    """Return a mapping from each key to its sorted (ts, id, value) rows."""
    rng = random.Random(3)

    def generate_rows(count: int, num_time_steps: int) -> list[tuple]:
        timestamps = (
            at("06-01") + timedelta(seconds=30 * rng.randrange(num_time_steps))
            for _ in range(count)
        )
        return sorted(
            (ts, rng.randrange(10**9), rng.choice([1, 1, 1, 1, 2, 5, None]))
            for ts in timestamps
        )

    return {
        "hot": generate_rows(600, 200),
        "sparse": generate_rows(40, 900),
        None: generate_rows(51, 60),
        "single": generate_rows(1, 1),
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    records = ((key, *row) for key, key_rows in series.items() for row in key_rows)
    return make_df(
        spark, "key STRING, ts TIMESTAMP, id BIGINT, value BIGINT", *records
    ).repartition(5)


def test_adjacent_rows(rows, series):
    bucket_exprs = [
        struct("ts", shiftright("id", 28)),
        sequences.five_minute_bucket("ts"),
    ]
    result_df = sequences.with_adjacent_rows(
        rows, ["key"], ["ts", "id"], ["id"], bucket_exprs
    )
    id_sequences = [[row[1] for row in key_rows] for key_rows in series.values()]
    expected = [
        triple
        for ids in id_sequences
        for triple in zip([None, *ids], ids, [*ids[1:], None])
    ]
    assert_same_rows(
        to_sorted_rows(
            result_df.selectExpr("previous.id AS before", "id", "following.id AS after")
        ),
        expected,
    )


def test_preceding_aggregates(rows, series):
    aggregates = {"earlier": (F.sum, lit(1)), "highest": (F.max, col("id"))}
    result_df = sequences.with_preceding_aggregates(
        rows, ["key"], ["ts", "id"], sequences.five_minute_bucket("ts"), aggregates
    )
    expected = [
        (
            row[1],
            position or None,
            max(
                (preceding_row[1] for preceding_row in key_rows[:position]),
                default=None,
            ),
        )
        for key_rows in series.values()
        for position, row in enumerate(key_rows)
    ]
    assert_same_rows(to_sorted_rows(result_df, "id", "earlier", "highest"), expected)


@pytest.mark.parametrize("max_pause", [None, 60])
def test_runs(rows, series, max_pause):
    expected = []
    for key, key_rows in series.items():
        runs = []
        for _, same_value_rows in groupby(key_rows, key=lambda row: row[2]):
            runs.append([])
            for row in same_value_rows:
                if (
                    max_pause
                    and runs[-1]
                    and (row[0] - runs[-1][-1][0]).total_seconds() > max_pause
                ):
                    runs.append([])
                runs[-1].append(row)
        next_starts = [*(run[0][0] for run in runs[1:]), None]
        expected += [
            (key, run[0][2], run[0][0], run[-1][0], len(run), next_start)
            for run, next_start in zip(runs, next_starts)
        ]
    result_df = sequences.runs(
        rows, ["key"], "ts", ["value"], "id", max_pause
    ).withColumn("after", col("next_run.first_at"))
    assert_same_rows(
        to_sorted_rows(
            result_df, "key", "value", "first_at", "last_at", "length", "after"
        ),
        expected,
    )


def test_nearest_in_time(spark, rows, series):
    query_rows = [
        (key, at("06-01") + timedelta(seconds=15 * step - 300))
        for key in ("hot", "sparse")
        for step in range(900)
    ]
    expected = []
    for key, ts in query_rows:
        gap_seconds, nearest_id = min(
            (abs(row[0] - ts).total_seconds(), row[1]) for row in series[key]
        )
        expected += [(key, ts, nearest_id)] if gap_seconds <= 120 else []
    result_df = sequences.find_nearest_in_time(
        make_df(spark, "key STRING, ts TIMESTAMP", *query_rows * 2),
        rows,
        ["key"],
        "id",
        120,
    )
    assert_same_rows(to_sorted_rows(result_df, "key", "ts", "nearest.id"), expected)


@pytest.mark.parametrize(
    ("column", "position", "width"), [("id", 1, 1e8), ("value", 2, 2)]
)
def test_exact_median(rows, series, column, position, width):
    values_by_key = {
        key: [row[position] for row in key_rows if row[position] is not None]
        for key, key_rows in series.items()
    }
    expected = [
        (key, float(statistics.median(values)))
        for key, values in values_by_key.items()
        if values
    ]
    assert_same_rows(
        to_sorted_rows(sequences.exact_median(rows, ["key"], column, width)), expected
    )
