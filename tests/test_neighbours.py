"""Test spatial, graph and vector searches against brute-force results, with a focus on dense clusters."""

import random
import re
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger import scratch
from skyledger.analytics.neighbours import (
    find_outlier_candidates,
    find_neighbour_outliers,
)
from skyledger.operators.components import connected_components
from skyledger.operators.partitions import ROWS_PER_TASK
from skyledger.operators.similarity import find_nearest_vectors
from skyledger.operators.spatial import build_neighbourhoods
from skyledger.schemas import LOCATIONS_SCHEMA
from tests.builders import cities, facts, make_df
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset with identical points, a dense cluster, a wide cluster across the antimeridian and a polar ring."""
    rng = random.Random(5)

    def random_point_near(lat: float, lon: float, spread: float) -> tuple[float, float]:
        return (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )

    points = [(10.0, 179.9)] * 90 + [
        random_point_near(10.2, -179.9, 0.00002) for _ in range(90)
    ]
    points += [random_point_near(10.0, 180.0, 0.6) for _ in range(260)] + [
        (89.9, rng.uniform(-180, 180)) for _ in range(20)
    ]
    rng.shuffle(points)
    query_points = [
        *points[:25],
        *(random_point_near(10.0, 180.0, 1.2) for _ in range(60)),
    ]
    readings = [
        (city_id, f"06-0{day} 06:00")
        for city_id in range(len(points))
        for day in (1, 2)
        if rng.random() < 1.3 - day / 2
    ]
    tables = {
        "cities": cities(
            spark,
            *(
                (city_id, f"C{city_id}", None, *point)
                for city_id, point in enumerate(points)
            ),
        ),
        "locations": make_df(
            spark,
            LOCATIONS_SCHEMA,
            *(
                (location_id, 1, None, *point)
                for location_id, point in enumerate(query_points)
            ),
        ),
        "weather_raw": facts(
            spark,
            *(
                (n, *reading, round(rng.gauss(0, 6), 2))
                for n, reading in enumerate(readings)
            ),
        ),
    }
    data_dir = tmp_path_factory.mktemp("crowded")
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["nearest_city", "estimate_at_locations", "neighbour_check", "group_nearby_cities"],
)
def test_spatial_queries_match_sql_on_dense_clusters(spark, crowded_dir, name):
    assert assert_matches_sql(spark, name, crowded_dir) > 50


def test_neighbourhoods_avoid_all_pairs_join_in_dense_cluster(spark):
    points_df = spark.range(20_000).selectExpr(
        "id AS spot_id", "10 + id % 200 / 4e3 AS lat", "20 + (id DIV 200) / 4e3 AS lon"
    )
    assert build_neighbourhoods(points_df, 30_000).cover.count() <= 8 * 20_000


def test_intermediate_rows_scale_linearly_for_radius_wide_cluster(spark, monkeypatch):
    written_dfs = []
    original_write = scratch._write_and_read
    monkeypatch.setattr(
        scratch,
        "_write_and_read",
        lambda *args: written_dfs.append(original_write(*args)) or written_dfs[-1],
    )
    rng, row_counts = random.Random(6), []
    for size in (1000, 4000):
        city_rows = [
            (n, "C", None, 10 + 0.32 * rng.random(), 20 + 0.32 * rng.random())
            for n in range(size)
        ]
        fact_rows = [
            (n, n, "06-01 06:00", 35.0 if n < 3 else round(rng.gauss(20, 1), 2))
            for n in range(size)
        ]
        outliers_df = find_neighbour_outliers(
            facts(spark, *fact_rows), cities(spark, *city_rows)
        )
        assert to_sorted_rows(outliers_df, "city_id") == [(0,), (1,), (2,)]
        row_counts.append(
            sum(written_dfs.pop().count() for _ in range(len(written_dfs)))
        )
    assert row_counts[1] <= 5 * row_counts[0] <= 5 * 20 * 1000


def test_neighbour_counts_are_partitioned_by_volume_and_avoid_collect_list(spark):
    # Nine blocks all within range of each other, with enough days to require two tasks per core.
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    readings_df = spark.range(9 * (num_partitions * ROWS_PER_TASK // 81)).selectExpr(
        "10 + id % 3 * 0.09D AS lat",
        "20 + (id DIV 3) % 3 * 0.09D AS lon",
        "date_from_unix_date(id DIV 9) AS obs_date",
        "20D + id % 2 AS run_temp",
    )
    plan = (
        find_outlier_candidates(readings_df, 30_000, 3, 5)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "collect_list" not in plan
    assert re.search(rf"hashpartitioning\(other#\d+, {num_partitions}\)", plan)
    assert re.search(
        rf"hashpartitioning\(x#\w+, y#\w+, z#\w+, obs_date#\d+, {num_partitions}\)",
        plan,
    )


@pytest.mark.parametrize("tolerance", [0, 0.3, 5])
def test_outlier_prefilter_has_no_false_negatives(spark, tolerance):
    temps = np.random.default_rng(8).normal(0, tolerance or 1, (200, 5)).round(1)
    rows = [
        (n, day, 10 + n / 30, 20.0, temp) for (day, n), temp in np.ndenumerate(temps)
    ]
    readings_df = make_df(
        spark,
        "city_id INT, obs_date INT, lat DOUBLE, lon DOUBLE, run_temp DOUBLE",
        *rows,
    )
    candidates = set(
        to_sorted_rows(
            find_outlier_candidates(readings_df, 30_000, 3, tolerance),
            "city_id",
            "obs_date",
        )
    )
    outliers = {
        (n, day)
        for n, day, *_, temp in rows
        if abs(temp - np.median(np.delete(temps[day], n))) > tolerance
    }
    assert outliers and outliers <= candidates
    assert not tolerance or len(candidates) < 0.8 * len(rows)


def test_neighbour_outliers_handle_nulls_duplicates_and_empty_input(spark):
    nearby_cities = [(n, "C", None, 10 + n / 30, 20.0) for n in (1, 2, 3, 3)]
    cities_df = cities(
        spark, *nearby_cities, (4, "C", None, None, 20.0), (None, "C", None, 10.0, 20.0)
    )
    temps = [
        (1, 20.0),
        (1, 20.0),
        (1, 23.0),
        (2, 30.0),
        (2, None),
        (3, 10.0),
        (4, 50.0),
        (None, 50.0),
    ]
    facts_df = facts(
        spark,
        *((7, city_id, "06-01 06:00", temp) for city_id, temp in temps),
        (8, 1, None, 50.0),
    )
    day = date(2024, 6, 1)
    assert to_sorted_rows(find_neighbour_outliers(facts_df, cities_df)) == [
        (1, day, 21.0, 10.0, 3),
        (2, day, 30.0, 10.0, 3),
        (3, day, 10.0, 21.0, 3),
        (3, day, 10.0, 21.0, 3),
    ]
    assert find_neighbour_outliers(facts(spark), cities_df).isEmpty()


def test_connected_components_on_long_chains_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(-500, 500), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    cycle = nodes[290:299]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    result_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", *edges, *edges[:9], (nodes[-1], nodes[-1]))
    )
    assert_same_rows(
        to_sorted_rows(result_df),
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
            if node != min(component)
        ],
    )


@pytest.mark.parametrize("count", [1, 4, 700])
def test_nearest_vectors(spark, count):
    vectors = np.random.default_rng(4).normal(size=(count, 4)).round(1)
    vectors[::3] = vectors[0]
    vectors_df = make_df(
        spark, "id BIGINT, vector ARRAY<DOUBLE>", *enumerate(vectors.tolist())
    )
    actual = to_sorted_rows(find_nearest_vectors(vectors_df, 5))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    expected = [
        (id_, rank, float(d))
        for id_ in range(count)
        for rank, d in enumerate(sorted(distances[id_])[1:6], 1)
    ]
    assert_same_rows(
        [
            (id_, rank, float(distances[id_, neighbour]))
            for id_, rank, neighbour, _ in actual
        ],
        expected,
    )
    assert_same_rows(
        [(id_, rank, distance) for id_, rank, _, distance in actual], expected
    )
    assert len(
        {(id_, neighbour) for id_, _, neighbour, _ in actual if id_ != neighbour}
    ) == len(expected)


def test_approximate_nearest_vectors_have_high_recall_across_buckets(spark):
    vectors = np.random.default_rng(7).normal(size=(15_000, 8))
    vectors_df = make_df(
        spark, "id BIGINT, vector ARRAY<DOUBLE>", *enumerate(vectors.tolist())
    )
    result_pdf = (
        find_nearest_vectors(vectors_df, 5).toPandas().sort_values(["id", "rank"])
    )
    assert (
        len(result_pdf)
        == len(result_pdf.drop_duplicates(["id", "neighbour"]))
        == 5 * len(vectors)
    )
    assert np.allclose(
        result_pdf.distance,
        np.linalg.norm(vectors[result_pdf.id] - vectors[result_pdf.neighbour], axis=1),
    )
    kth_distances = np.array(
        [
            np.sort(np.linalg.norm(vectors - vector, axis=1))[5]
            for vector in vectors[:500]
        ]
    )
    assert (
        result_pdf.distance.to_numpy().reshape(-1, 5)[:500]
        <= kth_distances[:, None] + 1e-9
    ).mean() >= 0.95
