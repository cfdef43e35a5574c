"""Test the physical plan properties that jobs rely on to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skyledger.analytics import climate, forecasts, quality
from skyledger.operators.flatten import current_rows, forecast_items
from skyledger.operators.keyed import join_null_safe, join_skewed
from skyledger.operators.merge import resolve_city, filter_new_observations
from skyledger.plans.collection import get_latest_responses
from skyledger.plans.maintenance import backfill
from skyledger.queries import steps
from skyledger.sources.documents import union_current_and_forecasts
from skyledger.sources.store import Store
from skyledger.sources.tables import read_input, read_inputs
from tests.builders import answers, at, cities, make_current_body, facts


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_on_a_cluster(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and using 1 KB AQE size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


@pytest.mark.parametrize("join", [join_skewed, join_null_safe])
def test_skew_join_splits_hot_key_between_two_aggregations(as_on_a_cluster, join):
    df = as_on_a_cluster.range(0, 30_000, 1, 8).withColumn(
        "key", expr("if(id % 3 = 0, 0, nullif(id, 1))")
    )
    result_df = (
        join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max(col("id") * col("count")))
    )
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize(
    ("flatten", "table"),
    [(current_rows, "current_docs"), (forecast_items, "forecast_docs")],
)
def test_json_body_is_parsed_once_despite_downstream_filters(
    spark, odd_dir, flatten, table
):
    plan = get_executed_plan(
        flatten(read_input(spark, odd_dir, table)).filter(
            "name IS NOT NULL AND temp > 0 AND ts IS NOT NULL"
        )
    )
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_scan_prunes_nested_columns_and_pushes_down_filters(as_on_a_cluster, odd_dir):
    plan = get_executed_plan(
        climate.find_hot_spells(read_input(as_on_a_cluster, odd_dir, "weather_raw"))
    )
    assert "payload:struct<main:struct<temp:double>>" in plan
    assert (
        "EqualTo(kind,current)" in plan
        and "GreaterThanOrEqual(payload.main.temp,30.0)" in plan
    )


def test_date_range_prunes_store_partitions(spark, folder):
    store = Store(spark, folder).import_tables(
        facts=facts(spark, (1, 7, "06-01", 1.0), (2, 7, "06-09", 1.0))
    )
    plan = get_executed_plan(
        quality.gaps(
            cities(spark, (7, "Ash", None, None, None)),
            store.facts.read(),
            *[at("06-01").date()] * 2,
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*obs_date", plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(
        climate.rank_temperature_extremes(
            *read_inputs(spark, odd_dir, "weather_raw", "cities")
        )
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_staged_time_range_is_pushed_down_to_fact_scan(as_on_a_cluster, odd_dir):
    plan = get_executed_plan(steps.unseen_observations(as_on_a_cluster, odd_dir))
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(ts,.*LessThanOrEqual\(ts,.*EqualTo\(kind,current",
        plan,
    )


def test_archive_drops_superseded_bodies_before_shuffle(as_on_a_cluster, odd_dir):
    plan = get_executed_plan(
        get_latest_responses(
            union_current_and_forecasts(
                *read_inputs(as_on_a_cluster, odd_dir, "current_docs", "forecast_docs")
            )
        )
    )
    body_grouping_keys = re.findall(r"keys?=\[([^]]*)\], functions=\[[^]]*body", plan)
    assert body_grouping_keys and not any(
        "doc_id" in keys for keys in body_grouping_keys
    )


@pytest.mark.parametrize(
    ("flatten", "table"),
    [(current_rows, "current_docs"), (forecast_items, "forecast_docs")],
)
def test_parsed_documents_join_cities_without_broadcast(spark, odd_dir, flatten, table):
    documents_df, cities_df = read_inputs(spark, odd_dir, table, "cities")
    resolved_df = resolve_city(flatten(documents_df), cities_df).select(
        "doc_id", "city_id"
    )
    assert resolved_df.collect() and "Broadcast" not in get_executed_plan(resolved_df)


def test_forecasts_join_observations_without_broadcast(spark, odd_dir):
    errors_df = forecasts.compute_forecast_errors(
        *read_inputs(spark, odd_dir, "forecast_docs", "cities", "weather_raw")
    )
    assert errors_df.collect() and "Broadcast" not in get_executed_plan(errors_df)


def test_backfill_does_not_broadcast_observations_or_existing_keys(spark, folder):
    store = Store(spark, folder).import_tables(
        cities(spark, (7, "Ash", "XA", 5.0, 5.0))
    )
    counts_df = backfill(store, answers(spark, make_current_body(ts="06-20")))
    assert [row.added for row in counts_df.collect()] == [
        1
    ] and "Broadcast" not in get_executed_plan(counts_df)
    new_facts_df = filter_new_observations(
        facts(spark, (1, 7, "06-20", 1.0), (2, 7, "06-21", 1.0)), store.facts.read()
    )
    assert [row.id for row in new_facts_df.collect()] == [
        2
    ] and "Broadcast" not in get_executed_plan(new_facts_df)
