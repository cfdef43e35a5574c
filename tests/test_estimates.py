"""Accuracy tests for approximate queries and for models evaluated on held-out data."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct, when

from skyledger.models import clusters, conditions, temperature
from skyledger.queries import learning, sql, weather
from skyledger.sources.tables import read_input, read_inputs
from tests.builders import answers, at, make_current_body, facts, item, make_series_body
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


def test_next_day_prediction_beats_persistence_baseline(spark, sample_dir):
    predictions = learning.predict_next_day_temperature(spark, sample_dir).toPandas()

    def rmse(column: str) -> float:
        return np.sqrt(
            np.mean((predictions[column] - predictions.actual_temp).to_numpy() ** 2)
        )

    assert len(predictions) >= 1000 and rmse("predicted_temp") <= 0.95 * rmse(
        "previous_temp"
    )


def test_next_day_prediction_does_not_leak_same_day_or_future_data(spark, sample_dir):
    original_df = read_input(spark, sample_dir, "weather_raw")
    scaled_temp = when(
        col("ts") >= at("06-20"), col("payload.main.temp") * 0.9
    ).otherwise(col("payload.main.temp"))
    perturbed_df = original_df.withColumn(
        "payload", col("payload").withField("main.temp", scaled_temp)
    )
    before, after = (
        temperature.predict_next_day(df, date(2024, 6, 15))
        for df in (original_df, perturbed_df)
    )
    assert_same_rows(
        *(
            to_sorted_rows(
                df.where("obs_date <= DATE '2024-06-20'").drop("actual_temp")
            )
            for df in (before, after)
        )
    )


def test_forecast_correction_reduces_error_without_leakage(spark, sample_dir):
    forecast_docs, current_docs = read_inputs(
        spark, sample_dir, "forecast_docs", "current_docs"
    )
    corrected = temperature.correct_forecasts(
        forecast_docs, current_docs, date(2024, 6, 28)
    )
    labelled = corrected.where("observed_temp IS NOT NULL").drop("ts").toPandas()
    mae = {
        column: np.abs((labelled[column] - labelled.observed_temp).to_numpy()).mean()
        for column in ("corrected_temp", "forecast_temp")
    }
    assert len(labelled) >= 500 and mae["corrected_temp"] <= 0.7 * mae["forecast_temp"]
    without_holdout = temperature.correct_forecasts(
        forecast_docs,
        current_docs.where(current_docs.fetched_at < at("06-28")),
        date(2024, 6, 28),
    )
    assert_same_rows(
        *(
            to_sorted_rows(df.drop("observed_temp"))
            for df in (corrected, without_holdout)
        )
    )


def test_feels_like_imputation_beats_measured_temperature_baseline(spark, sample_dir):
    measured_temps = read_input(spark, sample_dir, "weather_raw").select(
        "id", "payload.main.temp"
    )
    labelled = learning.impute_feels_like(spark, sample_dir).where(
        "feels_like BETWEEN -120 AND 90"
    )
    predictions = labelled.join(measured_temps, "id").toPandas()
    mae = {
        column: np.abs((predictions[column] - predictions.feels_like).to_numpy()).mean()
        for column in ("estimated_feels_like", "temp")
    }
    assert len(predictions) >= 500 and mae["estimated_feels_like"] <= 0.3 * mae["temp"]


def test_inferred_conditions_beat_majority_class_baseline(spark, sample_dir):
    predictions = learning.infer_missing_conditions(spark, sample_dir).toPandas()
    labelled = predictions.dropna(subset="reported_group")
    assert predictions.predicted_group.notna().all() and len(labelled) >= 500
    baseline_accuracy = labelled.reported_group.value_counts(normalize=True).max()
    assert (
        labelled.predicted_group == labelled.reported_group
    ).mean() >= baseline_accuracy + 0.25


def test_models_fall_back_with_insufficient_training_data(spark):
    two_day_facts = facts(spark, (1, 7, "06-20", 5.0), (2, 7, "06-21", 9.0))
    assert to_sorted_rows(
        temperature.predict_next_day(two_day_facts, date(2024, 6, 15)), "predicted_temp"
    ) == [(5.0,)]
    corrected = temperature.correct_forecasts(
        answers(spark, make_series_body(item())), answers(spark), date(2024, 6, 28)
    )
    assert to_sorted_rows(corrected, "observed_temp", "corrected_temp") == [
        (None, 20.0)
    ]
    documents = answers(
        spark,
        {"body": make_current_body(), "fetched_at": at("06-01")},
        '{"main": {"temp": 1, "humidity": 2}}',
    )
    assert to_sorted_rows(
        conditions.predict_condition_groups(documents, date(2024, 6, 29))
    ) == [(2, None, "Clear")]


def test_condition_classifier_handles_high_cardinality_labels(spark):
    def make_response(group: int, day: str) -> dict:
        body = {
            "main": {"temp": group, "humidity": 50},
            "weather": [{"main": f"G{group}"}],
        }
        return {"body": json.dumps(body), "fetched_at": at(day)}

    training_responses = [
        make_response(group, "06-01")
        for group in range(101)
        for _ in range(20 if group < 100 else 15)
    ]
    documents = answers(
        spark,
        *training_responses,
        *(make_response(group, "06-30") for group in range(101)),
    )
    predictions = to_sorted_rows(
        conditions.predict_condition_groups(documents, date(2024, 6, 29)),
        "reported_group",
        "predicted_group",
    )
    assert dict(predictions) == {f"G{group}": f"G{group}" for group in range(101)}


def assert_converged(clustered, num_clusters: int) -> None:
    points = clustered[["temp_mean", "humidity_mean", "wind_mean"]].to_numpy()
    labels = clustered.cluster_no.to_numpy()
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        np.mean(
            distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-9
        )
        >= 0.99
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_climate_clusters_converge(spark, sample_dir):
    assert_converged(learning.climate_clusters(spark, sample_dir).toPandas(), 6)


@pytest.mark.parametrize(
    ("temps", "count"),
    [([3.0, 1.0, 3.0], 2), ([0.0] * 200 + [0.1, 0.2, 0.3, 0.4, 0.5, 50.0], 6)],
)
def test_duplicate_points_share_a_cluster_and_no_cluster_is_empty(spark, temps, count):
    facts_df = facts(spark, *((i, i, "06-01", temp) for i, temp in enumerate(temps)))
    wind = struct(lit(1.0).alias("speed"))
    payload = col("payload").withField("main.humidity", lit(50)).withField("wind", wind)
    clustered = clusters.cluster_cities(
        facts_df.withColumn("payload", payload), min_observations=1
    ).toPandas()
    assert_converged(clustered, count)
    assert clustered.groupby("temp_mean").cluster_no.nunique().max() == 1


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir):
    query = """SELECT country, date_trunc('month', obs_date)::DATE, list(temp ORDER BY temp)
        FROM temps JOIN cities USING (city_id) GROUP BY ALL"""
    sorted_temps = {
        (country, month): temps
        for country, month, temps in to_sorted_rows(
            run_sql(sql.prepend_shared_ctes(query), sample_dir)
        )
    }
    for country, month, count, *estimates in to_sorted_rows(
        weather.approx_temperature_quantiles(spark, sample_dir)
    ):
        for quantile, estimate in zip([0.05, 0.5, 0.95], estimates):
            ranks = (
                rank
                for rank, temp in enumerate(sorted_temps[country, month], 1)
                if temp == estimate
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= count / 500 + 1
            )
