from datetime import date

import pytest
from pyspark.sql.functions import ceil, col

from skyledger.plans.daily_run import run_day
from skyledger.plans.loading import (
    load_current,
    load_forecasts,
    load_history,
    load_rows,
)
from skyledger.sources.store import Store
from skyledger.sources.tables import Table, read_input
from tests.builders import (
    answers,
    at,
    cities,
    make_current_body,
    facts,
    make_history_documents,
    item,
    make_series_body,
)
from tests.compare import assert_same_rows, snapshot_store, to_sorted_rows
from tests.faults import stopped_at


@pytest.fixture
def store(spark, folder):
    return Store(spark, f"{folder}/store")


def test_load_updates_coordinates_and_preserves_existing_ids_and_facts(spark, store):
    cities_df = cities(spark, (7, "Ash", None, 5.0, 5.0), (9, "Ash", None, 6.0, 6.0))
    store.import_tables(cities_df, facts(spark, (40, 7, "06-30 06:00", 1.0)))
    documents_df = answers(
        spark,
        make_current_body(country=None, temp=2.0),
        make_current_body(country="", ts="06-30 07:00", temp=3.0),
        make_current_body(country=None, ts="06-30 07:00", temp=4.0),
        make_current_body(country=None, ts="06-29 23:59:59", lat=None),
        make_current_body(name="Elm", ts=None),
        make_current_body(name=""),
    )
    load_current(store, documents_df)
    ash, duplicate_ash, elm = sorted(to_sorted_rows(store.cities.read()))
    assert (ash, duplicate_ash, elm[1:]) == (
        (7, "Ash", None, None, 2.0),
        (9, "Ash", None, 6.0, 6.0),
        ("Elm", "XA", 1.0, 2.0),
    )
    existing_fact, new_fact = sorted(
        to_sorted_rows(store.observations(), "id", "city_id", "temp")
    )
    assert (existing_fact, new_fact[1:]) == ((40, 7, 1.0), (7, 3.0))

    after_first_load = snapshot_store(store)
    load_current(store, documents_df)
    assert snapshot_store(store) == after_first_load


def test_city_table_is_not_rewritten_when_coordinates_are_unchanged(spark, store):
    original_files = set(
        store.import_tables(cities(spark, (7, "Ash", "XA", None, 2.0)))
        .cities.read()
        .inputFiles()
    )
    load_current(
        store,
        answers(spark, make_current_body(lat=None), make_current_body(name="Elm")),
    )
    assert original_files < set(store.cities.read().inputFiles())


def test_rejected_batches_load_nothing_and_are_recorded_once(spark, store):
    valid_body = make_series_body(item(), name="Elm")
    bodies = [
        valid_body,
        '{"city": ',
        valid_body,
        make_series_body(item(None)),
        valid_body,
        make_series_body(item(), name="Elm", lat=9.0),
    ]
    documents_df = make_history_documents(spark, *bodies).withColumn(
        "batch_id", ceil(col("doc_id") / 2)
    )
    for _ in range(2):
        report = load_history(store, documents_df)
    assert snapshot_store(store) == ([], [])
    reasons = ["broken_document", "missing_time", "conflicting_coordinates"]
    assert report.refused == dict.fromkeys(reasons, 1)
    assert to_sorted_rows(store.refusals.read(), "batch", "reason") == list(
        zip("123", reasons)
    )


def test_facts_with_different_source_or_kind_are_not_deduplicated(spark, store):
    load_history(
        store,
        make_history_documents(spark, make_series_body(item())),
        source="station",
        kind="current",
    )
    load_forecasts(store, answers(spark, make_series_body(item())))
    load_current(store, answers(spark, make_current_body()))
    actual = [
        row[1:]
        for row in sorted(to_sorted_rows(store.facts.read(), "id", "source", "kind"))
    ]
    assert actual == [
        ("station", "current"),
        ("openweather", "forecast"),
        ("openweather", "current"),
    ]
    assert store.cities.read().count() == 1


def test_load_filters_by_day_in_given_time_zone(spark, store):
    load_current(
        store,
        answers(
            spark, *(make_current_body(ts=ts) for ts in ("06-29 15:00", "06-30 15:00"))
        ),
        "Asia/Seoul",
    )
    assert to_sorted_rows(store.facts.read(), "ts", "obs_date") == [
        (at("06-29 15:00"), date(2024, 6, 29))
    ]


def test_bulk_load_matches_incremental_loads(spark, odd_dir, folder):
    staged_df = read_input(spark, odd_dir, "stage_rows")
    bulk_store = Store(spark, f"{folder}/together")
    incremental_store = Store(spark, f"{folder}/in_turn")
    load_rows(bulk_store, staged_df)
    for first_batch_id in range(0, 45, 15):
        load_rows(
            incremental_store,
            staged_df.filter(
                col("batch_id").between(first_batch_id, first_batch_id + 14)
            ),
        )
    assert_same_rows(
        *(
            to_sorted_rows(loaded.observations().drop("id", "city_id"))
            for loaded in (bulk_store, incremental_store)
        )
    )
    assert (
        incremental_store.facts.read()
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("method", "table"),
    [
        ("replace_partitions", "cities"),
        ("_publish", "cities"),
        ("append", "weather_raw"),
    ],
)
def test_retried_load_matches_uninterrupted_load(spark, folder, method, table):
    documents_df = answers(spark, make_current_body(), make_current_body(name="Elm"))
    cities_df = cities(spark, (7, "Ash", "XA", 5.0, 5.0))
    baseline_store, retried_store = (
        Store(spark, f"{folder}/{name}").import_tables(cities_df) for name in "ab"
    )
    load_current(baseline_store, documents_df)
    with stopped_at(Table, method, lambda target, *_: target.name == table):
        load_current(retried_store, documents_df)
    load_current(retried_store, documents_df)
    assert snapshot_store(retried_store) == snapshot_store(baseline_store)


def test_last_fact_id_is_correct_when_load_fails_after_fact_write(spark, store):
    original_append = Table.append

    def write_then_fail(table: Table, df) -> bool:
        if table is store.facts:
            original_append(table, df)
        return table is store.facts

    with stopped_at(Table, "append", write_then_fail):
        load_current(store, answers(spark, make_current_body()))
    assert store.last_fact_id() == store.facts.read().first().id


def test_daily_job_bootstraps_once_and_does_not_backfill_missed_days(spark, store):
    history_df = make_history_documents(spark, make_series_body(item("04-01")))
    days = ["06-28", "06-29", "06-30"]
    responses_df = answers(
        spark,
        *({"body": make_current_body(ts=day), "fetched_at": at(day)} for day in days),
    )
    assert (
        run_day(store, history_df, responses_df, date(2024, 6, 28)).history is not None
    )
    assert run_day(store, history_df, responses_df, date(2024, 6, 30)).history is None
    assert to_sorted_rows(store.facts.read(), "ts") == [
        (at("04-01"),),
        (at("06-28"),),
        (at("06-30"),),
    ]
    before = snapshot_store(store)
    run_day(store, history_df, responses_df, date(2024, 6, 30))
    assert snapshot_store(store) == before


def test_daily_job_resumes_partially_written_bootstrap(spark, store):
    history_df = make_history_documents(
        spark, make_series_body(item("04-01"), item("04-02"))
    )
    original_append = Table.append

    def write_half_then_fail(table: Table, df) -> bool:
        if table is store.facts:
            original_append(table, df.filter(col("ts") == at("04-01")))
        return table is store.facts

    with stopped_at(Table, "append", write_half_then_fail):
        run_day(store, history_df, answers(spark), date(2024, 6, 30))
    run_day(store, history_df, answers(spark), date(2024, 6, 30))
    assert to_sorted_rows(store.facts.read(), "ts") == [(at("04-01"),), (at("04-02"),)]
