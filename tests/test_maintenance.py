from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, length, lit, sequence

from skyledger.plans import maintenance
from skyledger.plans.summaries import (
    DailySummary,
    estimate_reporting_cities,
    write_city_sketches,
)
from skyledger.sources.store import Store
from skyledger.sources.tables import Table
from tests.builders import answers, cities, make_current_body, facts
from tests.compare import snapshot_store, to_sorted_rows
from tests.faults import stopped_at


def test_backfill_is_idempotent(spark, folder):
    store = Store(spark, folder).import_tables(
        cities(spark, (7, "Ash", "XA", 5.0, 5.0))
    )
    documents_df = answers(
        spark, make_current_body(ts="06-20"), make_current_body(name="Unknown")
    )
    assert to_sorted_rows(maintenance.backfill(store, documents_df)) == [
        (7, date(2024, 6, 20), 1, 0, 1, 1)
    ]
    assert to_sorted_rows(maintenance.backfill(store, documents_df)) == [
        (7, date(2024, 6, 20), 1, 1, 0, 0)
    ]
    assert to_sorted_rows(store.observations(), "city_id", "lat", "temp") == [
        (7, 5.0, 20.0)
    ]


@pytest.mark.parametrize(
    ("method", "table"), [("_publish", "weather_raw"), ("replace", "cities")]
)
def test_city_deduplication_resumes_after_failure_and_is_idempotent(
    spark, folder, method, table
):
    store = Store(spark, folder).import_tables(
        cities(
            spark,
            (1, "Ash", None, 1.0, 1.0),
            (2, "Ash", None, None, 2.0),
            (3, "Elm", None, 3.0, 3.0),
        ),
        facts(
            spark,
            (10, 2, "06-01", 1.0),
            (11, 1, "06-01", 2.0),
            (12, 3, "06-01", 3.0),
            (13, 3, "06-01", 4.0),
            (14, None, "06-01", 5.0),
            (15, 1, "06-02", 6.0),
        ),
    )
    untouched_files = store.facts.read([date(2024, 6, 2)]).inputFiles()
    with stopped_at(Table, method, lambda target, *_: target.name == table):
        maintenance.deduplicate_cities(store)
    maintenance.deduplicate_cities(store)
    assert to_sorted_rows(store.cities.read()) == [
        (1, "Ash", None, None, 2.0),
        (3, "Elm", None, 3.0, 3.0),
    ]
    remaining_facts = to_sorted_rows(
        store.facts.read(), "id", "city_id", "payload.main.temp"
    )
    assert remaining_facts == [
        (10, 1, 1.0),
        (12, 3, 3.0),
        (13, 3, 4.0),
        (14, None, 5.0),
        (15, 1, 6.0),
    ]
    assert store.facts.read([date(2024, 6, 2)]).inputFiles() == untouched_files
    after_dedup = snapshot_store(store)
    assert (
        maintenance.deduplicate_cities(store).isEmpty()
        and snapshot_store(store) == after_dedup
    )


@pytest.mark.parametrize("method", ["replace_partitions", "_publish"])
def test_retried_expiry_does_not_lose_or_duplicate_facts(spark, folder, method):
    rows = [
        (1, 7, "05-01", 1.0),
        (2, 7, "05-02", 1.0),
        (3, 7, "05-15", 1.0),
        (4, None, "05-02", 1.0),
        (5, None, "05-02", 1.0),
    ]
    store = Store(spark, folder).import_tables(facts=facts(spark, *rows))
    original_facts = to_sorted_rows(store.facts.read())
    with stopped_at(Table, method):
        maintenance.expire(store, date(2024, 5, 15))
    for _ in range(2):
        archive = maintenance.expire(store, date(2024, 5, 15))
        assert to_sorted_rows(store.facts.read(), "id") == [(3,), (5,)]
        assert (
            to_sorted_rows(store.facts.read().union(archive.read())) == original_facts
        )


def test_expired_fact_ids_are_not_reused(spark, folder):
    store = Store(spark, folder).import_tables(
        facts=facts(spark, (1, 7, "06-01", 1.0), (9, 7, "05-01", 1.0))
    )
    maintenance.expire(store, date(2024, 5, 15))
    assert store.last_fact_id() == 9


def test_compaction_merges_partition_into_one_file_and_preserves_facts(spark, folder):
    store = Store(spark, folder).create()
    day = date(2024, 6, 1)
    for batch in (1, 2):
        store.append_facts(
            facts(spark, (batch, 7, "06-01", 1.0), (10 + batch, 7, "06-02", 1.0))
        )
    before = snapshot_store(store)
    maintenance.compact(store, [day])
    assert snapshot_store(store) == before
    assert (
        len(store.facts.read([day]).inputFiles()),
        len(store.facts.read().inputFiles()),
    ) == (1, 3)


def test_compaction_resumes_after_failure_and_is_idempotent(spark, folder):
    store = Store(spark, folder).create()
    for batch in range(4):
        store.append_facts(
            facts(spark, *((10 * batch + n, 7, "06-01", 1.0) for n in range(5)))
        )
    before = snapshot_store(store)
    with stopped_at(Table, "_overwrite"):
        maintenance.compact(store, rows_per_file=10)
    maintenance.compact(store, rows_per_file=10)
    compacted_files = set(store.facts.read().inputFiles())
    assert snapshot_store(store) == before and len(compacted_files) <= 2
    assert (
        maintenance.compact(store, rows_per_file=10) == []
        and set(store.facts.read().inputFiles()) == compacted_files
    )


def test_files_are_counted_without_a_scan(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store")).create()
    for batch in (1, 2):
        store.append_facts(
            facts(spark, (batch, 7, "06-01", 1.0), (10 + batch, 7, f"06-0{batch}", 1.0))
        )
    file_counts_df = maintenance.get_partition_stats(store).drop("facts", "files")
    assert (
        "FileScan" not in file_counts_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_sorted_rows(file_counts_df) == [
        (date(2024, 6, 1), 2),
        (date(2024, 6, 2), 1),
    ]


def test_compaction_write_uses_one_scan_and_one_shuffle(spark, folder, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, folder).create()
    for batch in (1, 2):
        store.append_facts(facts(session, (batch, 7, "06-01", 1.0)))
    written_dfs, original_writer = [], Table._writer
    monkeypatch.setattr(
        Table,
        "_writer",
        lambda table, df: written_dfs.append(df) or original_writer(table, df),
    )
    maintenance.compact(store)
    [plan] = [df._jdf.queryExecution().executedPlan().toString() for df in written_dfs]
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)


def test_compaction_keeps_nulls_and_duplicates_and_skips_empty_files(spark, folder):
    store, (first_day, emptied_day, refilled_day) = Store(spark, folder).create(), (
        date(2024, 6, day) for day in (1, 2, 3)
    )
    assert maintenance.compact(store) == []
    duplicate_row = (1, None, "06-01", None)
    store.append_facts(
        facts(
            spark,
            duplicate_row,
            (2, 7, "06-02", 1.0),
            (3, 7, "06-03", 1.0),
            (4, 7, None, 1.0),
        )
    )
    store.rewrite_facts(store.facts.read([]), [emptied_day, refilled_day])
    store.append_facts(facts(spark, duplicate_row, (5, 7, "06-03", 1.0)))
    before = snapshot_store(store)
    partition_stats = to_sorted_rows(
        maintenance.get_partition_stats(store).filter("facts > 0"),
        "obs_date",
        "facts",
        "files",
    )
    assert partition_stats == [(None, 1, 1), (first_day, 2, 2), (refilled_day, 1, 1)]
    assert maintenance.compact(store) == [first_day] and snapshot_store(store) == before


def test_summary_refresh_does_not_double_count_after_failure(spark, folder):
    facts_df = facts(
        spark,
        (1, 7, "06-01", 10.0),
        (2, 7, "06-02", 5.0),
        (3, 7, "06-01 12:00", 20.0),
        (4, 7, "06-03", 999.0),
    )
    summary = DailySummary(spark, folder)
    summary.refresh(facts_df.filter("id < 3"))
    with stopped_at(Table, "append"):
        summary.refresh(facts_df)
    summary.refresh(facts_df)
    assert summary.read_to() == 3
    assert to_sorted_rows(summary.read()) == [
        (7, date(2024, 6, 1), 2, 10.0, 20.0, 15.0, 3),
        (7, date(2024, 6, 2), 1, 5.0, 5.0, 5.0, 2),
    ]


def test_high_cardinality_sketches_are_accurate_compact_and_ignore_duplicates(
    spark, folder
):
    def make_daily_facts(day: str, city_id_offset: int):
        city_ids = sequence(lit(city_id_offset + 1), lit(city_id_offset + 100_000))
        return facts(spark, (1, 0, day, 1.0)).withColumn("city_id", explode(city_ids))

    facts_df = make_daily_facts("06-01", 0).union(make_daily_facts("06-07", 50_000))
    sketches_df = write_city_sketches(facts_df, folder).read()
    estimates = to_sorted_rows(
        estimate_reporting_cities(sketches_df), "obs_date", "day_cities", "week_cities"
    )
    assert [count for row in estimates for count in row[1:]] == pytest.approx(
        [100_000, 100_000, 100_000, 150_000], rel=0.05
    )
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 140_000
    sketches_from_duplicates_df = write_city_sketches(
        facts_df.union(facts_df).repartition(5), folder
    ).read()
    assert (
        to_sorted_rows(
            estimate_reporting_cities(sketches_from_duplicates_df),
            "obs_date",
            "day_cities",
            "week_cities",
        )
        == estimates
    )
