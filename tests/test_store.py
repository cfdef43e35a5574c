from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, raise_error

from skyledger import scratch
from skyledger.operators.ids import assign_ids
from skyledger.schemas import CITIES_SCHEMA
from skyledger.sources.store import Store
from skyledger.sources.tables import Table, IncompleteReplacementError, read_input
from tests.builders import cities, facts, make_df
from tests.compare import snapshot_store, to_sorted_rows
from tests.faults import stopped_at

ASH_CITY_ROW = (7, "Ash", None, 1.0, 2.0)


def test_create_and_import_are_idempotent(spark, folder):
    tables = cities(spark, ASH_CITY_ROW, (9, *ASH_CITY_ROW[1:])), facts(
        spark, (5, 7, "06-01", 1.0), (8, None, "06-02", None)
    )
    store = Store(spark, folder)
    assert not store.has_facts() and snapshot_store(store.create()) == ([], [])
    before = snapshot_store(store.import_tables(*tables))
    assert store.has_facts() and store.last_fact_id() == 8
    assert snapshot_store(store.import_tables(*tables).create()) == before
    assert to_sorted_rows(store.facts.read().drop("obs_date")) == to_sorted_rows(
        tables[1]
    )


def test_unpartitioned_city_table_is_rejected_but_can_be_imported(spark, folder):
    Table(spark, f"{folder}/old", "cities", CITIES_SCHEMA).create().append(
        cities(spark, ASH_CITY_ROW)
    )
    with pytest.raises(FileExistsError):
        Store(spark, f"{folder}/old").create()
    new_store = Store(spark, f"{folder}/new").import_tables(
        read_input(spark, f"{folder}/old", "cities")
    )
    assert (
        to_sorted_rows(new_store.cities.read())
        == to_sorted_rows(read_input(spark, new_store.folder, "cities"))
        == [ASH_CITY_ROW]
    )


@pytest.mark.parametrize("column", ["id", "ts", "kind", "payload"])
def test_import_with_null_required_column_writes_nothing(spark, folder, column):
    invalid_df = facts(spark, (1, 7, "06-01", 1.0)).withColumn(column, lit(None))
    store = Store(spark, folder)
    with pytest.raises(ValueError, match=f"null_{column}"):
        store.import_tables(cities(spark, ASH_CITY_ROW), invalid_df)
    assert snapshot_store(store) == ([], [])


def test_import_rejects_null_city_name_and_duplicate_id(spark, folder):
    store = Store(spark, folder).import_tables(cities(spark, ASH_CITY_ROW))
    for rows, rule in [
        ([(1, None, *ASH_CITY_ROW[2:])], "null_name"),
        ([ASH_CITY_ROW, ASH_CITY_ROW], "repeated"),
        ([(7, "Elm", *ASH_CITY_ROW[2:])], "repeated"),
    ]:
        with pytest.raises(ValueError, match=rule):
            store.import_tables(cities(spark, *rows))
    assert to_sorted_rows(store.cities.read()) == [ASH_CITY_ROW]


def test_source_defaults_only_when_column_is_missing(spark, folder):
    store = Store(spark, folder).create()
    store.append_facts(facts(spark, (1, 7, "06-01", 1.0)).drop("source"))
    store.append_facts(
        facts(spark, (2, 7, "06-01", 1.0)).withColumn("source", lit(None))
    )
    assert to_sorted_rows(store.facts.read(), "id", "source") == [
        (1, "openweather"),
        (2, None),
    ]


def test_registered_store_is_queryable_with_sql(spark, folder):
    store = Store(spark, folder).import_tables(
        cities(spark, ASH_CITY_ROW), facts(spark, (1, 7, "06-01", 1.5))
    )
    store.register("weather")
    store.append_facts(facts(spark, (2, 7, "06-02", 2.5)))
    store.register("weather")
    result_df = spark.sql(
        "SELECT name, payload.main.temp FROM weather.weather_raw JOIN weather.cities USING (city_id)"
    )
    assert to_sorted_rows(result_df) == [("Ash", 1.5), ("Ash", 2.5)]


@pytest.fixture
def table(spark, folder):
    numbers_table = Table(
        spark, folder, "numbers", "value INT, part INT", "part"
    ).create()
    numbers_table.append(make_df(spark, numbers_table.schema, (1, 1), (2, 2), (3, 3)))
    return numbers_table


def test_create_table_rejects_directory_with_incompatible_files(spark, table, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("not a table")
    for name in ("notes", table.name):
        with pytest.raises(FileExistsError):
            Table(spark, str(tmp_path), name, "text STRING").create()


def test_replace_partitions_supports_self_overwrite_and_truncation(table):
    table.replace_partitions(
        table.read([1]).withColumn("value", col("value") * 10), [1, 2]
    )
    assert to_sorted_rows(table.read()) == [(10, 1), (3, 3)]
    assert table.read([2, 99]).isEmpty()


def test_interrupted_replace_is_recovered_exactly_once(spark, table):
    with stopped_at(Table, "_publish"):
        table.replace(table.read().filter("value > 1"))
    next(Path(table.path, "part=2").glob("*.parquet")).write_text(
        "cut off by the made-up crash"
    )
    with pytest.raises(IncompleteReplacementError):
        table.read()
    table.create().append(make_df(spark, table.schema, (4, 4)))
    assert to_sorted_rows(table.create().read()) == [(2, 2), (3, 3), (4, 4)]


def test_append_ignores_uncommitted_files_from_failed_write(spark, table):
    uncommitted_path = (
        f"{table.path}/_temporary/0/task_202406300600_0001_m_000000/part=4"
    )
    make_df(spark, "value INT", (4,)).write.parquet(uncommitted_path)
    table.append(make_df(spark, table.schema, (4, 4)))
    assert to_sorted_rows(table.read([4])) == [(4, 4)]


def test_replace_leaves_table_unchanged_when_evaluation_fails(table):
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(table.read().withColumn("value", raise_error("made-up failure")))
    assert table.create().read().count() == 3


def test_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(100_000).toDF("key")
    first_df, second_df = (
        assign_ids(keys_df.repartition(num_partitions), "id", ["key"], 2**40)
        for num_partitions in (1, 7)
    )
    assert first_df.agg(count_distinct("id"), F.min("id") > 2**40).first() == (
        100_000,
        True,
    )
    assert first_df.subtract(second_df).isEmpty()


def test_workspace_uses_shared_storage_and_cleans_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    with scratch.workspace(spark) as materialize:
        assert all(
            str(checkpoint_dir) in path
            for path in materialize(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == before


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(unconfigured_spark)
