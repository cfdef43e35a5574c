"""End-to-end tests for the daily job. The API key and all responses are fake, and no network requests are made."""

from datetime import date
from functools import partial

import pytest

from skyledger import cli
from skyledger.plans.loading import load_current
from skyledger.queries import audits, weather
from skyledger.reports.dataset import read_dataset
from skyledger.schemas import LOCATIONS_SCHEMA
from skyledger.sources.service import HttpAnswers
from skyledger.sources.stage_csv import read_written_csv
from skyledger.sources.store import Store
from skyledger.sources.tables import Table, IncompleteReplacementError, read_input
from tests.builders import (
    answers,
    at,
    cities,
    make_current_body,
    make_df,
    item,
    make_series_body,
)
from tests.compare import snapshot_store, to_sorted_rows
from tests.faults import stopped_at


@pytest.fixture
def run_job(spark, tmp_path, monkeypatch):
    """Return a function that runs the full job for two location lists; the second always times out."""
    locations_path = str(tmp_path / "store" / "locations.parquet")
    make_df(
        spark, LOCATIONS_SCHEMA, (1, 1, "Home", 1.0, 2.0), (2, 2, "Away", 9.0, 2.0)
    ).write.parquet(locations_path)
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up-key")

    def run(run_date: str, observed_at: str, *options: str) -> int:
        body = make_current_body(ts=observed_at).encode()
        make_stub_client = partial(
            HttpAnswers,
            transport=lambda url, timeout: (
                (504, b"") if "lat=9" in url else (200, body)
            ),
        )
        make_stub_client.connections = 2
        monkeypatch.setattr(cli, "HttpAnswers", make_stub_client)
        args = [
            str(tmp_path / "store"),
            locations_path,
            "--service-url",
            "https://weather.example",
            "--no-forecast",
        ]
        return cli.main(
            ["collect-and-load", *args, "--date", f"2024-{run_date}", *options]
        )

    return run


def test_collect_and_load_runs_full_pipeline(spark, tmp_path, run_job):
    (tmp_path / "Ash_init.json").write_text(make_series_body(item("04-01")))
    options = [
        "--history",
        str(tmp_path),
        "--history-source",
        "station",
        "--csv-name",
        "day.csv",
    ]
    assert run_job("06-30", "06-30 06:00", *options) == cli.EXIT_PARTIALLY_REJECTED
    store = Store(spark, str(tmp_path / "store"))
    assert to_sorted_rows(store.observations(), "source", "kind") == [
        ("openweather", "current"),
        ("station", "forecast"),
    ]
    assert to_sorted_rows(
        read_written_csv(spark, f"{store.folder}/stage/day.csv"), "name"
    ) == [("Ash",)]
    assert to_sorted_rows(store.refusals.read()) == [
        ("collect 2024-06-30", "2", "request_failed")
    ]

    before = snapshot_store(store)
    run_job("06-30", "06-30 06:00", "--history", str(tmp_path / "gone"))
    assert (
        cli.main(
            [
                "run",
                store.folder,
                str(tmp_path / "gone"),
                store.folder,
                "--date",
                "2024-06-30",
            ]
        )
        == 0
    )
    assert snapshot_store(store) == before
    current_docs = read_input(spark, store.folder, "current_docs")
    assert current_docs.dtypes == answers(spark).dtypes
    assert to_sorted_rows(current_docs, "doc_id", "run_id", "http_status") == [
        (1, 1, 200),
        (2, 2, 504),
        (3, 3, 200),
        (4, 4, 504),
    ]
    assert audits.collection_health(spark, store.folder).count() == 2
    assert [
        cli.main([job, store.folder, str(tmp_path / "out")])
        for job in ("archive", "quarantine")
    ] == [0, 0]
    streaming_store = Store(spark, str(tmp_path / "streamed"))
    assert (
        cli.main(
            [
                "stream",
                streaming_store.folder,
                f"{store.folder}/current_docs",
                str(tmp_path / "progress"),
            ]
        )
        == 0
    )
    assert to_sorted_rows(streaming_store.observations(), "name", "ts") == [
        ("Ash", at("06-30 06:00"))
    ]


def test_build_dataset_and_backfill_read_all_landed_days(spark, tmp_path, run_job):
    for run_date, observed_at in [
        ("06-28", "06-27"),
        ("06-29", "06-29"),
        ("06-30", "06-30"),
    ]:
        run_job(run_date, observed_at)
    store = Store(spark, str(tmp_path / "store"))
    output_dir = str(tmp_path / "out")
    assert cli.main(["build-dataset", store.folder, output_dir]) == 0
    examples = to_sorted_rows(read_dataset(spark, output_dir), "doc_id", "ts")
    assert examples == [(1, at("06-27")), (3, at("06-29")), (5, at("06-30"))]
    assert store.facts.read([date(2024, 6, 27)]).isEmpty()
    assert cli.main(["backfill", store.folder, store.folder]) == 0
    assert store.facts.read([date(2024, 6, 27)]).count() == 1


def test_updating_city_coordinates_rewrites_only_one_file(spark, folder):
    store = Store(spark, folder).import_tables(
        cities(spark, *((n, f"C{n}", "XA", 1.0, 2.0) for n in range(100)))
    )
    files_before = set(store.cities.read().inputFiles())
    load_current(
        store, answers(spark, make_current_body("C7", lat=5.0), make_current_body("C8"))
    )
    assert (
        len(files_before) > 8
        and len(files_before - set(store.cities.read().inputFiles())) == 1
    )
    assert dict(to_sorted_rows(store.cities.read(), "city_id", "lat")) == dict.fromkeys(
        range(100), 1.0
    ) | {7: 5.0}


def test_query_raises_after_interrupted_overwrite(spark, folder):
    store = Store(spark, folder)
    load_current(store, answers(spark, make_current_body()))
    with stopped_at(Table, "_overwrite"):
        load_current(store, answers(spark, make_current_body(lat=5.0)))
    with pytest.raises(IncompleteReplacementError):
        weather.extreme_cities(spark, folder)
