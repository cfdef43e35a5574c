"""Streaming tests for late data, duplicates and crash recovery. Full recordings are replayed in test_queries."""

from functools import partial

import pytest

from skyledger.sources.store import Store
from skyledger.sources.tables import Table
from skyledger.streaming import boards, ingest, monitors, replay
from skyledger.streaming.runtime import UpsertTable, read_response_stream
from tests.builders import (
    answers,
    at,
    make_current_body,
    make_df,
    item,
    make_series_body,
)
from tests.compare import snapshot_store, to_sorted_rows
from tests.faults import stopped_at


@pytest.fixture
def deliver(spark, folder):
    """Return a helper that appends responses to the inbox and runs a streaming query until they are processed."""

    def run(start_query, *rows: dict) -> None:
        if rows:
            answers(spark, *rows).coalesce(1).write.mode("append").parquet(
                f"{folder}/inbox"
            )
        start_query(
            read_response_stream(spark, f"{folder}/inbox"), folder=folder
        ).awaitTermination()

    return run


def make_response(doc_id: int, **body_kwargs) -> dict:
    return {"doc_id": doc_id, "run_id": 1, "body": make_current_body(**body_kwargs)}


def test_ingestion_recovers_from_crash_and_is_idempotent_on_replay(
    spark, folder, deliver
):
    store = Store(spark, f"{folder}/store")
    start_query = partial(ingest.start_loading, store=store)
    first_batch = [
        make_response(1, lat=1.0, temp=1.0),
        {"doc_id": 2, "body": "<cut off on purpose"},
    ]
    with stopped_at(Store, "append_facts"):
        deliver(start_query, *first_batch)
    deliver(start_query, make_response(3, lat=3.0, temp=3.0))
    assert to_sorted_rows(store.observations(), "lat", "temp") == [(3.0, 1.0)]
    before = snapshot_store(store)
    deliver(start_query, *first_batch)
    assert snapshot_store(store) == before
    assert to_sorted_rows(
        ingest.dead_letter_table(spark, folder).read(), "doc_id", "body"
    ) == [(2, "<cut off on purpose")]


def test_stale_response_does_not_overwrite_newer_conditions(spark, folder, deliver):
    deliver(boards.start_conditions, make_response(5, ts="06-30 06:00", temp=5.0))
    deliver(
        boards.start_conditions,
        make_response(6, ts="06-01", temp=6.0),
        make_response(4, ts="06-30 06:00", temp=None),
    )
    assert to_sorted_rows(
        boards.conditions_table(spark, folder).read(), "doc_id", "temp"
    ) == [(4, None)]


def test_windows_include_late_data_and_deduplicate_observations(spark, folder, deliver):
    deliver(
        boards.start_windows,
        make_response(1, ts="06-01 05:59", temp=1.0),
        make_response(2, ts="06-30 06:00", temp=2.0),
    )
    with stopped_at(UpsertTable, "upsert"):
        deliver(
            boards.start_windows,
            make_response(3, ts="06-01 05:59", temp=9.0),
            make_response(4, ts="06-01", temp=4.0),
        )
    deliver(boards.start_windows)
    windows = to_sorted_rows(
        boards.windows_table(spark, folder).read(),
        "window_start",
        "observations",
        "temp_mean",
    )
    assert windows == [(at("06-01"), 2, 2.5), (at("06-30 06:00"), 1, 2.0)]


def test_open_alert_persists_across_restarts_without_flapping(spark, folder, deliver):
    def make_wind_response(doc_id: int, hour: int, speed: float) -> dict:
        return make_response(doc_id, ts=f"06-30 0{hour}:00", wind=speed)

    alerts = monitors.alerts_table(spark, folder)
    deliver(
        monitors.start_wind_alerts,
        make_wind_response(1, 1, 10.0),
        make_wind_response(2, 2, 10.8),
        make_wind_response(3, 3, 8.0),
    )
    assert to_sorted_rows(alerts.read()) == [(1, at("06-30 02:00"), None, 2, 10.8)]
    with stopped_at(
        UpsertTable, "upsert", lambda table, *_: table.path.endswith("states")
    ):
        deliver(
            monitors.start_wind_alerts,
            make_wind_response(3, 3, 8.0),
            make_wind_response(4, 1, 0.0),
            make_wind_response(5, 4, 12.0),
            make_wind_response(6, 5, 7.9),
            make_wind_response(7, 6, 9.0),
        )
    deliver(monitors.start_wind_alerts)
    assert to_sorted_rows(alerts.read()) == [
        (1, at("06-30 02:00"), at("06-30 05:00"), 3, 12.0)
    ]


def test_late_failure_merges_two_outages(spark, folder, deliver):
    def make_failed_response(
        doc_id: int, fetched_at: str, status: int | None = 500
    ) -> dict:
        return {
            "doc_id": doc_id,
            "run_id": 1,
            "fetched_at": at(fetched_at),
            "http_status": status,
        }

    deliver(
        monitors.start_outages,
        make_failed_response(1, "06-01"),
        make_failed_response(2, "06-03 02:00"),
    )
    assert monitors.read_outages(spark, folder).count() == 2
    deliver(
        monitors.start_outages,
        make_failed_response(1, "06-01"),
        make_failed_response(3, "06-02 01:00", None),
    )
    assert to_sorted_rows(monitors.read_outages(spark, folder)) == [
        (1, at("06-01"), at("06-03 02:00"), 3, 1)
    ]


@pytest.mark.parametrize(("horizon", "temp"), [(None, 3.0), ("10 days", 1.0)])
def test_late_forecast_updates_are_dropped_only_when_horizon_is_set(
    spark, folder, deliver, horizon, temp
):
    start_query = partial(boards.start_forecasts, horizon=horizon)
    deliver(
        start_query,
        {"doc_id": 1, "body": make_series_body(item("06-01", 1.0), item("06-30", 2.0))},
    )
    deliver(
        start_query,
        {"doc_id": 2, "body": make_series_body(item("06-01", 3.0), item("06-30", 4.0))},
    )
    assert to_sorted_rows(
        boards.forecast_table(spark, folder).read(), "ts", "temp"
    ) == [(at("06-01"), temp), (at("06-30"), 4.0)]


@pytest.mark.parametrize("with_crashes", [False, True])
def test_forecast_join_emits_each_match_once_regardless_of_arrival_order(
    spark, folder, with_crashes
):
    def make_forecast_response(doc_id: int) -> dict:
        return {
            "doc_id": doc_id,
            "run_id": 1,
            "fetched_at": at("06-01"),
            "body": make_series_body(item("06-02 06:00", 23.0)),
        }

    early_response = make_response(1, ts="06-02 05:30")
    late_response = make_response(2, ts="06-02 06:30")
    batches = [
        ([make_forecast_response(1)], [early_response, make_response(9, ts="06-30")]),
        (
            [make_forecast_response(1), make_forecast_response(2)],
            [early_response, late_response],
        ),
    ]
    for batch in batches:
        for side, rows in zip("fc", batch):
            answers(spark, *rows).coalesce(1).write.mode("append").parquet(
                f"{folder}/{side}"
            )
        streams = [read_response_stream(spark, f"{folder}/{side}") for side in "fc"]
        if with_crashes:
            with stopped_at(
                Table,
                "append",
                lambda table, df, append=Table.append: append(table, df) or True,
            ):
                monitors.start_forecast_errors(*streams, folder).awaitTermination()
        query = monitors.start_forecast_errors(*streams, folder)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    matches = to_sorted_rows(
        monitors.read_forecast_errors(spark, folder),
        "forecast_doc_id",
        "current_doc_id",
        "temp_error",
    )
    assert matches == [(1, 1, 3.0), (1, 2, 3.0), (2, 1, 3.0), (2, 2, 3.0)]


def test_upsert_table_skips_batches_before_latest_full_snapshot(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], full_every=2)
    for batch_id, key in [(0, "a"), (1, None), (2, "lost"), (2, "b"), (3, None)]:
        table.upsert(make_df(spark, "key STRING, value INT", (key, batch_id)), batch_id)
    (tmp_path / "batch_no=4").mkdir()
    assert to_sorted_rows(table.read()) == [("a", 0), ("b", 2), (None, 3)]
    assert to_sorted_rows(table.read(before_batch=2)) == [("a", 0), (None, 1)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch_no=2",
        "batch_no=3",
    }


def test_replay_session_skips_non_modifiable_configs(spark, folder):
    session = spark.newSession()
    session.conf.set("skyledger.note", "kept")
    # Simulate attaching to a running session with a different checkpoint directory.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", folder
    )
    assert (
        replay._create_streaming_session(session, 2).conf.get("skyledger.note")
        == "kept"
    )
