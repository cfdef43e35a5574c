import io
import json
from datetime import date
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import lit

from skyledger.plans.collection import (
    archive,
    build_archive_index,
    collect,
    read_landed_documents,
    landing_table,
    quarantine,
)
from skyledger.schemas import LOCATIONS_SCHEMA
from skyledger.sources import service
from skyledger.sources.locations import read_locations
from skyledger.sources.service import HttpAnswers, Service
from skyledger.sources.store import rejected_batches_table
from tests.builders import (
    answers,
    at,
    make_current_body,
    make_df,
    make_history_documents,
)
from tests.compare import to_sorted_rows

# Dummy API key; these tests make no network requests.
SERVICE = Service(api_key="made-up-key")
RUN_AT = at("06-30 06:00")


def make_echo_client(version: int = 1, failing_lat: str = "9.0") -> HttpAnswers:
    def transport(url: str, timeout: float) -> tuple[int, bytes]:
        url_without_key, api_key = url.split("&appid=")
        if f"lat={failing_lat}&" in url:
            raise TimeoutError(url)
        if api_key != "made-up-key":
            return 401, f"bad key {api_key}".encode()
        if "lat=8.0&" in url:
            return 200, b"<html>"
        return (
            200,
            json.dumps(
                {"url": url_without_key, "timeout": timeout, "판": version},
                ensure_ascii=False,
            ).encode(),
        )

    return HttpAnswers(2, transport)


def test_collects_current_and_forecast_for_each_location(spark, folder):
    assert (
        collect(
            make_df(spark, LOCATIONS_SCHEMA, (1, 1, "A/b", 1.5, -0.00001)),
            SERVICE,
            make_echo_client(),
            folder,
            RUN_AT,
        )
        == {}
    )
    bodies_by_file = {
        name: json.loads(body)
        for name, body in to_sorted_rows(
            landing_table(spark, folder).read(), "file_name", "body"
        )
    }
    assert bodies_by_file == {
        f"A/b_{kind}.json": {
            "url": f"https://weather.example/data/2.5/{endpoint}?lat=1.5&lon=-0.00001&units=metric&lang=en",
            "timeout": 30,
            "판": 1,
        }
        for kind, endpoint in [("current", "weather"), ("forecast", "forecast")]
    }


def test_lists_land_atomically_and_rerun_overwrites_only_successful_lists(
    spark, folder
):
    lats = {1: [1.0], 2: [2.0], 3: [1.0, 9.0], 4: [1.0, 8.0], 5: [1.0, None]}
    rows = [
        (10 * list_id + n, list_id, f"L{n}", lat, 0.0)
        for list_id in lats
        for n, lat in enumerate(lats[list_id])
    ]
    locations = make_df(spark, LOCATIONS_SCHEMA, *rows)
    collect(
        locations, SERVICE, make_echo_client(), folder, RUN_AT, include_forecast=False
    )
    failures = to_sorted_rows(
        rejected_batches_table(spark, folder).read(), "batch", "reason"
    )
    assert failures == [
        ("3", "request_failed"),
        ("4", "not_object"),
        ("5", "incomplete_location"),
    ]

    collect(
        locations.filter("list_id < 3"),
        SERVICE,
        make_echo_client(2, failing_lat="2.0"),
        folder,
        RUN_AT,
        include_forecast=False,
    )
    landed_rows = to_sorted_rows(
        read_landed_documents(spark, folder, date(2024, 6, 30)), "list_id", "body"
    )
    assert [(list_id, json.loads(body)["판"]) for list_id, body in landed_rows] == [
        (1, 2),
        (2, 1),
    ]
    assert landing_table(spark, folder).read().count() == 2


def test_api_key_is_required_and_never_exposed(spark, folder):
    locations = make_df(
        spark, LOCATIONS_SCHEMA, (1, 1, "A", 1.0, 2.0), (2, 1, "B", 9.0, 2.0)
    )
    with pytest.raises(ValueError, match="API key"):
        collect(locations, Service(), make_echo_client(), folder, RUN_AT)
    bad_key_config = Service(api_key="another-made-up-key")
    responses = make_echo_client()(
        service.build_requests(locations, bad_key_config, include_forecast=False),
        bad_key_config,
    ).collect()
    assert {row.http_status for row in responses} == {401, None}
    assert bad_key_config.api_key not in f"{responses} {bad_key_config}"


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url: str, timeout: float):
        raise HTTPError(url, 429, "slow down", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert service.http_get("https://weather.example/", 30) == (429, b"later")


def test_reads_locations_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "towns.yaml"
    path.write_text(
        "- name: No\n  lat: 1.50\n  lon: -2\n\n- name: 바닷가\n  lat: north\n",
        encoding="utf-8",
    )
    assert to_sorted_rows(read_locations(spark, str(path))) == [
        (1, 1, "No", 1.5, -2.0),
        (2, 1, "바닷가", None, None),
    ]


def test_rearchiving_overwrites_only_the_affected_day(spark, folder):
    def make_documents(*rows: tuple[str, str]):
        documents = answers(
            spark,
            *(
                {"fetched_at": at(fetched_at), "body": body}
                for fetched_at, body in rows
            ),
        )
        return documents.withColumn("kind", lit("current"))

    archive(
        make_documents(
            ("06-29", '{"a": 1}'), ("06-30", ' {"날": 2}\n'), ("06-30 01:00", "null")
        ),
        folder,
    )
    archived = archive(make_documents(("06-29 01:00", '{"a": 3}')), folder).read()
    assert to_sorted_rows(archived, "folder", "body") == [
        ("20240629", '{"a": 3}'),
        ("20240630", ' {"날": 2}\n'),
    ]
    assert to_sorted_rows(build_archive_index(archived), "folder", "is_latest") == [
        ("20240629", False),
        ("20240630", True),
    ]


def test_quarantine_is_idempotent_and_preserves_raw_bodies(spark, folder):
    truncated_body = '{"name": "Ash '
    for _ in range(2):
        quarantine_table = quarantine(
            answers(spark, make_current_body(), truncated_body),
            answers(spark, "{}"),
            make_history_documents(spark),
            folder,
        )
    assert to_sorted_rows(quarantine_table.read()) == [
        ("current", 2, "not_object", truncated_body),
        ("forecast", 1, "no_items", "{}"),
    ]
