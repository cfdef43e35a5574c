"""Tests for stage CSV reading, validation and export. Records are synthetic, and some are intentionally malformed."""

import json
import re
from pathlib import Path

import pytest

from skyledger.plans.exports import (
    export_current_csv,
    export_history_csv,
    export_payloads,
)
from skyledger.plans.loading import load_csv
from skyledger.schemas import STAGE_COLUMNS
from skyledger.sources.stage_csv import (
    parse_records,
    read_written_csv,
    scan_stage_csv,
    write_stage_csv,
)
from skyledger.sources.store import Store, rejected_batches_table
from tests.builders import (
    STAGE_SCHEMA,
    answers,
    at,
    make_current_body,
    make_df,
    make_history_documents,
    item,
    make_series_body,
)
from tests.compare import to_sorted_rows

HEADER = ",".join(STAGE_COLUMNS)
VALID_RECORD = "Ash,XA,1,2,2024-06-30T06:00:00+00:00,20.5,,50,3,clear"
EDGE_CASE_TEXTS = [
    "a,b",
    '"q"',
    '""',
    "a\\",
    '\\"',
    "x\ny",
    "x\r\ny",
    "x\r",
    " a ",
    " ",
    "#a",
    "맑음",
    "null",
    "x" * 50_000,
]
EXPECTED_VALIDATION_RESULTS = {
    VALID_RECORD: (None, None),
    ",,,,,,,,,": (None, None),
    'Ash,"",-.5,1e-05,,+3.,,-1,,"a,""b""\nc"': (None, None),
    VALID_RECORD.replace("clear", '"clear'): ("open_quote", None),
    VALID_RECORD + ",more": ("field_count", None),
    "Ash,XA": ("field_count", None),
    "": ("field_count", None),
    VALID_RECORD.replace("clear", '"a\n\nb"'): (None, None),
    VALID_RECORD.replace("20.5", "NaN").replace("50", "50.0"): ("bad_value", "temp"),
    VALID_RECORD.replace("50", "50.0"): ("bad_value", "humidity"),
    VALID_RECORD.replace("+00:00", ""): ("bad_value", "ts"),
}


def test_csv_round_trip_preserves_edge_case_strings(spark, folder):
    records = (
        {"name": text, "ts": at("06-30 06:00:00.5"), "temp": 1e-7, "description": text}
        for text in EDGE_CASE_TEXTS
    )
    stage_df = make_df(spark, STAGE_SCHEMA, *records, {})
    path = write_stage_csv(stage_df, folder, "stage.csv")
    assert to_sorted_rows(
        scan_stage_csv(spark, path), *STAGE_COLUMNS
    ) == to_sorted_rows(stage_df)
    assert to_sorted_rows(
        read_written_csv(spark, path), "name", "description"
    ) == to_sorted_rows(stage_df, "name", "description")


def test_parse_records_classifies_malformed_records(spark):
    rows = (
        ("file", record_no, text)
        for record_no, text in enumerate(['a "header', *EXPECTED_VALIDATION_RESULTS])
    )
    parsed_df = parse_records(
        make_df(spark, "file_path STRING, record_no BIGINT, record_text STRING", *rows)
    )
    assert parsed_df.orderBy("record_no").select(
        "reason", "bad_column"
    ).collect() == list(EXPECTED_VALIDATION_RESULTS.values())
    assert to_sorted_rows(
        parsed_df.filter("record_no = 3"), "country", "lat", "description"
    ) == [(None, -0.5, 'a,"b"\nc')]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_validation_matches_record_validation(spark, tmp_path, line_end):
    for index, record in enumerate(EXPECTED_VALIDATION_RESULTS):
        (tmp_path / f"{index}.csv").write_bytes(
            line_end.join([HEADER, VALID_RECORD, record, ""]).encode()
        )
    scanned_df = scan_stage_csv(spark, str(tmp_path))
    errors_df = scanned_df.filter("reason IS NOT NULL").select(
        "file_path", "reason", "bad_column"
    )
    errors_by_file = {
        int(Path(path).stem): (reason, column)
        for path, reason, column in errors_df.collect()
    }
    assert errors_by_file == {
        index: expected
        for index, expected in enumerate(EXPECTED_VALIDATION_RESULTS.values())
        if expected[0]
    }


def test_scan_reports_hidden_files(spark, tmp_path):
    for name in ("a.csv", "_b.csv"):
        (tmp_path / name).write_text(f"{HEADER}\n{VALID_RECORD}")
    assert to_sorted_rows(scan_stage_csv(spark, str(tmp_path)), "name", "reason") == [
        ("Ash", None),
        (None, "hidden_file"),
    ]


def test_load_infers_source_from_filename_and_keeps_first_duplicate(spark, tmp_path):
    (tmp_path / "in").mkdir()
    records = [
        HEADER,
        VALID_RECORD,
        VALID_RECORD.replace("20.5", "9"),
        VALID_RECORD.replace("06-30", "06-29"),
    ]
    for name in ("init_db.csv", "today_20240630_061500.csv"):
        (tmp_path / "in" / name).write_text("\n".join(records))
    store = Store(spark, str(tmp_path / "store"))
    load_csv(store, scan_stage_csv(spark, str(tmp_path / "in")))
    assert to_sorted_rows(store.observations(), "source", "ts", "temp") == [
        ("bootstrap", at("06-29 06:00"), 20.5),
        ("bootstrap", at("06-30 06:00"), 20.5),
        ("openweather", at("06-30 06:00"), 20.5),
    ]


def test_export_overwrites_previous_output_and_reports_rejected_batches(spark, folder):
    export_history_csv(
        make_history_documents(spark, make_series_body(item(), name="Old")), folder
    )
    path = export_history_csv(
        make_history_documents(spark, make_series_body(item(temp=None)), "{"), folder
    )
    lines = {
        line
        for part_file in Path(path).glob("*.csv")
        for line in part_file.read_text().splitlines()
    }
    assert lines == {
        HEADER,
        "Ash,XA,1.0,2.0,2024-06-30T06:00:00+00:00,,19.0,50,3.0,clear",
    }
    assert to_sorted_rows(rejected_batches_table(spark, folder).read()) == [
        ("init_db.csv", "2", "broken_document")
    ]


def test_daily_export_filename_includes_timestamp(spark, folder):
    assert re.search(
        r"/today_\d{8}_\d{6}\.csv$",
        export_current_csv(answers(spark, make_current_body()), folder),
    )


@pytest.mark.parametrize("name", ["", "..", "../other"])
def test_export_rejects_empty_filename_and_path_traversal(spark, folder, name):
    with pytest.raises(ValueError):
        write_stage_csv(make_df(spark, STAGE_SCHEMA), folder, name)


def test_export_does_not_overwrite_unmanaged_file(spark, tmp_path):
    (tmp_path / "stage.csv").write_text(HEADER)
    with pytest.raises(FileExistsError):
        write_stage_csv(make_df(spark, STAGE_SCHEMA), str(tmp_path), "stage.csv")
    assert (tmp_path / "stage.csv").read_text() == HEADER


def test_export_directory_can_be_loaded(spark, folder):
    export_history_csv(
        make_history_documents(spark, make_series_body(item("04-01"))), f"{folder}/out"
    )
    export_current_csv(
        answers(spark, make_current_body(), "{"),
        f"{folder}/out",
        "today_20240630_060000.csv",
    )
    store = Store(spark, f"{folder}/store")
    assert load_csv(store, scan_stage_csv(spark, f"{folder}/out")).refused == {}
    assert to_sorted_rows(store.observations(), "source", "kind") == [
        ("bootstrap", "forecast"),
        ("openweather", "current"),
    ]


def test_exported_payloads_include_null_fields(spark, folder):
    populated_row = {
        "row_id": 1,
        "ts": at("06-30 00:00:01.5"),
        "temp": float("inf"),
        "humidity": 5,
        "description": '"맑음"\n\\',
    }
    exported_df = export_payloads(
        make_df(
            spark,
            f"row_id BIGINT, {STAGE_SCHEMA}",
            populated_row,
            {"row_id": 2, "description": ""},
        ),
        folder,
    )
    payloads = [
        payload for _, payload in to_sorted_rows(exported_df, "row_id", "payload")
    ]
    assert all("\n" not in payload for payload in payloads)
    assert [json.loads(payload) for payload in payloads] == [
        {
            "dt": dt,
            "main": {"temp": None, "feels_like": None, "humidity": humidity},
            "wind": {"speed": None},
            "weather": [{"description": description}],
        }
        for dt, humidity, description in [
            (at("06-30 00:00:02").timestamp(), 5, populated_row["description"]),
            (None, None, None),
        ]
    ]
