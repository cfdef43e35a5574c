"""Tests for document scanning and parsing. The bodies are synthetic, and many are intentionally malformed."""

import pytest
from pyspark.sql.functions import col, lit

from skyledger.analytics.intake import profile_json_fields
from skyledger.functions.json_shapes import json_shape
from skyledger.operators.flatten import (
    extract_current_details,
    current_rows,
    flatten_current,
    flatten_series,
)
from skyledger.plans.loading import load_current
from skyledger.sources.documents import (
    scan_response_files,
    scan_history_files,
    with_is_object,
)
from skyledger.sources.store import Store
from tests.builders import (
    answers,
    at,
    make_current_body,
    make_history_documents,
    item,
    make_series_body,
)
from tests.compare import to_sorted_rows

NON_OBJECT_BODIES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "1",
    '"a"',
    '{"a": 1',
    "{} x",
    "{}{}",
    "{},{}",
    "{}]}",
    "{'a': 1}",
]
NON_OBJECT_BODIES += [
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "\t"}',
    '{"a": 1,}',
    '{"name":"A"},{"_closing":""}]} junk',
]
WRONG_TYPE_BODIES = [
    '{"name": 1}',
    '{"sys": "XA"}',
    '{"sys": {"country": []}}',
    '{"coord": {"lat": "1"}}',
    '{"main": ""}',
]
WRONG_TYPE_BODIES += [
    '{"main": {"temp": "NaN"}}',
    '{"main": {"humidity": 60.0}}',
    '{"main": {"humidity": 2147483648}}',
]
WRONG_TYPE_BODIES += [
    '{"wind": {"speed": true}}',
    '{"weather": {}}',
    '{"weather": [1]}',
    '{"weather": [{"description": 1}]}',
]
VALID_BODIES = [
    "{}",
    ' \n{"name": null, "main": null}\n',
    '{"dt": "x"}',
    '{"weather": [null, 1]}',
    '{"clouds": 1, "id": "x"}',
]
VALID_BODIES += [
    '{"name": 1, "name": "a"}',
    '{"_closing": 1, "rejected": "x", "values": 2}',
]
VALID_BODIES += ['{"name": "A", "dt": 1.5, "clouds": {"all": 1, "all": 2}}']


def test_flags_non_object_and_wrong_type_bodies(spark):
    documents = answers(spark, *NON_OBJECT_BODIES, *WRONG_TYPE_BODIES, *VALID_BODIES)
    flags = (
        flatten_current(with_is_object(documents))
        .orderBy("doc_id")
        .select("is_object", "sound")
        .collect()
    )
    assert flags == [
        (body not in NON_OBJECT_BODIES, body in VALID_BODIES)
        for body in NON_OBJECT_BODIES + WRONG_TYPE_BODIES + VALID_BODIES
    ]


def test_detail_extraction_and_profiling_match_load_validation(spark):
    documents = answers(spark, *NON_OBJECT_BODIES, *WRONG_TYPE_BODIES, *VALID_BODIES)
    assert to_sorted_rows(
        extract_current_details(documents), "doc_id", "name", "ts"
    ) == to_sorted_rows(current_rows(documents), "doc_id", "name", "ts")
    assert (
        with_is_object(documents)
        .filter(json_shape("body").isNotNull() != col("is_object"))
        .isEmpty()
    )


def test_field_profiling_handles_deeply_nested_documents(spark):
    documents = answers(
        spark, '{"a":' * 600 + "[" * 600 + "]" * 600 + "}" * 600
    ).withColumn("kind", lit("current"))
    assert profile_json_fields(documents).count() == 600 + 599


@pytest.mark.parametrize(
    ("name", "body"),
    [("Elm_current.json", ""), ("_Oak_current.json", make_current_body("Oak"))],
)
def test_load_rejects_batch_with_empty_or_hidden_file(spark, tmp_path, name, body):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "Ash_current.json").write_text(make_current_body())
    (tmp_path / "in" / name).write_text(body)
    store = Store(spark, str(tmp_path))
    documents = scan_response_files(spark, str(tmp_path / "in"), at("06-30 07:00"))
    assert {
        path.split("/")[-1] for (path,) in to_sorted_rows(documents, "file_path")
    } == {"Ash_current.json", name}
    assert (
        load_current(store, documents).refused == {"broken_document": 1}
        and not store.has_facts()
    )


def test_failed_request_is_invalid_regardless_of_body(spark):
    documents = answers(
        spark,
        *(
            {"body": make_current_body(), "http_status": status}
            for status in (None, 429)
        ),
    )
    assert current_rows(documents).isEmpty()


def test_description_comes_from_first_weather_element(spark):
    arrays = [
        "null",
        "[]",
        "[null]",
        '[{"description": ""}]',
        '[{}, {"description": "b"}]',
        '[{"description": "a"}, {}]',
    ]
    df = current_rows(answers(spark, *(f'{{"weather": {array}}}' for array in arrays)))
    assert [row.description for row in df.orderBy("doc_id").collect()] == [None] * 5 + [
        "a"
    ]


def test_detail_fields_with_wrong_type_are_null(spark):
    body = '{"main": {"temp": 3, "pressure": "9"}, "wind": {"gust": 7}, "rain": 1, "sys": {"sunrise": 0, "sunset": 9}}'
    details = to_sorted_rows(
        extract_current_details(answers(spark, body)),
        "temp",
        "pressure",
        "wind_gust",
        "rain_1h",
        "daylight_seconds",
    )
    assert details == [(3.0, None, 7.0, None, None)]


def test_series_without_city_or_items_produce_no_rows(spark):
    incomplete_bodies = [
        "{}",
        '{"city": {}, "list": [{}]}',
        '{"city": {"name": ""}, "list": [{}]}',
        make_series_body(),
    ]
    df = flatten_series(
        make_history_documents(
            spark, *incomplete_bodies, "null", make_series_body(item(), item(None))
        )
    )
    assert to_sorted_rows(df, "doc_id", "item_no", "sound") == [
        (5, None, False),
        (6, 0, True),
        (6, 1, True),
    ]


def test_directory_scans_filter_by_file_name(spark, tmp_path):
    (tmp_path / "서울 a+b_init.json").write_text(
        make_series_body(item(), name="서울"), encoding="utf-8"
    )
    (tmp_path / "Ash_current.json").write_text(make_current_body())
    (tmp_path / "Ash_forecast.json").write_text(make_series_body(item()))
    [(path, name)] = to_sorted_rows(
        flatten_series(scan_history_files(spark, str(tmp_path))), "file_path", "name"
    )
    assert path.endswith("/서울 a+b_init.json") and name == "서울"
    current_df = current_rows(
        scan_response_files(spark, str(tmp_path), at("06-30 07:00"))
    )
    assert to_sorted_rows(current_df, "name", "fetched_at") == [
        ("Ash", at("06-30 07:00"))
    ]


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    bodies = {
        f"{i}_current.json": f'{{"name": "서울 {i}"}}\r\n'
        for i in range(200 * parallelism)
    }
    bodies["a b+%20_current.json"] = ""
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    documents = scan_response_files(spark, str(tmp_path), at("06-30 07:00"))
    actual = [
        (path.split("/")[-1], body)
        for path, body in to_sorted_rows(documents, "file_path", "body")
    ]
    assert sorted(actual) == sorted(bodies.items())
    assert documents.rdd.getNumPartitions() <= 4 * parallelism
