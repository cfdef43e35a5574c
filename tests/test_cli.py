from datetime import UTC, datetime
from functools import partial

import pytest

from skyledger import cli
from skyledger.operators.constraints import audit_constraints
from skyledger.sources.service import HttpAnswers
from skyledger.sources.store import Store
from tests.builders import make_current_body, item, make_series_body
from tests.compare import to_sorted_rows


def test_end_to_end_from_json_files_to_report(spark, tmp_path, capsys):
    input_dir, store_dir, reports_dir = (
        str(tmp_path / name) for name in ("in", "store", "reports")
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "Ash_init.json").write_text(make_series_body(item("04-01")))
    (tmp_path / "in" / "Ash_current.json").write_text(make_current_body(temp=21.5))
    assert (
        cli.main(["run", store_dir, input_dir, input_dir, "--date", "2024-06-30"]) == 0
    )
    assert to_sorted_rows(Store(spark, store_dir).observations(), "source", "temp") == [
        ("bootstrap", 20.0),
        ("openweather", 21.5),
    ]
    assert cli.main(["write-reports", store_dir, reports_dir]) == 0
    assert cli.main(["report", reports_dir, "Ash"]) == 0
    assert "Weather in Ash on 2024-06-30." in capsys.readouterr().out
    assert cli.main(["query", "degree_days", store_dir]) == 0
    assert "3.5" in capsys.readouterr().out

    (tmp_path / "in" / "Elm_current.json").write_text("cut off on purpose")
    assert (
        cli.main(["load", store_dir, input_dir, "--kind", "current"])
        == cli.EXIT_PARTIALLY_REJECTED
    )


def test_maintenance_and_export_commands(spark, odd_dir, tmp_path):
    store_dir, output_dir, input_dir = (
        str(tmp_path / name) for name in ("store", "out", "inbox")
    )
    current_docs_path = f"{odd_dir}/current_docs.parquet"
    spark.read.parquet(current_docs_path).write.parquet(input_dir)
    commands = [
        ["create-store", store_dir, "--import-from", odd_dir],
        ["stream", store_dir, input_dir, str(tmp_path / "progress")],
        ["backfill", store_dir, current_docs_path],
        ["repair", store_dir],
        ["expire", store_dir, "2024-05-02"],
        ["compact", store_dir, "2024-06-25"],
        ["refresh-summary", store_dir, output_dir],
        ["archive", odd_dir, output_dir],
        ["quarantine", odd_dir, output_dir],
        [
            "export-csv",
            f"{odd_dir}/history_docs.parquet",
            output_dir,
            "--kind",
            "history",
        ],
        ["build-dataset", current_docs_path, output_dir],
        ["watch", input_dir, output_dir, "--table", "conditions"],
    ]
    assert [cli.main(command) for command in commands] == [0] * len(commands)
    output_names = {
        path.relative_to(output_dir).parts[0]
        for path in (tmp_path / "out").rglob("part-*")
    }
    assert output_names >= {
        "daily_summary",
        "archive",
        "quarantine",
        "init_db.csv",
        "examples",
        "conditions",
    }
    store = Store(spark, store_dir)
    assert (
        audit_constraints(store.cities.read(), store.facts.read())
        .filter("rule_name = 'repeated_place'")
        .isEmpty()
    )
    assert store.facts.read().groupBy("id").count().filter("count > 1").isEmpty()


def test_collected_responses_can_be_loaded(spark, tmp_path, monkeypatch):
    pytest.importorskip("yaml")
    now = datetime.now(UTC)
    body = f'{{"name": "Ash", "dt": {now.timestamp()}}}'.encode()
    make_stub_client = partial(HttpAnswers, transport=lambda url, timeout: (200, body))
    make_stub_client.connections = 2
    monkeypatch.setattr(cli, "HttpAnswers", make_stub_client)
    # Dummy API key for the test.
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up-key")
    locations_path, landing_dir, store_dir = (
        str(tmp_path / name) for name in ("towns.yaml", "landed", "store")
    )
    (tmp_path / "towns.yaml").write_text("- {name: Home, lat: 1, lon: 2}")
    assert (
        cli.main(
            [
                "collect",
                locations_path,
                landing_dir,
                "--service-url",
                "https://weather.example",
            ]
        )
        == 0
    )
    assert cli.main(["load", store_dir, landing_dir, "--kind", "current"]) == 0
    assert to_sorted_rows(Store(spark, store_dir).observations(), "name", "ts") == [
        ("Ash", now)
    ]
