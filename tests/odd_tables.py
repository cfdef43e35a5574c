"""Small edge-case input tables with ties, boundary values, nulls, duplicates and malformed records.

All names, texts and corrupted bodies are synthetic test data. Values are sampled from short
lists so that ties and exact boundaries are common.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

LOCATIONS = [
    ("Hub", "XA", 10.0, 20.0),
    ("Hub", "XB", 10.05, 20.0),
    ("hub", "XA", 10.0, 20.0),
    ("Hub ", "XA", 10.1, 20.05),
    ("Stateless", None, 10.2, 20.1),
    ('Quay, "Old"', "XB", 10.0, 20.2),
    ("East", "XC", -35.0, 179.98),
    ("West", "XC", -35.0, -179.97),
    ("Edge", "XC", -35.01, 180.0),
    ("Pole", None, 90.0, 0.0),
    ("Near Pole", None, 89.95, 135.0),
    ("바닷가", "XD", 0.0, -0.0),
    ("Nowhere", "XD", None, None),
    ("Off Map", "XD", 123.0, 5.0),
]
UNKNOWN_LOCATIONS = [("Fresh", "XA", 1.5, 2.5), ("Fresh", None, None, 3.0)]
WEATHER_DESCRIPTIONS = [
    "rain",
    "rain",
    "rain",
    "Rain ",
    "clear",
    "clear",
    "맑음",
    'a, "b"\nc\\',
    " ",
    "",
    None,
]
TEMPS = [
    30.0,
    31.5,
    31.5,
    29.99,
    15.0,
    45.0,
    0.0,
    -0.0,
    18.0,
    60.0,
    -90.0,
    60.01,
    -999.0,
    None,
]
WIND_SPEEDS = [0.0, 7.99, 8.0, 9.0, 10.79, 10.8, 12.0, 115.0, 115.5, None]
HUMIDITIES = [0, 50, 50, 73, 100, 101, -1, None]
SECONDS_SINCE_MIDNIGHT = [
    0,
    0,
    0.5,
    1.5,
    2.75,
    200,
    299.999999,
    300,
    19_800,
    21_600,
    21_600,
    21_600,
    23_400,
    43_200,
    86_399.5,
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[]",
    "[{}]",
    "7",
    "<html>",
    '{"name": "Hub"',
    "{} x",
    "{}{}",
    "{'a': 1}",
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    draw = random.Random(seed)
    cities = [
        (3 * i + 2, *location)
        for i, location in enumerate(
            [*LOCATIONS, LOCATIONS[4], ("Stateless", None, None, NAN)]
        )
    ]
    facts = _make_fact_rows(draw, [city[0] for city in cities[:-3] + cities[-2:]])
    string = pa.string()
    float64 = pa.float64()
    int64 = pa.int64()
    int32 = pa.int32()
    location_fields = {
        "name": string,
        "country": string,
        "lat": float64,
        "lon": float64,
    }
    reading_fields = {
        "temp": float64,
        "feels_like": float64,
        "humidity": int32,
        "wind_speed": float64,
        "description": string,
    }
    response_fields = {
        "doc_id": int64,
        "run_id": int64,
        "location_id": int64,
        "fetched_at": TIMESTAMP_TYPE,
        "http_status": int32,
        "body": string,
    }
    payload_type = pa.struct(
        {
            "dt": int64,
            "main": pa.struct(
                {"temp": float64, "feels_like": float64, "humidity": int32}
            ),
            "wind": pa.struct({"speed": float64}),
            "weather": pa.list_(pa.struct({"description": string})),
        }
    )

    def write_table(table_name: str, rows: list[tuple], **columns: pa.DataType) -> None:
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{table_name}.parquet",
        )

    write_table("cities", cities, city_id=int64, **location_fields)
    write_table(
        "weather_raw",
        facts,
        id=int64,
        city_id=int64,
        ts=TIMESTAMP_TYPE,
        source=string,
        kind=string,
        payload=payload_type,
    )
    write_table(
        "locations",
        _make_location_rows(),
        location_id=int64,
        list_id=int64,
        name=string,
        lat=float64,
        lon=float64,
    )
    write_table(
        "stage_rows",
        _make_stage_rows(draw),
        row_id=int64,
        batch_id=int64,
        **location_fields,
        ts=TIMESTAMP_TYPE,
        **reading_fields,
    )
    write_table(
        "current_docs",
        _make_response_rows(draw, _make_current_body, runs=120),
        **response_fields,
    )
    write_table(
        "forecast_docs",
        _make_response_rows(draw, _make_series_body, runs=30),
        **response_fields,
    )
    write_table(
        "history_docs",
        _make_history_rows(draw),
        doc_id=int64,
        batch_id=int64,
        file_path=string,
        body=string,
    )
    write_table(
        "csv_records",
        _make_csv_records(draw),
        file_path=string,
        record_no=int64,
        record_text=string,
    )
    targets, candidates = _make_report_rows(draw)
    write_table(
        "report_targets",
        targets,
        report_id=int64,
        city_id=int64,
        report_date=pa.date32(),
        lang=string,
        report_text=string,
    )
    write_table(
        "report_candidates",
        candidates,
        candidate_id=int64,
        report_id=int64,
        model_name=string,
        candidate_text=string,
    )
    tensors_type = pa.list_(
        pa.struct(
            {
                "name": string,
                "shape": pa.list_(int32),
                "weights": pa.list_(pa.float32()),
            }
        )
    )
    model_fields = {
        "val_loss": float64,
        "vocabulary": pa.list_(string),
        "tensors": tensors_type,
    }
    write_table(
        "report_models",
        _make_checkpoint_rows(draw),
        checkpoint_id=int64,
        **model_fields,
    )


def _maybe_replace(draw: random.Random, value, *replacements, chance: float = 0.06):
    return draw.choice(replacements) if draw.random() < chance else value


def _random_timestamp(draw: random.Random, days: list[date]) -> datetime:
    return datetime.combine(draw.choice(days), datetime.min.time(), UTC) + timedelta(
        seconds=draw.choice(SECONDS_SINCE_MIDNIGHT)
    )


def _make_june_dates(*days: int) -> list[date]:
    return [date(2024, 6, day) for day in days]


def _random_readings(draw: random.Random) -> tuple:
    return (
        draw.choice(TEMPS),
        draw.choice(TEMPS),
        draw.choice(HUMIDITIES),
        draw.choice(WIND_SPEEDS),
        draw.choice(WEATHER_DESCRIPTIONS),
    )


def _random_location(draw: random.Random, base_location: tuple | None = None) -> tuple:
    name, country, lat, lon = base_location or draw.choice(
        LOCATIONS[:6] + LOCATIONS[-3:] + UNKNOWN_LOCATIONS
    )
    return (
        _maybe_replace(draw, name, "", None),
        _maybe_replace(draw, country, ""),
        _maybe_replace(draw, lat, None, 11.0),
        lon,
    )


def _make_fact_rows(draw: random.Random, city_ids: list[int]) -> list[tuple]:
    days = [date(2024, 5, day) for day in (1, 14, 15, 22, 31)] + _make_june_dates(
        1, *range(9, 18), 25, 26
    )
    rows = []
    for city_id in [*city_ids, *[city_ids[0]] * 6, None, 999]:
        stuck_readings = _random_readings(draw)
        for _ in range(draw.choice([12, 90, 90])):
            ts = _random_timestamp(draw, days[:2] if city_id == city_ids[7] else days)
            is_sensor_stuck = city_id in city_ids[1:3] and ts.day < 14
            temp, feels_like, humidity, wind_speed, description = (
                stuck_readings if is_sensor_stuck else _random_readings(draw)
            )
            main = {
                "temp": _maybe_replace(draw, temp, NAN, chance=0.02),
                "feels_like": feels_like,
                "humidity": humidity,
            }
            payload = {
                "dt": _maybe_replace(
                    draw,
                    round(ts.timestamp()),
                    None,
                    int(ts.timestamp()),
                    1000 * int(ts.timestamp()),
                ),
                "main": _maybe_replace(draw, main, None),
                "wind": _maybe_replace(
                    draw, {"speed": wind_speed}, None, {"speed": INF}
                ),
                "weather": _maybe_replace(
                    draw,
                    [{"description": description}],
                    None,
                    [],
                    [None],
                    [None, {"description": "fog"}],
                ),
            }
            source = _maybe_replace(
                draw, "openweather", None, "station", "bootstrap", chance=0.2
            )
            rows.append(
                (
                    city_id,
                    ts,
                    source,
                    _maybe_replace(
                        draw, "current", "forecast", "forecast", "Current", chance=0.15
                    ),
                    payload,
                )
            )
    rows.sort(
        key=lambda row: _maybe_replace(
            draw, row[1], row[1] + timedelta(days=40), chance=0.1
        )
    )
    return [(2**33 + 70_001 * i, *row) for i, row in enumerate(rows)]


def _make_location_rows() -> list[tuple]:
    locations = [(name, lat, lon) for name, _, lat, lon in LOCATIONS]
    locations += [
        (None, 10.0, 20.0),
        ("At sea", 40.0, -30.0),
        ("a/b", 10.3, 20.1),
        ("Lost", NAN, 0.0),
        ("Far", 89.7, -45.0),
    ]
    return [(i + 1, 10 * (i // 2), *location) for i, location in enumerate(locations)]


def _make_stage_row(draw: random.Random) -> tuple:
    return (
        *_random_location(draw),
        _maybe_replace(
            draw, _random_timestamp(draw, _make_june_dates(25, 26, 30)), None
        ),
        *_random_readings(draw),
    )


def _make_stage_rows(draw: random.Random) -> list[tuple]:
    rows = [(5 * i, draw.randrange(45), *_make_stage_row(draw)) for i in range(240)]
    return [
        (*row[:7], _maybe_replace(draw, row[7], NAN, -INF), *row[8:]) for row in rows
    ]


def _make_weather_item(draw: random.Random, ts: datetime, damage: float) -> dict:
    temp, feels_like, humidity, wind_speed, description = _random_readings(draw)
    condition = {
        "main": draw.choice(["Rain", "Clear", "Clear", "Snow", "rain", "", 5]),
        "description": description,
    }
    epoch_seconds = ts.timestamp() if ts.microsecond else int(ts.timestamp())
    item = {
        "dt": _maybe_replace(
            draw,
            epoch_seconds,
            None,
            str(epoch_seconds),
            True,
            1e18,
            [epoch_seconds],
            chance=2 * damage,
        ),
        "main": {
            "temp": temp,
            "feels_like": feels_like,
            "humidity": humidity,
            "pressure": _maybe_replace(draw, 1010, "1010", 1e3),
        },
        "wind": _maybe_replace(
            draw,
            {
                "speed": wind_speed,
                "deg": _maybe_replace(draw, 90, 2**40),
                "gust": draw.choice([3, 4.5, "5"]),
            },
            None,
        ),
        "weather": _maybe_replace(
            draw,
            [condition],
            None,
            [],
            [None],
            [condition, {"main": "Mist", "description": 1}, 5],
            chance=0.2,
        ),
        "clouds": _maybe_replace(
            draw, {"all": 40}, 40, None, {"all": True}, chance=0.2
        ),
        "rain": draw.choice([{"1h": 0.5, "3h": 2}, None, "none"]),
        "visibility": _maybe_replace(draw, 10_000, "far"),
        "pop": draw.choice([0, 0.3, 0.7, 0.29999999, 1, 1.5, None, "0.5"]),
    }
    wrong_types = [
        {"main": {"temp": "21"}},
        {"main": {"humidity": 60.0}},
        {"main": {"humidity": 2**31}},
        {"main": []},
        {"wind": ""},
        {"weather": {}},
        {"weather": [5]},
        {"weather": [{"description": 5}]},
    ]
    return item | _maybe_replace(draw, {}, *wrong_types, chance=damage)


def _make_current_body(draw: random.Random, place: tuple, fetched_at: datetime) -> dict:
    name, country, lat, lon = place
    ts = _random_timestamp(
        draw, [_maybe_replace(draw, fetched_at.date(), date(2024, 6, 25), chance=0.15)]
    )
    return _make_weather_item(draw, ts, damage=0.03) | {
        "name": _maybe_replace(draw, name, 7, chance=0.01),
        "coord": {"lat": lat, "lon": lon},
        "sys": {
            "country": country,
            "sunrise": draw.choice([0, 100, 100, None]),
            "sunset": _maybe_replace(draw, 40_000, 0, "x"),
        },
        "timezone": draw.choice([32_400, -37_800, None]),
        **_maybe_replace(
            draw, {}, {"extra": [[1, None], {"a.b": {"": False}}], "Name": "other"}
        ),
    }


def _make_series_body(draw: random.Random, place: tuple, fetched_at: datetime) -> dict:
    name, country, lat, lon = place
    days = [fetched_at.date() + timedelta(days=offset) for offset in range(3)]
    items = [
        _make_weather_item(draw, _random_timestamp(draw, days), damage=0.005)
        for _ in range(9)
    ]
    city = {
        "name": name,
        "country": country,
        "coord": {"lat": lat, "lon": lon},
        "timezone": draw.choice([-3_600, None]),
    }
    return {
        "city": _maybe_replace(draw, city, {}, None),
        "list": _maybe_replace(draw, items, [], None, [None], {}, chance=0.1),
    }


def _serialize_with_noise(draw: random.Random, body: dict) -> str | None:
    text = json.dumps(
        body, ensure_ascii=draw.random() < 0.5, indent=draw.choice([None, 1])
    )
    return _maybe_replace(draw, text, *MALFORMED_BODIES, chance=0.04)


def _make_response_rows(draw: random.Random, make_body, runs: int) -> list[tuple]:
    rows = []
    for run_id in range(runs):
        started_at = datetime(2024, 6, 24, tzinfo=UTC) + timedelta(
            hours=run_id * 168 // runs
        )
        for location_id in [1, *draw.choices([1, 2, 3, 4, 5, 6, 12, 15, 77], k=2)]:
            fetched_at = started_at + timedelta(hours=draw.choice([0, 0, 1]))
            location = _random_location(
                draw,
                _maybe_replace(
                    draw,
                    (LOCATIONS + UNKNOWN_LOCATIONS)[(location_id - 1) % 16],
                    LOCATIONS[0],
                ),
            )
            status = _maybe_replace(
                draw, 200, None, 429, chance=0.5 if location_id == 6 else 0.03
            )
            rows.append(
                (
                    run_id,
                    location_id,
                    fetched_at,
                    status,
                    _serialize_with_noise(draw, make_body(draw, location, fetched_at)),
                )
            )
    rows.sort(
        key=lambda row: _maybe_replace(draw, row[0], row[0] + runs // 2, chance=0.15)
    )
    rows_with_ids = [(2**33 + 300_007 * i, *row) for i, row in enumerate(rows)]
    return rows_with_ids + draw.sample(rows_with_ids, len(rows_with_ids) // 5)


def _make_history_rows(draw: random.Random) -> list[tuple]:
    start = datetime(2024, 4, 1, tzinfo=UTC)
    bodies = [_make_series_body(draw, _random_location(draw), start) for _ in range(30)]
    for body in bodies[:6]:
        items = body["list"] or []
        bodies.append(
            _make_series_body(draw, _random_location(draw), start)
            | {"list": items[::-1] + items[:2]}
        )
    return [
        (
            doc_id,
            draw.randrange(18),
            f"init/{draw.choice('aZé')}_init.json",
            _serialize_with_noise(draw, body) or "",
        )
        for doc_id, body in enumerate(bodies)
    ]


def _make_csv_records(draw: random.Random) -> list[tuple]:
    invalid_fields = [
        (2, "n/a"),
        (3, "1,5"),
        (4, "2024-02-30T00:00:00+00:00"),
        (4, "2024-06-25T00:00:00"),
        (5, "NaN"),
    ]
    invalid_fields += [
        (6, "1e999"),
        (7, "47.0"),
        (7, "2147483648"),
        (8, "0x1p3"),
        (8, "5d"),
    ]
    rows = []
    for file_no in range(60):
        path = f"in/{draw.choice('aZ')}{file_no}/" + draw.choice(
            ["init_db.csv", "today_20240625_060000.csv"]
        )
        rows.append((path, 0, 'a "header'))
        for record_no in range(1, draw.randrange(1, 8)):
            fields = list(_make_stage_row(draw))
            if fields[4]:
                ts_with_offset = (
                    (fields[4] + timedelta(hours=9)).isoformat().replace("+00", "+09")
                )
                fields[4] = draw.choice(
                    [
                        fields[4].isoformat(),
                        fields[4].isoformat().replace("+00:00", "Z"),
                        ts_with_offset,
                    ]
                )
            if record_no == 1 and file_no < len(invalid_fields):
                fields[invalid_fields[file_no][0]] = invalid_fields[file_no][1]
            buffer = io.StringIO()
            csv.writer(buffer).writerow(fields)
            text = buffer.getvalue().removesuffix("\r\n")
            rows.append(
                (
                    path,
                    record_no,
                    _maybe_replace(
                        draw, text, text + ",x", text + '"', "", "a,b", chance=0.04
                    ),
                )
            )
    return rows


def _make_report_rows(draw: random.Random) -> tuple[list[tuple], list[tuple]]:
    def random_text() -> str | None:
        words = draw.choices(
            ["Hub", "rain", "RAIN", "21.5°C", "맑음", "é", "a_b", "²", "was.", "\n"],
            k=draw.randrange(1, 14),
        )
        return _maybe_replace(draw, " ".join(words), None, "", "?!", chance=0.15)

    targets = [
        (
            report_id,
            draw.choice([2, 2, 5, 17, 999, None]),
            draw.choice(_make_june_dates(9, 10, 11, 16, 17, 20)),
            lang,
            random_text(),
        )
        for report_id, lang in enumerate(
            draw.choices(["en", "en", "ko", "fr", None], k=60)
        )
    ]
    models = ["small", "large", None]
    candidates = [
        (
            candidate_id,
            _maybe_replace(draw, draw.randrange(64), None),
            draw.choice(models),
            random_text(),
        )
        for candidate_id in range(150)
    ]
    return targets, candidates + candidates[:20]


def _make_checkpoint_rows(draw: random.Random) -> list[tuple]:
    """Build untrained checkpoints. The third is the best: it is the newer of the two tied for the lowest loss."""
    vocabulary = [
        "<unk>",
        "<end>",
        "<en>",
        "<ko>",
        "<report>",
        "<city>",
        "rain",
        "rain",
        " ",
        "맑음",
        "0",
        "32",
        "-90",
        "12",
    ]
    shapes = {"embed": [len(vocabulary), 32], "position": [48, 32]}
    for block in (0, 1):
        shapes |= {
            f"{block}.{name}": [32, 32] for name in ("query", "key", "value", "out")
        }
        shapes |= {f"{block}.up": [32, 64], f"{block}.down": [64, 32]}

    def random_tensors() -> list[tuple]:
        return [
            (name, [m, n], [draw.gauss(0, 0.3) for _ in range(m * n)])
            for name, (m, n) in shapes.items()
        ]

    losses = [None, 1.5, 1.5, 2.0, NAN]
    return [
        (
            checkpoint_id,
            loss,
            draw.sample(vocabulary, len(vocabulary)),
            random_tensors(),
        )
        for checkpoint_id, loss in enumerate(losses, 1)
    ]
