import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, collect_list, parse_json

from skyledger.functions import geo, text, times
from tests.builders import at, make_df

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TIMESTAMPS = [
    EPOCH + timedelta(seconds=seconds)
    for seconds in (0, 0.5, 1.5, 2.5, 100.75, 0.500001, -0.5, -1.5, -0.000001)
]
TIMESTAMPS += [
    datetime(1, 1, 1, tzinfo=UTC),
    datetime(9999, 12, 31, 23, 59, 58, 500_001, UTC),
    at("03-10 02:30"),
]


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = make_df(spark, f"value {data_type}", *((value,) for value in values))
        return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_iso_timestamp_matches_python_and_round_trips(apply):
    iso_strings = apply(times.iso_timestamp, "TIMESTAMP", [*TIMESTAMPS, None])
    assert iso_strings == [*(ts.isoformat() for ts in TIMESTAMPS), None]
    assert apply(times.parse_iso_timestamp, "STRING", iso_strings) == [
        *TIMESTAMPS,
        None,
    ]


def test_timestamp_to_epoch_rounds_half_to_even(apply):
    micros = [(ts - EPOCH) // timedelta(microseconds=1) for ts in TIMESTAMPS]
    assert apply(times.timestamp_to_epoch, "TIMESTAMP", TIMESTAMPS) == [
        round(Fraction(n, 10**6)) for n in micros
    ]


def test_parse_iso_timestamp_requires_valid_datetime_with_offset(apply):
    valid = [
        "2024-06-30T06:00:00Z",
        "2024-06-30T15:00+09:00",
        "2024-06-30T03:30:00-0230",
        "2024-06-30T07:00:00.0+01",
    ]
    invalid = [
        "2024-06-30T06:00:00",
        "2024-06-30",
        "2023-02-29T00:00:00Z",
        "2024-06-30T25:00:00Z",
        "2024-06-30T06:00:00Z\n",
    ]
    assert (
        apply(times.parse_iso_timestamp, "STRING", valid + invalid)
        == [at("06-30 06:00")] * 4 + [None] * 5
    )


def test_epoch_to_timestamp_accepts_only_in_range_json_numbers(apply):
    values = [
        "100.75",
        "1e2",
        "-62135596800",
        '"100"',
        "true",
        "null",
        "[100]",
        "253402300800",
        "-62135596801",
        "1e300",
    ]
    expected = [
        EPOCH + timedelta(seconds=100.75),
        EPOCH + timedelta(seconds=100),
        datetime(1, 1, 1, tzinfo=UTC),
    ]
    assert (
        apply(
            lambda value: times.epoch_to_timestamp(parse_json(value)), "STRING", values
        )
        == expected + [None] * 7
    )


def test_date_functions_use_explicit_timezone_not_session_timezone(apply):
    timestamps = [at("06-29 14:59:59.999999"), at("06-29 15:00"), at("06-30 00:00")]
    assert [day.day for day in apply(times.utc_date, "TIMESTAMP", timestamps)] == [
        29,
        29,
        30,
    ]
    local_dates = apply(
        lambda ts: times.local_date(ts, "Asia/Seoul"), "TIMESTAMP", timestamps
    )
    assert [day.day for day in local_dates] == [29, 30, 30]
    date_matches = apply(
        lambda _: times.is_on_day("value", date(2024, 6, 30), "Asia/Seoul"),
        "TIMESTAMP",
        timestamps,
    )
    assert date_matches == [False, True, True]


def test_shortest_decimal_matches_python(apply):
    rng = random.Random(1)
    numbers = [
        0.0,
        5.0,
        -180.0,
        0.001,
        0.0001,
        -2e-3,
        1e-7,
        5e-324,
        0.1 + 0.2,
        1e22,
        12345678.0,
    ]
    numbers += [
        round(rng.uniform(-180, 180) / 10 ** rng.randrange(8), rng.randrange(1, 20))
        + 0.0
        for _ in range(2000)
    ]
    decimal_strings = [format(Decimal(repr(number)), "f") for number in numbers]
    expected = [value if "." in value else f"{value}.0" for value in decimal_strings]
    assert apply(text.shortest_decimal, "DOUBLE", [*numbers, -0.0, None]) == [
        *expected,
        "0.0",
        None,
    ]


def test_fixed_point_has_no_negative_zero(apply):
    formatted = apply(
        lambda number: text.format_fixed_point(number, 1),
        "DOUBLE",
        [-0.04, -0.06, 1234.56, None],
    )
    assert formatted == ["0.0", "-0.1", "1234.6", None]


def test_tokens_are_lowercase_alphanumeric_sequences(apply):
    tokens = apply(text.tokens, "STRING", ["It's 21.5°C, ÉTÉ_맑음 m²", "?!", None])
    assert tokens == [["it", "s", "21", "5", "c", "été", "맑음", "m"], [], []]


@pytest.mark.parametrize(
    ("first", "second", "metres"),
    [
        ((0, 179.5), (0, -179.5), 111_195),
        ((90, 0), (90, 77), 0),
        ((89.5, 0), (89.5, 180), 111_195),
    ],
)
def test_distance_is_correct_across_antimeridian_and_poles(
    spark, first, second, metres
):
    points = make_df(spark, "lat DOUBLE, lon DOUBLE", first, second).agg(
        collect_list(geo.to_point()).alias("points")
    )
    assert (
        points.select(geo.distance_m(col("points")[0], col("points")[1])).first()[0]
        == metres
    )
