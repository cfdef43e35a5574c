"""Timestamp and date conversion, parsing and formatting."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from skyledger.functions.json_values import json_number

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Epoch seconds at the start of the years 1 and 10000.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800

_ISO_WITH_OFFSET = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def time_slot(ts: Column | str, slot_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time slot, counted from the epoch and negative before it."""
    return floor(unix_seconds(ts) / slot_seconds)


def utc_date(ts: Column | str, offset_seconds: Column | int = 0) -> Column:
    """Return the UTC date of a timestamp, optionally after shifting it by a fixed offset."""
    return date_from_unix_date(
        floor((unix_seconds(ts) + offset_seconds) / DAY).cast("int")
    )


def local_date(ts: Column | str, zone: str) -> Column:
    """Return the date of a timestamp in a named time zone."""
    return utc_date(ts if zone == "UTC" else from_utc_timestamp(ts, zone))


def day_start(day: date, zone: str = "UTC") -> Column:
    """Return the timestamp at the start of `day` in the given time zone."""
    return lit(datetime.combine(day, time(), ZoneInfo(zone)).astimezone(UTC))


def is_on_day(ts: str, day: date, zone: str = "UTC") -> Column:
    """Check whether a timestamp falls on `day`, using a range filter to allow predicate pushdown."""
    return (col(ts) >= day_start(day, zone)) & (
        col(ts) < day_start(day + timedelta(days=1), zone)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in signed, fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def epoch_to_timestamp(value: Column) -> Column:
    """Convert JSON epoch seconds to a timestamp, returning null if non-numeric or outside the years 1 to 9999."""
    micros = (json_number(value, "decimal(18,6)") * MICROS_PER_SECOND).cast("long")
    return when(
        micros.between(
            _FIRST_SECOND * MICROS_PER_SECOND, _END_SECOND * MICROS_PER_SECOND - 1
        ),
        timestamp_micros(micros),
    )


def timestamp_to_epoch(ts: Column | str) -> Column:
    """Convert a timestamp to whole epoch seconds, rounding half to even. Integer arithmetic keeps it exact."""
    seconds = unix_seconds(ts)
    should_round_up = (
        pmod(unix_micros(ts), lit(MICROS_PER_SECOND)) + pmod(seconds, lit(2))
        > MICROS_PER_SECOND // 2
    )
    return seconds + should_round_up.cast("long")


def iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. 2024-04-01T00:00:00+00:00, with six-digit microseconds if nonzero."""

    def format_component(number: Column, modulus: int, width: int = 2) -> Column:
        return lpad(pmod(number, lit(modulus)).cast("string"), width, "0")

    time_of_day = concat_ws(
        ":",
        format_component(time_slot(ts, HOUR), 24),
        format_component(time_slot(ts, MINUTE), 60),
        format_component(unix_seconds(ts), 60),
    )
    micros = format_component(unix_micros(ts), MICROS_PER_SECOND, 6)
    fraction = when(micros == "000000", "").otherwise(concat(lit("."), micros))
    return concat(
        utc_date(ts).cast("string"), lit("T"), time_of_day, fraction, lit("+00:00")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid or has no UTC offset."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return when(text.rlike(_ISO_WITH_OFFSET), with_seconds.try_cast("timestamp"))


def format_utc_date(ts: Column | str) -> Column:
    """Format the UTC date of a timestamp as YYYYMMDD."""
    return translate(utc_date(ts).cast("string"), "-", "")
