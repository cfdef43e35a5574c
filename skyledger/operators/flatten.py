"""Flatten raw documents into staging rows, preserving all document columns except the body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    transform,
    try_subtract,
    when,
)

from skyledger.functions.json_values import (
    json_field,
    json_integer,
    json_number,
    json_text,
)
from skyledger.functions.text import empty_to_null
from skyledger.functions.times import (
    HOUR,
    epoch_to_timestamp,
    seconds_between,
    utc_date,
)
from skyledger.schemas import COORDINATE_COLUMNS, PLACE_KEY
from skyledger.sources.documents import parse_current, parse_series


def get_first_condition_field(reading: Column, field: str = "description") -> Column:
    """Return a string field of the first weather element, or null for a missing or empty array or a null element."""
    return json_text(json_field(get(reading["weather"], 0), field))


def flatten_current(documents: DataFrame) -> DataFrame:
    """Return one staging row per current-weather response. Values are undefined where the `sound` validity flag is false."""
    return (
        parse_current(documents)
        .withColumns(_extract_current_values())
        .drop("doc", "body")
    )


def current_rows(documents: DataFrame) -> DataFrame:
    """Return the staging rows of valid current-weather responses."""
    return flatten_current(documents).filter("sound").drop("sound")


def extract_current_details(documents: DataFrame) -> DataFrame:
    """Like `current_rows`, plus the fields omitted from staging: pressure, rain, conditions, daylight and more."""
    doc = col("doc")
    condition_groups = transform(
        doc["weather"], lambda element: json_text(json_field(element, "main"))
    )
    # The API returns 0 on days when the sun does not rise or does not set.
    sunrise, sunset = (
        nullif(json_integer(doc["sys"][event], "long"), lit(0))
        for event in ("sunrise", "sunset")
    )
    extra_columns = {
        "conditions": empty_to_null(array_join(condition_groups, ",")),
        "utc_offset": json_integer(doc["timezone"]),
        "daylight_seconds": try_subtract(sunset, sunrise),
    }
    parsed = parse_current(documents, details=True).filter("sound")
    flattened = parsed.withColumns(
        {**_extract_current_values(), **_extract_details(doc), **extra_columns}
    ).drop("doc", "body", "sound")
    return flattened.withColumn("local_date", utc_date("ts", col("utc_offset")))


def prepare_series_documents(documents: DataFrame, details: bool = False) -> DataFrame:
    """Parse forecast or history documents and add their place, coordinates and `has_content` flag.

    A document has no content if its list is empty or all its place and coordinate columns are null.
    """
    city = col("doc.city")
    with_place = parse_series(documents, details).withColumns(
        _extract_place(city["name"], city["country"], city["coord"])
    )
    has_city = isnotnull(coalesce(*PLACE_KEY)) | isnotnull(
        coalesce(*COORDINATE_COLUMNS)
    )
    has_items = coalesce(size("doc.list") > 0, lit(False))
    return with_place.withColumn("has_content", has_city & has_items)


def flatten_series(documents: DataFrame) -> DataFrame:
    """Return one staging row per list item, with `item_no` and the `sound` validity flag.

    Documents without content produce no rows. A malformed document produces one row with undefined values.
    """
    parsed = prepare_series_documents(documents)
    items = parsed.select(
        "*",
        posexplode_outer(when(col("sound"), col("doc.list"))).alias("item_no", "item"),
    )
    filtered_items = items.filter(
        when(isnull("item_no"), ~col("sound")).otherwise(col("has_content"))
    )
    return filtered_items.withColumns(extract_stage_values(col("item"))).drop(
        "doc", "body", "item", "has_content"
    )


def forecast_items(documents: DataFrame, details: bool = False) -> DataFrame:
    """Explode valid forecasts, even those without a city name, into one row per item with `item_no` and `lead_hours`."""
    item = col("item")
    parsed = prepare_series_documents(documents, details).filter("sound")
    item_columns = extract_stage_values(item)
    if details:
        parsed = parsed.withColumn("utc_offset", json_integer(col("doc.city.timezone")))
        item_columns |= {**_extract_details(item), "pop": json_number(item["pop"])}
    items = parsed.select(
        "*", posexplode("doc.list").alias("item_no", "item")
    ).withColumns(item_columns)
    items = items.withColumn("lead_hours", seconds_between("fetched_at", "ts") / HOUR)
    return items.drop("doc", "body", "item", "sound", "has_content")


def deduplicate_document_rows(df: DataFrame) -> DataFrame:
    """Deduplicate the rows of documents that were delivered more than once.

    Doing this after flattening keeps the document bodies out of the shuffle.
    """
    return df.dropDuplicates(
        [name for name in ("kind", "doc_id", "item_no") if name in df.columns]
    )


def extract_stage_values(reading: Column) -> dict[str, Column]:
    """Extract the timestamp and the five reading columns from a current-weather response or a list item."""
    return {
        "ts": epoch_to_timestamp(reading["dt"]),
        "temp": reading["main"]["temp"],
        "feels_like": reading["main"]["feels_like"],
        "humidity": reading["main"]["humidity"],
        "wind_speed": reading["wind"]["speed"],
        "description": get_first_condition_field(reading),
    }


def _extract_place(name: Column, country: Column, coord: Column) -> dict[str, Column]:
    return {
        "name": json_text(name),
        "country": json_text(country),
        "lat": coord["lat"],
        "lon": coord["lon"],
    }


def _extract_current_values() -> dict[str, Column]:
    doc = col("doc")
    return {
        **_extract_place(doc["name"], doc["sys"]["country"], doc["coord"]),
        **extract_stage_values(doc),
    }


def _extract_details(reading: Column) -> dict[str, Column]:
    return {
        "pressure": json_integer(reading["main"]["pressure"]),
        "visibility": json_integer(reading["visibility"]),
        "cloud_cover": json_integer(json_field(reading["clouds"], "all")),
        "wind_deg": json_integer(reading["wind"]["deg"]),
        "wind_gust": json_number(reading["wind"]["gust"]),
        "rain_1h": json_number(json_field(reading["rain"], "1h")),
        "rain_3h": json_number(json_field(reading["rain"], "3h")),
        "condition_group": get_first_condition_field(reading, "main"),
    }
