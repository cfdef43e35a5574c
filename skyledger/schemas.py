"""Column groups and table schemas, as Spark DDL."""

PLACE_KEY = ["name", "country"]
COORDINATE_COLUMNS = ["lat", "lon"]
READING_COLUMNS = ["temp", "feels_like", "humidity", "wind_speed", "description"]
FACT_KEY = ["city_id", "ts", "source", "kind"]

# A staging row is one flattened observation. All readers produce this schema and all loads consume it.
STAGE_TYPES = {
    "name": "STRING",
    "country": "STRING",
    "lat": "DOUBLE",
    "lon": "DOUBLE",
    "ts": "TIMESTAMP",
    "temp": "DOUBLE",
    "feels_like": "DOUBLE",
    "humidity": "INT",
    "wind_speed": "DOUBLE",
    "description": "STRING",
}
STAGE_COLUMNS = list(STAGE_TYPES)

# Values of the fact table's source and kind columns.
LIVE_SOURCE = "openweather"
HISTORY_SOURCE = "bootstrap"
CURRENT = "current"
FORECAST = "forecast"

LOCATIONS_SCHEMA = (
    "location_id BIGINT, list_id BIGINT, name STRING, lat DOUBLE, lon DOUBLE"
)

RESPONSES_SCHEMA = "doc_id BIGINT, run_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP, http_status INT, body STRING"

CITIES_SCHEMA = "city_id BIGINT, name STRING, country STRING, lat DOUBLE, lon DOUBLE"

PAYLOAD_TYPE = """STRUCT<
    dt: BIGINT,
    main: STRUCT<temp: DOUBLE, feels_like: DOUBLE, humidity: INT>,
    wind: STRUCT<speed: DOUBLE>,
    weather: ARRAY<STRUCT<description: STRING>>>"""

FACTS_SCHEMA = f"id BIGINT, city_id BIGINT, ts TIMESTAMP, source STRING, kind STRING, payload {PAYLOAD_TYPE}, obs_date DATE"
