"""Builders for small test datasets. All places and readings are synthetic."""

import json
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas

STAGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in schemas.STAGE_TYPES.items()
)


def at(text: str) -> datetime:
    """Parse 'MM-DD' or 'MM-DD HH:MM' as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, *rows) -> DataFrame:
    """Build a DataFrame as a local relation, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def item(
    ts: str | None = "06-30 06:00", temp: float | None = 20.0, wind: float = 3.0
) -> dict:
    return {
        "dt": ts and at(ts).timestamp(),
        "main": {"temp": temp, "feels_like": 19.0, "humidity": 50},
        "wind": {"speed": wind},
        "weather": [{"main": "Clear", "description": "clear"}],
    }


def make_current_body(
    name: str = "Ash",
    country: str | None = "XA",
    lat: float | None = 1.0,
    **item_kwargs,
) -> str:
    return json.dumps(
        {
            "name": name,
            "sys": {"country": country},
            "coord": {"lat": lat, "lon": 2.0},
            **item(**item_kwargs),
        }
    )


def make_series_body(*items: dict, name: str = "Ash", lat: float = 1.0) -> str:
    return json.dumps(
        {
            "city": {"name": name, "country": "XA", "coord": {"lat": lat, "lon": 2.0}},
            "list": items,
        },
        indent=1,
    )


def answers(spark: SparkSession, *rows: dict | str) -> DataFrame:
    """Build API responses from body strings or dicts of column overrides. Each gets its own run id by default."""

    def apply_defaults(doc_id: int, row: dict | str) -> dict:
        defaults = {
            "doc_id": doc_id,
            "run_id": doc_id,
            "location_id": 1,
            "fetched_at": at("06-30 06:05"),
            "http_status": 200,
        }
        return defaults | (row if isinstance(row, dict) else {"body": row})

    return make_df(
        spark,
        schemas.RESPONSES_SCHEMA,
        *(apply_defaults(doc_id, row) for doc_id, row in enumerate(rows, 1)),
    )


def make_history_documents(spark: SparkSession, *bodies: str) -> DataFrame:
    """Build a DataFrame of history files, each with its own batch id."""
    rows = (
        (doc_id, doc_id, f"{doc_id}_init.json", body)
        for doc_id, body in enumerate(bodies, 1)
    )
    return make_df(
        spark, "doc_id BIGINT, batch_id BIGINT, file_path STRING, body STRING", *rows
    )


def cities(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, schemas.CITIES_SCHEMA, *rows)


def facts(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build current-weather facts from (id, city_id, ts, temp) tuples."""
    records = (
        {
            "id": id_,
            "city_id": city_id,
            "ts": ts and at(ts),
            "payload": {"main": {"temp": temp}},
        }
        | {"source": schemas.LIVE_SOURCE, "kind": schemas.CURRENT}
        for id_, city_id, ts, temp in rows
    )
    return make_df(spark, schemas.FACTS_SCHEMA, *records).drop("obs_date")
