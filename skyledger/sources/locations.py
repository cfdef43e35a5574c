"""Lists of locations to collect the weather for."""

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, pandas_udf, posexplode

from skyledger.schemas import LOCATIONS_SCHEMA


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of locations, or a manually maintained YAML list of `name`, `lat` and `lon`.

    YAML requires the optional PyYAML package on the executors.
    """
    if not path.endswith((".yaml", ".yml")):
        return spark.read.schema(LOCATIONS_SCHEMA).parquet(path)
    json_text = pandas_udf(_yaml_to_json, "string")("value")
    entries = from_json(
        json_text,
        "ARRAY<STRUCT<name: STRING, lat: STRING, lon: STRING>>",
        {"mode": "FAILFAST"},
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(posexplode(entries).alias("position", "entry"))
        .select(
            (col("position") + 1).cast("long").alias("location_id"),
            lit(1).cast("long").alias("list_id"),
            "entry.name",
            col("entry.lat").try_cast("double").alias("lat"),
            col("entry.lon").try_cast("double").alias("lon"),
        )
    )


def _yaml_to_json(texts: pd.Series) -> pd.Series:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError("reading a YAML list of locations needs PyYAML") from error
    # BaseLoader keeps every scalar as a string, so a town called No is not parsed as a boolean.
    return texts.map(lambda text: json.dumps(yaml.load(text, yaml.BaseLoader) or []))
