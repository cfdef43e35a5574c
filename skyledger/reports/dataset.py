"""Text pairs for training a report writer, split into train, val and test sets."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    isnotnull,
    lit,
    md5,
    substring,
    when,
)

from skyledger import files
from skyledger.functions.text import format_fixed_point, format_template
from skyledger.functions.times import iso_timestamp, parse_iso_timestamp, utc_date
from skyledger.operators.flatten import current_rows
from skyledger.operators.keyed import get_first_per_key
from skyledger.schemas import PLACE_KEY, READING_COLUMNS

SPLIT_PERCENTAGES = {"train": 80, "val": 10, "test": 10}

_DATASET_SCHEMA = """name STRING, country STRING, ts STRING, doc_id BIGINT, temp DOUBLE, feels_like DOUBLE, humidity INT,
    wind_speed DOUBLE, description STRING, input_text STRING, target_text STRING, split STRING"""


def filter_describable(df: DataFrame) -> DataFrame:
    """Keep the staged rows that have all fields required to build the training text."""
    return df.filter(
        isnotnull("name")
        & isnotnull("ts")
        & isnotnull("temp")
        & isnotnull("description")
    )


def with_training_texts(df: DataFrame) -> DataFrame:
    """Add `input_text` and `target_text` to rows from `filter_describable`. Null readings are omitted from both."""
    fields = {
        "name": col("name"),
        "date": utc_date("ts"),
        **{name: col(name) for name in READING_COLUMNS},
    }
    input_text = concat_ws(
        " | ",
        *(format_template(f"{label}: {{}}", value) for label, value in fields.items()),
    )
    target_text = concat_ws(
        "",
        format_template(
            "The weather in {} is {} at {} °C",
            col("name"),
            col("description"),
            format_fixed_point(col("temp"), 1),
        ),
        format_template(
            ", feeling like {} °C", format_fixed_point(col("feels_like"), 1)
        ),
        format_template(", with {}% humidity", col("humidity")),
        format_template(
            ", and the wind blows at {} m/s", format_fixed_point(col("wind_speed"), 1)
        ),
        lit("."),
    )
    return df.withColumns({"input_text": input_text, "target_text": target_text})


def assign_split(
    seed: int = 42, weights: Mapping[str, float] = SPLIT_PERCENTAGES
) -> Column:
    """Assign each staged row to a dataset split using a deterministic hash.

    Only the seed, place and UTC date are hashed, so near-duplicate observations from the same day
    cannot leak across splits, and adding data never reassigns an existing example.
    """
    key = concat_ws(
        "|",
        lit(str(seed)),
        "name",
        coalesce("country", lit("")),
        utc_date("ts").cast("string"),
    )
    scaled_hash = (
        conv(substring(md5(key), 1, 8), 16, 10).cast("long")
        * sum(weights.values())
        / 2**32
    )
    return coalesce(
        *(
            when(scaled_hash < upper_bound, name)
            for name, upper_bound in zip(weights, accumulate(weights.values()))
        )
    )


def write_dataset(documents: DataFrame, folder: str, seed: int = 42) -> None:
    """Write one example per place and timestamp as JSON Lines under `examples/split=<split>`, in overwrite mode."""
    valid_rows = filter_describable(current_rows(documents)).select(
        *PLACE_KEY, "ts", "doc_id", *READING_COLUMNS
    )
    examples = with_training_texts(
        get_first_per_key(valid_rows, [*PLACE_KEY, "ts"], ["doc_id"])
    ).withColumn("split", assign_split(seed))
    path = files.reserve_output_path(
        documents.sparkSession, folder, "examples", "text pairs as JSON lines"
    )
    writer = examples.withColumn("ts", iso_timestamp("ts")).write.partitionBy("split")
    writer.option("partitionOverwriteMode", "static").json(
        path, mode="overwrite", encoding="UTF-8"
    )


def read_dataset(spark: SparkSession, folder: str) -> DataFrame:
    examples = spark.read.json(f"{folder}/examples", _DATASET_SCHEMA, mode="FAILFAST")
    return examples.withColumn("ts", parse_iso_timestamp(col("ts")))
