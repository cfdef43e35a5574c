"""Batch report generation from a language model checkpoint."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    lit,
    replace,
    rint,
)

from skyledger.functions.text import format_template
from skyledger.operators.partitions import repartition_by_key
from skyledger.reports.decoder import UNKNOWN, Decoder
from skyledger.scratch import materialize

_METRIC_COLUMNS = ["temp_min", "temp_max", "wind_max", "humidity_mean"]
_PROMPT_BATCH_SIZE = 96


def load_best_checkpoint(checkpoints: DataFrame) -> Decoder:
    """Load the checkpoint with the lowest `val_loss`, preferring the latest on ties. Null losses rank last."""
    loss = coalesce("val_loss", lit(float("nan")))
    best = (
        checkpoints.orderBy(loss, desc("checkpoint_id")).select("checkpoint_id").first()
    )
    if best is None:
        raise ValueError("there is no saved checkpoint")
    checkpoint = checkpoints.filter(col("checkpoint_id") == best.checkpoint_id).first()
    tensors = {
        tensor.name: np.array(tensor.weights, np.float64).reshape(tensor.shape)
        for tensor in checkpoint.tensors
    }
    return Decoder(checkpoint.vocabulary, tensors)


def write_with_model(
    daily_metrics: DataFrame, model: Decoder, languages: Sequence[str]
) -> DataFrame:
    """Generate `written_text` in each language for each row from `compute_daily_metrics`.

    Prompts use rounded metrics and omit the city name, so many rows share a prompt. Repartitioning
    co-locates those rows, and inference runs once per distinct prompt in each batch. Prompts, languages
    and generated text are added after the shuffle, and the city name is substituted last.
    """
    rounded_metrics = (rint(name).cast("long").alias(name) for name in _METRIC_COLUMNS)
    features = materialize(
        daily_metrics.select(
            "city_id", "report_date", "name", "top_description", *rounded_metrics
        )
    )
    feature_columns = ["top_description", *_METRIC_COLUMNS]
    feature_tokens = (
        coalesce(col(column).cast("string"), lit(UNKNOWN)) for column in feature_columns
    )
    prompt = array(
        format_template("<{}>", col("lang")), *feature_tokens, lit("<report>")
    ).alias("prompt")
    features_by_lang = repartition_by_key(features, feature_columns).withColumn(
        "lang", explode(lit(list(languages)))
    )
    model_inputs = features_by_lang.select(
        "city_id", "report_date", "lang", "name", prompt
    )

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prompts = list(map(tuple, batch["prompt"].to_numpy(zero_copy_only=False)))
            distinct_prompts = sorted(set(prompts))
            completions = {}
            for start in range(0, len(distinct_prompts), _PROMPT_BATCH_SIZE):
                prompt_batch = distinct_prompts[start : start + _PROMPT_BATCH_SIZE]
                completions.update(
                    zip(prompt_batch, model.continue_prompts(prompt_batch), strict=True)
                )
            yield batch.drop_columns("prompt").append_column(
                "text", pa.array(map(completions.get, prompts), pa.string())
            )

    generated = model_inputs.mapInArrow(
        generate, model_inputs.drop("prompt").schema.add("text", "string")
    )
    written_text = replace("text", lit("<city>"), "name").alias("written_text")
    return generated.select("city_id", "report_date", "lang", written_text)
