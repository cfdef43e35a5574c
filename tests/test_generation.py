"""Test batch report generation against a reference decoder that recomputes the full sequence for each token."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, spark_partition_id

from skyledger.operators import partitions
from skyledger.queries import sql, texts
from skyledger.reports.generation import write_with_model
from tests.builders import make_df
from tests.compare import assert_same_rows, to_sorted_rows, run_sql

PROMPTS_SQL = """
    SELECT city_id, obs_date, name, first(description ORDER BY uses DESC, description) FILTER (uses > 0),
        min(temp) FILTER (temp BETWEEN -90 AND 60), max(temp) FILTER (temp BETWEEN -90 AND 60),
        max(wind_speed) FILTER (wind_speed BETWEEN 0 AND 115), avg(humidity) FILTER (humidity BETWEEN 0 AND 100)
    FROM (SELECT *, count(description) OVER (PARTITION BY city_id, obs_date, description) AS uses FROM measured)
    JOIN cities USING (city_id) GROUP BY ALL"""


def generate_continuation(
    prompt: list[str | None], vocabulary: list[str], tensors: dict[str, np.ndarray]
) -> str:
    def rms_norm(values: np.ndarray) -> np.ndarray:
        return values / np.sqrt(np.mean(values**2, axis=-1, keepdims=True) + 0.00001)

    token_ids = [
        vocabulary.index(token if token in vocabulary else "<unk>") for token in prompt
    ]
    while len(token_ids) < 48:
        x = tensors["embed"][token_ids] + tensors["position"][: len(token_ids)]
        for layer in "01":
            heads = []
            for q, k, v in zip(
                *(
                    np.hsplit(rms_norm(x) @ tensors[f"{layer}.{n}"], 2)
                    for n in ("query", "key", "value")
                )
            ):
                weights = np.tril(np.exp(q @ k.T / 4))
                heads.append(weights @ v / weights.sum(axis=1, keepdims=True))
            x = x + np.hstack(heads) @ tensors[f"{layer}.out"]
            x = (
                x
                + np.maximum(0, rms_norm(x) @ tensors[f"{layer}.up"])
                @ tensors[f"{layer}.down"]
            )
        next_token_id = int(np.argmax(tensors["embed"] @ rms_norm(x[-1])))
        if vocabulary[next_token_id] == "<end>":
            break
        token_ids.append(next_token_id)
    return "".join(vocabulary[token_id] for token_id in token_ids[len(prompt) :])


def test_batch_reports_match_reference_decoding_of_best_checkpoint(spark, odd_dir):
    [checkpoint] = pq.read_table(
        f"{odd_dir}/report_models.parquet", filters=[("checkpoint_id", "=", 3)]
    ).to_pylist()
    tensors = {
        tensor["name"]: np.reshape(tensor["weights"], tensor["shape"])
        for tensor in checkpoint["tensors"]
    }
    expected = []
    for city_id, day, name, description, *metrics in to_sorted_rows(
        run_sql(sql.prepend_shared_ctes(PROMPTS_SQL), odd_dir)
    ):
        for lang in ("en", "ko"):
            prompt = [
                f"<{lang}>",
                description,
                *(None if m is None else str(round(m)) for m in metrics),
                "<report>",
            ]
            text = generate_continuation(prompt, checkpoint["vocabulary"], tensors)
            expected.append((city_id, day, lang, text.replace("<city>", name)))
    assert_same_rows(
        to_sorted_rows(texts.batch_model_reports(spark, odd_dir)), expected
    )
    assert len({text for *_, text in expected}) > 20


def test_batch_reports_do_not_shuffle_prompts_or_generated_text(spark, odd_dir):
    plan = (
        texts.batch_model_reports(spark, odd_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    after_shuffle, *before_shuffles = plan.split("Exchange hashpartitioning")
    assert len(before_shuffles) == 1 and "prompt" not in before_shuffles[0]
    assert "MapInArrow" in after_shuffle and "Generate explode" in after_shuffle


def test_generation_keeps_null_and_duplicate_rows_and_deduplicates_prompts(spark):
    prompt_count = spark.sparkContext.accumulator(0)

    class EchoModel:
        def continue_prompts(self, prompts):
            prompt_count.add(len(prompts))
            return [" ".join(["<city>", *prompt[:-1]]) for prompt in prompts]

    schema = """city_id BIGINT, report_date DATE, name STRING, top_description STRING,
        temp_min DOUBLE, temp_max DOUBLE, wind_max DOUBLE, humidity_mean DOUBLE"""
    day = date(2024, 6, 1)
    foggy_metrics = ("fog", -0.2, 2.5, None, 50.0)
    cases = [
        ((1, day, "Ash", *foggy_metrics), "Ash <{}> fog 0 2 <unk> 50"),
        ((1, day, "Ash", *foggy_metrics), "Ash <{}> fog 0 2 <unk> 50"),
        ((2, None, "Elm", "fog", 0.4, 1.5, None, 49.9), "Elm <{}> fog 0 2 <unk> 50"),
        ((3, day, None, *foggy_metrics), None),
        ((None, day, "Oak", *[None] * 5), "Oak <{}> <unk> <unk> <unk> <unk> <unk>"),
    ]
    daily_df = make_df(spark, schema, *(row for row, _ in cases))
    languages = ["en", "ko"]
    assert_same_rows(
        to_sorted_rows(write_with_model(daily_df, EchoModel(), languages)),
        [
            (*row[:2], lang, text and text.format(lang))
            for row, text in cases
            for lang in languages
        ],
    )
    assert prompt_count.value == 4
    assert write_with_model(daily_df.limit(0), EchoModel(), languages).isEmpty()


def test_repartition_by_key_splits_hot_key_and_colocates_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2000)
    skewed_df = spark.range(20_000).withColumn(
        "key", expr("if(id < 8000, NULL, id % 1000)")
    )
    result_pdf = (
        partitions.repartition_by_key(skewed_df, ["key"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(result_pdf.id) == list(range(20_000))
    assert result_pdf.task.value_counts().max() <= 3000
    assert (result_pdf.groupby("key").task.nunique() == 1).mean() >= 0.99
