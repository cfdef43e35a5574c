import re
from collections import Counter, defaultdict
from datetime import date
from itertools import product
from pathlib import Path
from statistics import fmean
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, replace

from skyledger.operators import partitions
from skyledger.queries import texts
from skyledger.reports import daily, dataset, scoring, writer
from skyledger.sources.tables import read_input, read_inputs
from tests.builders import STAGE_SCHEMA, at, cities, facts, make_df
from tests.compare import assert_same_rows, to_sorted_rows, run_sql

HOLDOUT_START_DATE = date(2024, 6, 15)


def words(text: str | None) -> list[str]:
    return [
        word.lower()
        for word in "".join(
            c if c.isalpha() or c.isdecimal() else " " for c in text or ""
        ).split()
    ]


def reference_lcs_length(left: list[str], right: list[str]) -> int:
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for index, right_token in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_token == right_token
                else max(row[-1], prev_row[index + 1])
            )
    return row[-1]


def unigram_f1(candidate: str, reference: str) -> float:
    candidate_counts = Counter(words(candidate))
    reference_counts = Counter(words(reference))
    return (
        2
        * (candidate_counts & reference_counts).total()
        / (candidate_counts.total() + reference_counts.total() or 1)
    )


@settings(database=None)
@given(
    st.lists(st.sampled_from("abc"), max_size=30),
    st.lists(st.sampled_from("abcd"), max_size=30),
    st.integers(1, 40),
)
def test_lcs_length_matches_reference_for_any_stripe_size(left, right, stripe_size):
    with patch.object(scoring, "_STRIPE_TOKENS", stripe_size):
        assert scoring.common_subsequence_length(left, right) == reference_lcs_length(
            left, right
        )


def test_rouge_n_clips_repeated_ngrams_without_grouping_by_ngram(spark):
    samples = [None, "a", "a a a", "A b, a B a", "b a b a a c", "c a b " * 700]
    pairs = [
        (pair_id, *pair) for pair_id, pair in enumerate(product(samples, repeat=2))
    ]
    pairs_df = make_df(
        spark, "id INT, candidate_text STRING, report_text STRING", *pairs, pairs[-2]
    )

    def reference_rouge_n(
        candidate: str | None, reference: str | None, size: int
    ) -> list[float]:
        candidate_ngrams, reference_ngrams = (
            Counter(zip(*(words(text)[offset:] for offset in range(size))))
            for text in (candidate, reference)
        )
        denominators = (
            candidate_ngrams.total(),
            reference_ngrams.total(),
            (candidate_ngrams.total() + reference_ngrams.total()) / 2,
        )
        return [
            (candidate_ngrams & reference_ngrams).total() / (denominator or 1)
            for denominator in denominators
        ]

    scores_df = scoring.rouge_n(pairs_df, "id", sizes=(1, 2, 3))
    expected = [
        (n, *(score for size in (1, 2, 3) for score in reference_rouge_n(*pair, size)))
        for n, *pair in pairs
    ]
    assert_same_rows(to_sorted_rows(scores_df), expected)
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[([^]]*)\]",
        scores_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert grouping_keys and all(
        re.fullmatch(r"id#\d+", keys) for keys in grouping_keys
    )


def test_model_ranking_matches_reference_rouge_l(spark, odd_dir):
    latest_candidates_sql = """SELECT lang, model_name, candidate_text, report_text FROM report_candidates JOIN report_targets
        USING (report_id)
        QUALIFY row_number() OVER (PARTITION BY model_name, report_id ORDER BY candidate_id DESC) = 1"""
    scores = defaultdict(lambda: defaultdict(list))
    for lang, model, *pair in to_sorted_rows(run_sql(latest_candidates_sql, odd_dir)):
        candidate, reference = map(words, pair)
        scores[lang][model].append(
            2
            * reference_lcs_length(candidate, reference)
            / (len(candidate) + len(reference) or 1)
        )
    expected = [
        (lang, model, len(model_scores[model]), fmean(model_scores[model]), rank)
        for lang, model_scores in scores.items()
        for rank, model in enumerate(
            sorted(
                model_scores,
                key=lambda model: (-fmean(model_scores[model]), model is None, model),
            ),
            1,
        )
    ]
    assert_same_rows(to_sorted_rows(texts.rank_report_models(spark, odd_dir)), expected)


def test_reports_include_available_metrics_and_omit_missing_ones(spark, folder):
    facts_df = facts(
        spark,
        (1, 7, "06-01 14:00", -0.04),
        (2, 7, "06-01 14:30", 21.26),
        (3, 7, "06-01 15:00", 999.0),
    )
    table = daily.write_reports(
        facts_df, cities(spark, (7, "Ash {}", None, None, None)), folder
    )
    assert [row.report for row in daily.look_up(table, 7, "en").collect()] == [
        "Weather in Ash {} on 2024-06-02.",
        "Weather in Ash {} on 2024-06-01. Temperatures ranged from 0.0 °C to 21.3 °C and averaged 10.6 °C.",
    ]
    korean_report = daily.look_up(table, "Ash {}", "ko").collect()[-1].report
    assert re.findall(r"\d[\d.-]*\d", korean_report) == [
        "2024-06-01",
        "0.0",
        "21.3",
        "10.6",
    ]
    with pytest.raises(ValueError, match="fr"):
        daily.write_reports(facts_df, cities(spark), folder, ["fr"])


def test_report_parallelism_scales_with_fact_count(spark, folder):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    ids = range(20 * num_partitions)
    facts_df = facts(spark, *((n, n, "06-01", 1.0) for n in ids))
    with patch.object(partitions, "ROWS_PER_TASK", 20):
        table = daily.write_reports(
            facts_df,
            cities(spark, *((n, "Ash", None, None, None) for n in ids)),
            folder,
        )
    assert table.read().count() == 2 * len(ids)
    assert len(table.read(["en"]).inputFiles()) == num_partitions


def test_training_texts_omit_missing_readings(spark):
    row = {
        "name": "Ash",
        "ts": at("06-30 23:59"),
        "temp": 20.04,
        "humidity": 0,
        "description": " Fog, thick",
    }
    assert to_sorted_rows(
        dataset.with_training_texts(make_df(spark, STAGE_SCHEMA, row)),
        "input_text",
        "target_text",
    ) == [
        (
            "name: Ash | date: 2024-06-30 | temp: 20.04 | humidity: 0 | description:  Fog, thick",
            "The weather in Ash is  Fog, thick at 20.0 °C, with 0% humidity.",
        )
    ]


def test_dataset_splits_are_grouped_by_city_day_proportional_and_stable(
    spark, sample_dir, folder
):
    documents_df = read_input(spark, sample_dir, "current_docs")

    def get_split_assignments(df, seed: int = 42) -> set[tuple]:
        dataset.write_dataset(df, folder, seed)
        examples = to_sorted_rows(
            dataset.read_dataset(spark, folder), "name", "country", "ts", "split"
        )
        return {
            ((name, country, ts.date()), split) for name, country, ts, split in examples
        }

    earlier = get_split_assignments(
        documents_df.filter(documents_df.fetched_at < at("06-27"))
    )
    reseeded = get_split_assignments(documents_df, 43)
    full = get_split_assignments(documents_df)
    assert len(dict(full)) == len(full) and earlier < full and reseeded != full
    split_sizes = Counter(split for _, split in full)
    assert all(
        abs(split_sizes[name] - len(full) * percentage / 100) <= 2 * len(full) ** 0.5
        for name, percentage in dataset.SPLIT_PERCENTAGES.items()
    )
    assert {path.name for path in Path(folder, "examples").glob("split=*")} == {
        f"split={name}" for name in split_sizes
    }


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    targets_df, facts_df, cities_df = read_inputs(
        spark, sample_dir, "report_targets", "weather_raw", "cities"
    )
    return spark.createDataFrame(
        writer.build_labelled_days(
            targets_df, daily.compute_daily_metrics(facts_df, cities_df)
        ).toArrow()
    )


def test_writer_outperforms_baseline_without_holdout_leakage(spark, labelled, folder):
    predictions = dict(
        to_sorted_rows(
            writer.train_and_evaluate(labelled, HOLDOUT_START_DATE, folder),
            "report_id",
            "written_text",
        )
    )
    reports = labelled.collect()
    holdout = [report for report in reports if report.report_date >= HOLDOUT_START_DATE]

    def compute_baseline_score(report) -> float:
        training_reports = (
            other
            for other in reports
            if other.report_date < HOLDOUT_START_DATE and other.lang == report.lang
        )
        return fmean(
            unigram_f1(
                other.report_text.replace(other.name, report.name), report.report_text
            )
            for other in training_reports
        )

    score = fmean(
        unigram_f1(predictions[report.report_id], report.report_text)
        for report in holdout
    )
    assert len(holdout) >= 100 and all(
        report.name in predictions[report.report_id] for report in holdout
    )
    assert score >= fmean(map(compute_baseline_score, holdout)) + 0.1
    assert to_sorted_rows(
        writer.runs_table(spark, folder).read(), "seed", "rouge1_f1"
    ) == [(42, pytest.approx(score))]

    masked_df = labelled.selectExpr(
        "* EXCEPT (report_text)",
        f"if(report_date < '{HOLDOUT_START_DATE}', report_text, 'x') report_text",
    )
    assert (
        dict(
            to_sorted_rows(
                writer.train_and_evaluate(masked_df, HOLDOUT_START_DATE, folder),
                "report_id",
                "written_text",
            )
        )
        == predictions
    )


def test_batch_reports_contain_city_name_and_use_target_language(spark, sample_dir):
    reports_df = texts.batch_model_reports(spark, sample_dir).join(
        read_input(spark, sample_dir, "cities"), "city_id"
    )
    assert reports_df.filter(
        "written_text IS NULL OR NOT contains(written_text, name)"
    ).isEmpty()
    korean_ratio = avg(
        replace("written_text", "name").rlike(r"\p{IsHangul}").cast("int")
    )
    assert dict(
        reports_df.groupBy("lang").agg(korean_ratio).collect()
    ) == pytest.approx({"en": 0, "ko": 1}, abs=0.1)


def test_writer_fills_placeholders_and_skips_templates_with_missing_values(
    spark, folder
):
    schema = """id INT, lang STRING, name STRING, top_description STRING, temp_max DOUBLE, temp_min DOUBLE,
        temp_mean DOUBLE, wind_max DOUBLE, humidity_mean DOUBLE, report_text STRING"""
    # Synthetic training reports.
    training_rows = [
        (
            n,
            "en",
            f"Town{n}",
            description,
            30.0 + n,
            n - 5.0,
            15.0,
            9.0,
            50.0,
            f"Town{n} saw {description}, a%s. From {n - 5} to {30 + n}.",
        )
        for n, description in enumerate(["fog", "hail", "sun"])
    ]
    model = writer.train(make_df(spark, schema, *training_rows), folder)
    daily_df = make_df(
        spark,
        schema,
        (1, "en", "Ash %d", "Sleet", 2.2, -7.0, 0.0, 1.0, 90.0, None),
        (2, "en", "Elm", None, 2.2, -0.2, 0.0, None, None, None),
        {"id": 3, "lang": "en", "name": "Oak"},
        {"id": 4, "lang": "ko", "name": "Oak"},
    )
    assert to_sorted_rows(writer.write(daily_df, model.read(), ["id"])) == [
        (1, "Ash %d saw sleet, a%s. From -7 to 2."),
        (2, "Elm: From 0 to 2."),
        (3, "Oak"),
        (4, None),
    ]
