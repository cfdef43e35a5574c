import random
import zlib

import numpy as np
from pyspark.sql.functions import lit

from skyledger.llm.language_id import (
    TrainingConfig,
    identify_languages,
    filter_by_language,
    train_language_identifier,
)
from skyledger.llm.queries import language_report, read_documents
from tests.compare import to_sorted_rows
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_rows, generate_text

FAST_TRAINING_CONFIG = TrainingConfig(max_documents=90, steps=60, batch=32)


def make_labelled_rows() -> list[tuple]:
    rng = random.Random(18)
    return [
        (n, generate_text(rng, 40, lang), lang)
        for n, lang in enumerate(rng.choices([*SYLLABLES], [20, 3, 1], k=300))
    ]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_df = read_documents(spark, sample_dir).select("doc_id", "lang")
    report = language_report(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    assert list(report.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in report.doc_id
    ]
    assert (report.lang_pred == report.lang)[
        report.held_out
    ].mean() >= 0.97 and report.score.between(0, 1).all()


def test_uses_full_text_and_marks_non_alphabetic_text_undetermined(spark):
    rng = random.Random(19)
    model = train_language_identifier(
        documents(
            spark, [*make_labelled_rows(), *make_edge_case_rows(), (0, "42", "dd")]
        ),
        FAST_TRAINING_CONFIG,
    )
    assert model.languages == tuple(SYLLABLES)
    docs = documents(
        spark,
        [
            (1, f"{generate_text(rng, 2000)} {generate_text(rng, 6000, 'cc')}"),
            (2, "12 € 😀"),
            *make_edge_case_rows(),
        ],
    )
    results = identify_languages(
        docs.withColumn("score", lit("stale")), model
    ).collect()
    assert len(results) == docs.count()
    for row in results:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    [multilingual_row] = (row for row in results if row.doc_id == 1)
    assert (
        multilingual_row.lang_pred == "cc" and 0.75 < multilingual_row.lang_share < 0.95
    )
    filtered_df = filter_by_language(docs.where("doc_id IN (1, 2, -4)"), model, ["cc"])
    assert to_sorted_rows(filtered_df) == to_sorted_rows(docs.where("doc_id = 1"))


def test_model_is_independent_of_partitioning(spark):
    docs = documents(spark, make_labelled_rows())
    model, repartitioned_model = (
        train_language_identifier(df, FAST_TRAINING_CONFIG)
        for df in (docs, docs.repartition(5))
    )
    assert all(
        np.array_equal(values, repartitioned_model.weights[name])
        for name, values in model.weights.items()
    )


def test_learns_language_with_only_duplicate_documents(spark):
    docs = documents(spark, [*make_labelled_rows(), *5000 * [(1, "zzyzx qwq", "dd")]])
    assert train_language_identifier(docs, FAST_TRAINING_CONFIG).languages == (
        *SYLLABLES,
        "dd",
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_non_alphabetic_text(
    spark,
):
    docs = documents(spark, [(1, "word"), (2, "7"), (3, None)])
    model = train_language_identifier(docs)
    assert to_sorted_rows(
        identify_languages(docs, model), "lang_pred", "score"
    ) == 3 * [("und", 0.0)]
    assert to_sorted_rows(filter_by_language(docs, model), "doc_id") == [(1,)]
