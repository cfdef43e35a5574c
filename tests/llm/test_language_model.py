import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from skyledger.llm.log_bilinear import LogBilinear
from skyledger.llm.queries import language_model_report
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)


def tokens(text: str | None) -> list[str | None]:
    return [*words(ascii_lower(text)), None]


def compute_unigram_stats(text: str | None, counts: Counter) -> tuple[int, int, float]:
    doc_tokens = tokens(text)
    total = counts.total() + len(counts) + 1
    return (
        len(doc_tokens),
        sum(counts[t] > 0 for t in doc_tokens),
        sum(math.log10((counts[t] + 1) / total) for t in doc_tokens),
    )


def test_report_excludes_held_out_fold_from_training(spark, data_dir):
    rng = random.Random(9)
    rows = [(n, generate_text(rng, n)) for n in range(60)] + make_edge_case_rows()
    held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in rows
    }
    counts = Counter(
        token for doc_id, text in rows if not held_out[doc_id] for token in tokens(text)
    )
    report = language_model_report(
        spark, data_dir(documents=documents(spark, rows))
    ).toArrow()
    assert_same_rows(
        to_sorted_rows(
            report,
            "doc_id",
            "held_out",
            "train_tokens",
            "n_tokens",
            "n_known",
            "base_score",
        ),
        [
            (
                doc_id,
                held_out[doc_id],
                counts.total(),
                *compute_unigram_stats(text, counts),
            )
            for doc_id, text in rows
        ],
    )
    assert all(-math.inf < score < 0 for score in report["score"].to_pylist())


def test_model_learns_word_order_and_counts_are_independent_of_broadcast_limit(spark):
    rng = random.Random(10)

    def generate_random_walk() -> list[str]:
        return [
            f"w{position % 30}" for position in np.cumsum(rng.choices([1, 2], k=100))
        ] + [f"r{rng.randrange(200)}"]

    train_rows = [(n, " ".join(generate_random_walk())) for n in range(600)]
    model = train_language_model(
        documents(spark, train_rows),
        TrainingConfig(vocabulary=34, frequent_words=60, batch=128),
    )
    test_words = generate_random_walk()
    rows = [
        (0, " ".join(test_words)),
        (1, " ".join(rng.sample(test_words, len(test_words)))),
        (2, "r1 r2 r3 never"),
    ]
    scored_rows = to_sorted_rows(score_documents(documents(spark, rows), model))
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert_same_rows(
        [row[:4] for row in scored_rows],
        [(n, *compute_unigram_stats(text, counts)) for n, text in rows],
    )
    (*_, base_score, ordered_score), (*_, shuffled_score), _ = scored_rows
    assert shuffled_score < base_score < 2 * ordered_score


def test_rare_word_probabilities_sum_to_oov_bucket_probability(spark):
    rare_words = [f"r{n}" for n in range(20)]
    model = train_language_model(
        documents(spark, [(0, "a a a r0"), (1, " ".join(rare_words))]),
        TrainingConfig(vocabulary=3),
    )
    scores = to_sorted_rows(
        score_documents(
            documents(spark, list(enumerate([*rare_words, "never"]))), model
        ),
        "score",
    )
    oov_eos_log_prob = model.network.log_probabilities(
        np.array([[0, 1], [0, 0]]), np.array([1, 0])
    ).sum()
    assert sum(10**score for (score,) in scores) == pytest.approx(
        math.exp(oov_eos_log_prob), rel=1e-5
    )


def test_distinguishes_oov_words_as_context_and_target(spark):
    rng = random.Random(11)
    phrases = ["the the the red apple", "the the the blue sky"]
    train_rows = [(n, " ".join(rng.choices(phrases, k=6))) for n in range(100)]
    model = train_language_model(
        documents(spark, train_rows).coalesce(1), TrainingConfig(vocabulary=3, batch=32)
    )
    rows = list(
        enumerate(
            f"the the the {pair}"
            for pair in ["red apple", "blue apple", "red sky", "apple red"]
        )
    )
    (_, seen_score), *swapped_rows = sorted(
        to_sorted_rows(
            score_documents(documents(spark, rows), model), "doc_id", "score"
        )
    )
    assert all(score < seen_score - 0.3 for _, score in swapped_rows)


def test_probability_mass_is_preserved_across_multiple_oov_buckets(spark):
    rare_words = [f"r{n}" for n in range(100)]
    model = train_language_model(
        documents(spark, [(0, " ".join(rare_words + rare_words[:40]))]),
        TrainingConfig(2, frequent_words=50),
    )
    unseen_words = [f"never{n}" for n in range(100)]
    unseen_by_bucket = dict(
        zip(
            model.vocabulary.ids(pa.array(unseen_words), np.ones(100, int)),
            unseen_words,
        )
    )
    assert len(unseen_by_bucket) == len(model.vocabulary.stand_ins) > 1
    scores = to_sorted_rows(
        score_documents(
            documents(
                spark, list(enumerate([*rare_words, *unseen_by_bucket.values()]))
            ),
            model,
        ),
        "score",
    )
    oov_eos_log_probs = [
        model.network.log_probabilities(
            np.array([[0, n], [0, 0]]), np.array([n, 0])
        ).sum()
        for n in unseen_by_bucket
    ]
    assert sum(10**score for (score,) in scores) == pytest.approx(
        np.exp(oov_eos_log_probs).sum(), rel=1e-5
    )


def test_probabilities_sum_to_one_for_any_context():
    rng = np.random.default_rng(0)
    network = LogBilinear(rng.integers(1, 99, 53), dimension=6, context=2, seed=0)
    network.restore(rng.normal(size=len(network.state())))
    for context in rng.integers(0, 53, (5, 2, 1)):
        assert np.exp(
            network.log_probabilities(context.repeat(53, 1), np.arange(53))
        ).sum() == pytest.approx(1, 1e-4)
