import random
from fractions import Fraction

import pytest

from skyledger.llm import line_dedup
from skyledger.llm.line_dedup import remove_similar_lines
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpora import ascii_lower, documents, make_edge_case_rows, words


def deduplicate_lines_brute_force(rows: list[tuple], threshold: float) -> list[tuple]:
    min_jaccard = Fraction(str(threshold))
    seen_word_sets = []
    results = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed = (text or "").split("\n"), []
        for line_index, word_set in enumerate(
            set(words(ascii_lower(line))) for line in lines
        ):
            sizes = (
                (len(word_set & other), len(word_set) + len(other))
                for other in seen_word_sets
            )
            if word_set and any(
                overlap * min_jaccard.denominator
                >= min_jaccard.numerator * (total - overlap)
                for overlap, total in sizes
            ):
                removed.append(line_index)
            seen_word_sets.append(word_set)
        deduped_text = text and "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results[doc_id, text] = (doc_id, deduped_text, removed)
    return [results[row] for row in rows]


def make_near_duplicate_lines(rng: random.Random) -> list[str]:
    """Generate lines of varied length with variants above and below each threshold, plus short lines from a small vocabulary."""
    lines = [
        " ".join(rng.choices("abcdefghIJ", k=rng.randrange(12))) for _ in range(250)
    ]
    for size in [4, 5, 9, 10, 20, 58, 64, 70, 150, 170, 380, 420, 880, 1000]:
        base_words = [
            f"word{word_id}" * (1 + word_id % 3)
            for word_id in rng.sample(range(2000), size)
        ]
        for _ in range(12):
            sampled_words = rng.sample(base_words, size - rng.randint(0, size // 5 + 1))
            lines.append(
                " ".join(
                    sampled_words
                    + [
                        f"new{rng.randrange(99)}"
                        for _ in range(rng.randint(0, size // 12 + 1))
                    ]
                )
            )
    return rng.sample(lines, len(lines))


@pytest.mark.parametrize(
    ("threshold", "chunk_size"), [(0.8, 2048), (0.8, 3), (0.55, 16), (1.0, 2048)]
)
def test_line_dedup_matches_brute_force(spark, threshold, chunk_size):
    lines = make_near_duplicate_lines(random.Random(11))
    rows = [(n, "\n".join(lines[n::90])) for n in range(90)] + make_edge_case_rows()
    docs = documents(spark, rows)
    deduped_df = remove_similar_lines(docs, threshold, chunk_size)
    assert deduped_df.columns == [*docs.columns, "removed_lines"]
    assert_same_rows(
        to_sorted_rows(deduped_df, "doc_id", "text", "removed_lines"),
        deduplicate_lines_brute_force(rows, threshold),
    )


@pytest.mark.parametrize("chunk_size", [100, 65_536])
def test_deduplicates_large_cluster_without_verifying_all_pairs(
    spark, monkeypatch, chunk_size
):
    pair_counts = []
    original_verify = line_dedup._Join.verified

    def count_and_verify(join, pairs, texts):
        pair_counts.append(pairs.dropna().count())
        return original_verify(join, pairs, texts)

    monkeypatch.setattr(line_dedup._Join, "verified", count_and_verify)
    common_prefix = " ".join(f"w{word_id}" for word_id in range(30))
    docs = documents(spark, [(n, f"{common_prefix} own{n}") for n in range(5000)])
    deduped_df = remove_similar_lines(docs, chunk_size=chunk_size)
    assert to_sorted_rows(deduped_df.filter("text != ''"), "doc_id") == [(0,)]
    assert sum(pair_counts) < 2 * 5000
