import random
from hashlib import sha256

from skyledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    mark_contamination,
)
from skyledger.llm.queries import CONTAMINATION_SQL, contamination_report
from tests.builders import make_df
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.llm.corpora import documents, make_edge_case_rows, tokenize

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def find_ngram_overlap(
    text: str | None, items: list[tuple], ngram_size: int = 10, may_differ: int = 0
) -> tuple[set, set]:
    doc_tokens = tokenize(text)
    positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        length = min(ngram_size, len(item_tokens))
        for ngram in {
            tuple(item_tokens[i : i + length])
            for i in range(len(item_tokens) - length + 1)
            if item_tokens
        }:
            for start in (
                range(len(doc_tokens) - length + 1)
                if set(ngram) & set(doc_tokens)
                else []
            ):
                if (
                    sum(map(str.__ne__, ngram, doc_tokens[start : start + length]))
                    <= may_differ
                ):
                    positions.update(range(start, start + length))
                    item_ids.add(item_id)
    return positions, item_ids - {None}


def test_report_matches_brute_force_ngram_search(spark, data_dir):
    rng = random.Random(5)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAÉ") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(n, make_text(n)) for n in (5, 7, 9, 10, 11, 16, 25)]
    items += [
        (100, "ONE"),
        (2, "two words"),
        (2, "two words"),
        (3, None),
        (4, "?!"),
        (None, "words"),
    ]
    items += [(30, items[3][1])]
    rows = [
        (n, make_text(rng.randrange(30))) for n in range(120)
    ] + make_edge_case_rows()
    expected = []
    for doc_id, text in rows:
        positions, item_ids = find_ngram_overlap(text, items)
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(tokenize(text)),
                len(positions),
                len(item_ids),
                digest,
                bool(positions),
            )
        )
    input_dir = data_dir(
        documents=documents(spark, rows), benchmark=make_df(spark, ITEMS_SCHEMA, *items)
    )
    assert_same_rows(to_sorted_rows(contamination_report(spark, input_dir)), expected)
    assert 30 < sum(row[-1] for row in expected) < 110


def test_report_matches_reference_sql(spark, sample_dir):
    report = contamination_report(spark, sample_dir)
    expected = run_sql(CONTAMINATION_SQL, sample_dir)
    assert report.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(to_sorted_rows(report), to_sorted_rows(expected))


def test_partial_containment_with_benchmark_over_broadcast_limit(spark):
    rng = random.Random(6)
    items = [(n, " ".join(rng.choices("abc", k=12))) for n in range(4)]
    rows = [(n, " ".join(rng.choices("abc", k=20))) for n in range(80)]
    config = MatchConfig(shingle=1, containment=0.8, max_broadcast=2)
    marked_df = mark_contamination(
        documents(spark, rows), make_df(spark, ITEMS_SCHEMA, *items), config
    )
    expected = [
        (doc_id, *map(sorted, find_ngram_overlap(text, items, may_differ=2)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        to_sorted_rows(marked_df, "doc_id", "hit_words", "item_ids"), expected
    )
    assert 10 < sum(bool(positions) for _, positions, _ in expected) < 70


def test_empty_benchmark_leaves_rows_unchanged(spark):
    docs = documents(spark, make_edge_case_rows())
    assert to_sorted_rows(
        drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA))
    ) == to_sorted_rows(docs)
