import random
from collections import Counter

from skyledger.llm.quality import (
    QualityThresholds,
    apply_quality_rules,
    remove_boilerplate,
)
from skyledger.llm.queries import quality_report
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words


def compute_quality_stats(text: str | None) -> tuple:
    doc_words = words(text)
    ngrams = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(doc_words) < 10 or 100 * len(repeated_positions) > 20 * len(doc_words)
    return (
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_stats_match_reference_implementation(spark, data_dir):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "A\n", "\n"], [9, 6, 2, 1], k=n)))
        for n in range(80)
    ]
    rows += [*make_edge_case_rows(), (99, "la " * 40_000)]
    report = quality_report(spark, data_dir(documents=documents(spark, rows)))
    assert_same_rows(
        to_sorted_rows(report, *report.columns[:7]),
        [(doc_id, *compute_quality_stats(text)) for doc_id, text in rows],
    )
    assert report.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_removes_host_boilerplate_and_rejects_documents_left_too_short(spark):
    rng = random.Random(3)
    bodies = [generate_text(rng, 20) for _ in range(9)]
    footer = "Page {} of our site: please read on, and do tell all your friends!"
    rows = [(n, f"{bodies[n]}\n{footer.format(n)}\n--", None, None) for n in range(3)]
    rows += [(3, f"{footer.upper()}\ntoo little", None, None)]
    # These count as only three documents, regardless of duplicate rows and lines.
    rows += 2 * [
        (n, f"{footer}\n{bodies[n]}\n{footer}", None, "other") for n in range(4, 7)
    ]
    docs = documents(spark, rows)
    result_df = apply_quality_rules(
        docs, limits=QualityThresholds(max_documents=3, max_repeat_percent=100)
    )
    expected = [(n, f"{bodies[n]}\n--", [1], True) for n in range(3)] + [
        (3, "too little", [0], False)
    ]
    expected += [(doc_id, text, [], True) for doc_id, text, *_ in rows[4:]]
    assert_same_rows(
        to_sorted_rows(result_df, "doc_id", "text", "removed_lines", "kept"), expected
    )
    assert result_df.columns[: len(docs.columns)] == docs.columns


def test_document_ratio_threshold_removes_boilerplate_from_small_hosts_only(spark):
    rng = random.Random(4)
    rows = [
        (n, f"Home\n{generate_text(rng, 12)}", None, "small" if n < 5 else "large")
        for n in range(10)
    ]
    rows += [(n, generate_text(rng, 12), None, "large") for n in range(10, 120)]
    cleaned_df = remove_boilerplate(documents(spark, rows))
    assert to_sorted_rows(cleaned_df.filter("size(removed_lines) > 0"), "doc_id") == [
        (n,) for n in range(5)
    ]


def test_removes_low_frequency_boilerplate_from_mid_sized_host(spark):
    rng = random.Random(5)
    headers = 11 * ["Subscribe to our letter\n"] + 10 * ["Thank you\n"] + 479 * [""]
    rows = [
        (n, header + generate_text(rng, 12), None, "mid")
        for n, header in enumerate(headers)
    ]
    cleaned_df = remove_boilerplate(documents(spark, rows)).filter(
        "size(removed_lines) > 0"
    )
    assert_same_rows(
        to_sorted_rows(cleaned_df, "doc_id", "removed_lines"),
        [(n, [0]) for n in range(11)],
    )
