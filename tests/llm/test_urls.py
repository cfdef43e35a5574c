"""Tests for URL filtering and block rule mining. All URLs are fictitious."""

import random
from itertools import combinations

from skyledger.llm.queries import url_report
from skyledger.llm.urls import (
    MiningConfig,
    classify_urls,
    mine_block_rules,
    build_url_list,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, to_sorted_rows

EXPECTED_URL_MATCHES = {
    "https://WWW.Example.org/es/1?a#b": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
    "x://com/de/\n1": ("com", "/de/\n1", "com/de/", "block"),
    "http://É.example.com/fr/#/de/": ("É.example.com", "/fr/", "com/fr/", "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
    f"http://{'a.' * 20_000}com/de/": (
        f"{'a.' * 20_000}com",
        "/de/",
        "com/de/",
        "block",
    ),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark, data_dir):
    rows = [*enumerate(EXPECTED_URL_MATCHES), *2 * [(None, "http://example.org/en/17")]]
    pages_df = make_df(spark, "page_id BIGINT, url STRING", *rows).selectExpr(
        "*", "1 AS host", "2 AS row", "3 AS rule"
    )
    labels_df = make_df(
        spark,
        "doc_id BIGINT, quality INT, toxic INT",
        (0, None, None),
        (1, 0, None),
        (13, 1, 1),
    )
    report = url_report(spark, data_dir(pages=pages_df, labels=labels_df))
    assert_same_rows(
        to_sorted_rows(report, *report.columns[:5]),
        [(page_id, *EXPECTED_URL_MATCHES[url]) for page_id, url in rows],
    )


def test_mined_rules_match_brute_force_and_block_unseen_pages(spark):
    rng, examples = random.Random(8), []
    for _ in range(400):
        host = rng.choice(["news", "shop", "blog"])
        path = rng.choice(["win", "art"])
        query = rng.choice("uvw")
        unwanted = rng.random() < (
            0.95
            if (host, path) == ("shop", "win") or (host, query) == ("blog", "u")
            else 0.1
        )
        tokens = sorted([f"host:{host}", "host:test", f"path:{path}", f"query:{query}"])
        examples.append((f"http://{host}.test/{path}?{query}", unwanted, tokens))
    expected = []
    for rule in {
        rule
        for *_, tokens in examples
        for size in range(1, 5)
        for rule in combinations(tokens, size)
    }:
        labels = [
            unwanted for _, unwanted, tokens in examples if set(rule) <= set(tokens)
        ]
        if sum(labels) >= 20 and sum(labels) >= 0.7 * len(labels):
            expected.append((list(rule), sum(labels), sum(labels) / len(labels)))
    expected = [
        rule
        for rule in expected
        if not any(set(other[0]) < set(rule[0]) for other in expected)
    ]
    assert len(expected) == 2
    rows = [*(row[:2] for row in examples), (None, True), ("a://b", None)]
    labelled_df = make_df(spark, "url STRING, unwanted BOOLEAN", *rows)
    rules_df = mine_block_rules(
        labelled_df,
        build_url_list(spark, {}),
        MiningConfig(min_pages=20, min_confidence=0.7),
    )
    assert_same_rows(
        to_sorted_rows(rules_df, "antecedent", "support", "confidence"), expected
    )

    urls = [
        "http://m.SHOP.test/a/win",
        "http://shop.test/art",
        "http://win.test/shop",
        "http://ok.shop.test/win",
    ]
    pages_df = make_df(spark, "page_id BIGINT, url STRING", *enumerate(urls))
    classified_df = classify_urls(
        pages_df, build_url_list(spark, {"ok.shop.test/": "allow"}), rules_df
    )
    assert to_sorted_rows(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
        (3, "allow"),
    ]


def test_rules_mined_from_url_list_generalize_to_mirrors(spark):
    urls = [
        f"http://{host}.test/{path}" for host in ("bets", "news") for path in range(8)
    ]
    url_list = build_url_list(spark, {"bets.test/": "block", "news.test/": "allow"})
    rules_df = mine_block_rules(
        make_df(spark, "url STRING, unwanted BOOLEAN", *((url, None) for url in urls)),
        url_list,
    )
    mirrors_df = make_df(
        spark,
        "page_id BIGINT, url STRING",
        (1, "http://bets.example/9"),
        (2, "http://news.example/9"),
    )
    classified_rows = to_sorted_rows(
        classify_urls(mirrors_df, url_list, rules_df),
        "page_id",
        "verdict",
        "mined_rule",
    )
    assert classified_rows == [(1, "block", "host:bets"), (2, "allow", None)]


def mined(spark, examples: list[tuple[list[str], bool]]) -> list[tuple]:
    rows = [(f"x:///{'-'.join(words)}", unwanted) for words, unwanted in examples]
    rules_df = mine_block_rules(
        make_df(spark, "url STRING, unwanted BOOLEAN", *rows), build_url_list(spark, {})
    )
    return to_sorted_rows(rules_df, "antecedent", "support", "confidence")


def test_mined_rules_match_brute_force_for_long_urls(spark):
    rng = random.Random(12)
    slug = [f"s{n}" for n in range(11)]
    # Individually, "a" and "b" are less predictive than any slug token.
    examples = [
        (["a", "b", *rng.sample(slug, rng.choice([10, 11]))], True) for _ in range(30)
    ]
    examples += [([word, *rng.sample(slug, 5)], False) for word in "ab" * 25]
    examples += [([word], False) for word in "ab" * 40]
    pages = [
        ({f"path:{word}" for word in words}, unwanted) for words, unwanted in examples
    ]
    expected = []
    tokens = sorted(set().union(*(page_tokens for page_tokens, _ in pages)))
    for rule in (
        set(rule)
        for size in range(len(tokens))
        for rule in combinations(tokens, size + 1)
    ):
        labels = [unwanted for page_tokens, unwanted in pages if rule <= page_tokens]
        if (
            sum(labels) >= 5
            and sum(labels) / len(labels) >= 0.9
            and not any(set(r) < rule for r, *_ in expected)
        ):
            expected.append((sorted(rule), sum(labels), sum(labels) / len(labels)))
    assert (["path:a", "path:b"], 30, 1.0) in expected and max(
        len(rule) for rule, *_ in expected
    ) >= 4
    assert_same_rows(mined(spark, examples), expected)


def test_mines_many_cooccurring_tokens_without_enumerating_subsets(spark):
    slug = [f"s{n}" for n in range(40)]
    examples = 6 * [(["a", *slug], True), (slug, False), (["a"], False), (["a"], False)]
    assert_same_rows(
        mined(spark, examples), [(["path:a", f"path:{word}"], 6, 1.0) for word in slug]
    )
