import random

import pytest

from skyledger.llm.licenses import scan_licenses
from skyledger.llm.queries import license_report
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, tokenize


@pytest.mark.parametrize("threshold", [0.6, 1.0])
def test_notices_match_brute_force_template_comparison(spark, threshold):
    rng, letters = random.Random(7), "abcdefghijklmn"
    templates = {f"t{n}": [" ".join(rng.sample(letters, n))] for n in (2, 3, 5, 6, 10)}
    blocks_by_doc = [
        [
            rng.choices(letters, range(14, 0, -1), k=rng.randrange(1, 20))
            for _ in range(3)
        ]
        for _ in range(80)
    ]
    rows = [
        (n, ".\n".join(map(" ".join, blocks))) for n, blocks in enumerate(blocks_by_doc)
    ]
    expected = [
        (doc_id, block_index, label, containment)
        for doc_id, blocks in enumerate(blocks_by_doc)
        for block_index, block in enumerate(blocks)
        for label, [template] in templates.items()
        if (
            containment := len(set(block) & set(template.split()))
            / len(template.split())
        )
        >= threshold
    ]
    scanned_df = scan_licenses(documents(spark, rows), templates, {}, threshold)
    assert_same_rows(
        to_sorted_rows(scanned_df.selectExpr("doc_id", "inline(notices)")), expected
    )
    assert len(expected) > 30


def test_detects_license_phrases_and_standard_notices(spark, data_dir):
    cases = {
        "CC\nBY. x cc-by; General  Public.\nLicense": (
            3,
            0,
            5,
            "cc-by,gpl",
            "cc-by,gpl",
            0.0,
        ),
        "Hello.\nLicensed under CC BY-NC 4.0.": (
            1,
            3,
            3,
            "cc-by",
            "cc-by,cc-by-nc",
            1.0,
        ),
        "ALL RIGHTS RESERVED": (1, 0, 0, "reserved", "reserved", 1.0),
        "Released under the\nMIT License.": (0, None, None, "", "mit", 1.0),
        "Licensed under the Apache License, Version 2.0.": (
            0,
            None,
            None,
            "",
            "apache",
            1.0,
        ),
        "Under the trees at MIT.\nA license to fish; all rights": (
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
    }
    rows = [*enumerate(cases), *make_edge_case_rows()]
    expected = [
        (n, len(tokenize(text)), *cases.get(text, (0, None, None, "", "", 0.0)))
        for n, text in rows
    ]
    assert_same_rows(
        to_sorted_rows(
            license_report(spark, data_dir(documents=documents(spark, rows)))
        ),
        expected,
    )
