import random
from itertools import combinations

import pytest
import xxhash

from skyledger.llm.queries import near_duplicate_report
from skyledger.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.builders import make_df
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)


def fingerprint(text: str | None) -> int:
    doc_words = words(ascii_lower(text))
    shingles = [
        " ".join(doc_words[start : start + 3])
        for start in range(max(len(doc_words) - 2, bool(doc_words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_clusters_match_brute_force_fingerprint_comparison(spark, data_dir):
    rng = random.Random(12)
    base_texts = [generate_text(rng, 150) for _ in range(8)]
    rows = [
        (n, f"{base_texts[n % 8]} {generate_text(rng, n // 16)}") for n in range(96)
    ] + make_edge_case_rows()
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    cluster_doc_ids = {
        fp: [
            n
            for n, other_fp in doc_fingerprints
            if other_fp in components[fp] and n is not None
        ]
        for fp in fingerprints
    }
    expected = [
        (doc_id, f"{fp:016x}", min(cluster_doc_ids[fp], default=None))
        for doc_id, fp in doc_fingerprints
    ]
    assert_same_rows(
        to_sorted_rows(
            near_duplicate_report(spark, data_dir(documents=documents(spark, rows)))
        ),
        expected,
    )
    assert max(map(len, components.values())) > 3


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4, 5])
def test_linked_components_match_brute_force_hamming_search(spark, max_distance):
    rng = random.Random(13)
    unsigned_fingerprints = set()
    for _ in range(150):
        fp, width = rng.getrandbits(64), rng.choice([8, 64])
        for _ in range(4):
            fp ^= sum(
                1 << 63 - bit for bit in rng.sample(range(width), rng.randint(1, 6))
            )
            unsigned_fingerprints.add(fp)
    fingerprints = {fp - 2**63 for fp in unsigned_fingerprints}
    edges = to_sorted_rows(
        link_fingerprints(
            make_df(spark, "fingerprint BIGINT", *((v,) for v in fingerprints)),
            max_distance,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(random.Random(14), 400)
    other_text = "quite another text"
    docs = documents(
        spark,
        [
            (7, text),
            (3, f"{text.upper()}\n"),
            (5, other_text),
            (5, other_text),
            (9, None),
            (8, " "),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_rows(deduped_df) == to_sorted_rows(
        docs.filter("doc_id IN (3, 5, 8)").distinct()
    )
