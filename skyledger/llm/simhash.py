"""Near-duplicate detection using SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints within an even Hamming distance 2r have a midpoint within r bits of both. Each
fingerprint therefore emits all variants within r bits, and those that share a variant are compared.
For an odd distance, variants are emitted once per 16-bit block of the fingerprint with that block
masked out, so one of the four masks covers the extra bit. At distance 3 this produces 196 variants,
compared with 2,081 if the radius were rounded up.
"""

import math
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from skyledger.llm.batches import (
    PACKED_SCHEMA,
    Batches,
    to_utf8_bytes,
    mix64,
    pack_records,
    split_batches,
    unpack_records,
)
from skyledger.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    key_columns,
    temp_column_name,
)
from skyledger.operators.components import connected_components
from skyledger.operators.keyed import join_skewed
from skyledger.scratch import materialize, workspace

_VARIANT_DTYPE = np.dtype([("fingerprint", "<u8"), ("change", "<u2")])
_VARIANTS_PER_SHARD = 1_000_000
_SHINGLES_PER_BATCH = 1 << 15


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (the lowest id in its group).

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and groups are the
    connected components. A text with fewer than `shingle` words is a single shingle. Texts that are null
    or have no words get fingerprint 0, so they form one group. `component_id` is null only if every id in
    the group is null. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    return _assign_duplicate_groups(docs, shingle, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unmodified row per group: the document with the lowest id, deduplicated if it appears more than once."""
    canonical_df = _assign_duplicate_groups(docs, shingle, max_distance).filter(
        struct(*DOC_KEY) == col("leader")
    )
    counts_df = materialize(canonical_df.groupBy(*DOC_KEY).count())
    keep_col = temp_column_name()
    filtered_df = (
        annotate_documents(docs, counts_df, lambda match: {keep_col: match.isNotNull()})
        .filter(col(keep_col))
        .drop(keep_col)
    )
    return (
        filtered_df
        if counts_df.filter("count > 1").isEmpty()
        else filtered_df.dropDuplicates(["doc_id", "text"])
    )


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute the SimHash of ASCII-lowercased text: the bits set in more than half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def link_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct fingerprints, with the same connectivity as all pairs within `max_distance`.

    Each task returns only a spanning forest of its verified pairs, so a dense group produces no more
    edges per task than it has members.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("ball hashing suits distances from 0 to 6")
    flips, masks = _build_variant_masks(max_distance)
    n_shards = max(
        1, math.ceil(fingerprints_df.count() * len(flips) / _VARIANTS_PER_SHARD)
    )
    chunk_size = max(1, _VARIANTS_PER_SHARD // 2 // len(flips))

    def compute_keys(variants: np.ndarray) -> np.ndarray:
        return (variants["fingerprint"] ^ flips[variants["change"]]) & masks[
            variants["change"]
        ]

    def emit_variants(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                fingerprints = (
                    batch["fingerprint"][start : start + chunk_size]
                    .to_numpy()
                    .view(np.uint64)
                )
                variants = np.empty((len(fingerprints), len(flips)), _VARIANT_DTYPE)
                variants["fingerprint"], variants["change"] = fingerprints[
                    :, None
                ], np.arange(len(flips))
                yield pack_records(
                    variants.ravel(), mix64(compute_keys(variants.ravel())) % n_shards
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        variants = unpack_records(shard, _VARIANT_DTYPE)
        members, roots = _build_spanning_forest(
            compute_keys(variants), variants["fingerprint"], max_distance
        )
        return pa.table(
            {"member": members.view(np.int64), "root": roots.view(np.int64)}
        )

    partitioned_df = fingerprints_df.select("fingerprint").repartition(
        n_shards, "fingerprint"
    )
    packed_df = partitioned_df.mapInArrow(emit_variants, PACKED_SCHEMA).repartition(
        n_shards, "shard"
    )
    return packed_df.groupBy("shard").applyInArrow(
        find_shard_edges, "member bigint, root bigint"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    """Return each row's `DOC_KEY` and `fingerprint`, with the lowest id and lowest key (`leader`) in its group."""
    fingerprints_df = materialize(
        docs.select(*key_columns(), _compute_fingerprints(shingle).alias("fingerprint"))
    )
    with workspace(docs.sparkSession) as persist:
        min_aggs = [
            F.min("doc_id").alias("component_id"),
            F.min(struct(*DOC_KEY)).alias("leader"),
        ]
        distinct_df = persist(fingerprints_df.groupBy("fingerprint").agg(*min_aggs))
        roots_df = connected_components(
            link_fingerprints(distinct_df, max_distance)
        ).toDF("fingerprint", "root")
        members_df = persist(
            distinct_df.join(roots_df, "fingerprint", "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        groups_df = members_df.groupBy("root").agg(
            *(F.min(name).alias(name) for name in ("component_id", "leader"))
        )
        labels_df = materialize(
            join_skewed(
                members_df.select("fingerprint", "root"), groups_df, ["root"]
            ).drop("root")
        )
    return join_skewed(fingerprints_df, labels_df, ["fingerprint"])


def _compute_fingerprints(shingle: int) -> Column:
    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            [
                fingerprint(text, shingle)
                for batch in batches
                for text in to_utf8_bytes(batch["text"])
            ],
            pa.int64(),
        )

    return simhash("text")


def _build_variant_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each variant's XOR mask (bits to flip) and AND mask (bits to keep)."""
    radius, is_odd = divmod(max_distance, 2)
    bit_sets = [
        [1 << bit for bit in range(64) if bit // 16 != masked_block]
        for masked_block in (range(4) if is_odd else [None])
    ]
    flip_counts = range(radius + 1)
    mask_pairs = [
        (sum(flipped), sum(bits))
        for bits in bit_sets
        for n_flips in flip_counts
        for flipped in combinations(bits, n_flips)
    ]
    flips, masks = np.array(mask_pairs, np.uint64).T
    return flips.copy(), masks.copy()


def _build_spanning_forest(
    variant_keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints within `max_distance` that share a variant key, and return non-root members and their roots."""
    order = np.argsort(variant_keys)
    equals_next = np.diff(variant_keys[order]) == 0
    collision_indices = order[
        np.append(equals_next, False) | np.append(False, equals_next)
    ]
    variant_keys = variant_keys[collision_indices]
    fingerprints = fingerprints[collision_indices]
    members, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(members))
    indices = np.arange(len(variant_keys))
    for offset in count(1):
        indices = indices[indices >= offset]
        indices = indices[variant_keys[indices] == variant_keys[indices - offset]]
        if not len(indices):
            break
        match_indices = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices - offset])
            <= max_distance
        ]
        _union_trees(roots, nodes[match_indices], nodes[match_indices - offset])
    is_non_root = roots != np.arange(len(members))
    return members[is_non_root], members[roots[is_non_root]]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each node pair in place. Already connected pairs, such as repeats, are skipped."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
