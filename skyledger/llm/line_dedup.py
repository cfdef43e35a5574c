"""Corpus-wide near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008).

1. Count word frequencies and summarize each line by its size, its rarest words and a bitmap of all its words.
2. Deduplicate lines with identical word sets, keeping the first occurrence.
3. Group the remaining sets by their rarest words. For each set, pick the closest earlier candidate that
   passes the filters and verify only that pair against the actual words. This resolves a cluster of
   near-duplicates without enumerating all its pairs.
4. Verify the sets that are still undecided against all their earlier candidates.

Skewed word buckets and large near-duplicate clusters are split into chunks. Step 3 compares sets within a
chunk, and step 4 compares them across chunks.
"""

import math
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from skyledger.llm import line_sets
from skyledger.llm.batches import (
    PACKED_SCHEMA,
    Batches,
    to_utf8_bytes,
    flatten,
    mix64,
    pack_records,
    concat_ranges,
    split_batches,
    sum_partition_vectors,
    unpack_records,
)
from skyledger.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    eager_shuffle_cleanup,
    key_columns,
    with_struct_fields,
)
from skyledger.llm.words import (
    has_word,
    join_lines_excluding,
    let,
    lines,
    null_to_empty_array,
    index_range,
)
from skyledger.operators.keyed import get_first_per_key, join_skewed
from skyledger.scratch import Materializer, materialize, workspace

_LINE_KEY = [*DOC_KEY, "number"]
_N_CELLS = 1 << line_sets.CELL_BITS
_POSTINGS_PER_SHARD = 400_000
_DENSE_CHUNK_SIZE = 512
_PAIR_SCHEMA = "set_id bigint, partner bigint, distance bigint"


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    chunk_size: int = 65_536,
    report_as: str = "removed_lines",
) -> DataFrame:
    """Remove near-duplicates of earlier corpus lines from `text` and list their line numbers in column `report_as`.

    Two lines are near-duplicates if the Jaccard similarity of their ASCII-lowercased word sets is at
    least `threshold`. Lines are ordered by `doc_id`, then by 0-based line number. An earlier line counts
    as a match even if it is itself removed. Lines with no words are kept, so null and empty texts are
    unchanged. `chunk_size` limits the number of sets compared per word in a task and does not
    affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with eager_shuffle_cleanup(docs.sparkSession), workspace(
        docs.sparkSession
    ) as checkpoint:
        join = _Join(threshold, chunk_size, _broadcast_frequency_levels(docs))
        sets = checkpoint(_deduplicate_word_sets(docs, join))
        retained_sets = sets.join(
            _find_near_duplicate_sets(docs, sets, join, checkpoint),
            "set_id",
            "left_anti",
        )
        retained_lines = materialize(
            retained_sets.groupBy(*DOC_KEY).agg(collect_list("number").alias("numbers"))
        )

    def drop_duplicate_lines(doc_lines: Column) -> Column:
        def build_result(removed: Column) -> Column:
            text = when(
                size(removed) > 0, join_lines_excluding(doc_lines, removed)
            ).otherwise(col("text"))
            return struct(text.alias("text"), removed.alias(report_as))

        removal_candidates = array_except(index_range(size(doc_lines)), col(report_as))
        return let(
            F.filter(
                removal_candidates, lambda line_number: has_word(doc_lines[line_number])
            ),
            build_result,
        )

    annotated = annotate_documents(
        docs,
        retained_lines,
        lambda row: {report_as: null_to_empty_array(row["numbers"])},
    )
    return with_struct_fields(annotated, let(lines("text"), drop_duplicate_lines))


def _broadcast_frequency_levels(docs: DataFrame) -> Broadcast:
    def count_words(batches: Batches) -> np.ndarray:
        counts = np.zeros(_N_CELLS, np.uint32)
        for batch in split_batches(batches):
            np.add.at(
                counts,
                line_sets.hashes_to_cells(line_sets.hash_words(batch["text"])[0]),
                np.uint32(1),
            )
        return counts

    word_counts = sum_partition_vectors(
        docs.select("text").dropna(), count_words, _N_CELLS, np.float32
    )
    return docs.sparkSession.sparkContext.broadcast(
        line_sets.quantize_frequencies(word_counts)
    )


def _deduplicate_word_sets(docs: DataFrame, join: "_Join") -> DataFrame:
    """Return the key and summary of the first line per word set, with a `set_id` that increases in corpus order."""

    def summarize(batches: Batches) -> Batches:
        return join.summarize(
            map(_extract_nonblank_lines, split_batches(batches, max_bytes=1 << 22))
        )

    keyed = docs.select(*key_columns(), "text").dropna(subset="text")
    summaries = keyed.mapInArrow(
        summarize,
        f"doc_id bigint, version bigint, number int, {line_sets.SUMMARY_SCHEMA}",
    )
    first_lines = get_first_per_key(
        summaries, ["digest", "second_digest"], _LINE_KEY
    ).drop("digest", "second_digest")
    return first_lines.orderBy(*_LINE_KEY).withColumn(
        "set_id", monotonically_increasing_id()
    )


def _extract_nonblank_lines(docs: pa.RecordBatch) -> pa.RecordBatch:
    doc_lines = pc.split_pattern(docs["text"], "\n")
    texts = doc_lines.flatten()
    counts = doc_lines.value_lengths().to_numpy()
    keys = docs.select(DOC_KEY).take(np.repeat(np.arange(len(docs)), counts))
    exploded = keys.append_column(
        "number", pa.array(concat_ranges(0, counts), pa.int32())
    ).append_column("text", texts)
    return exploded.filter(
        pc.and_not(pc.not_equal(texts, ""), pc.ascii_is_space(texts))
    )


def _find_near_duplicate_sets(
    docs: DataFrame, sets: DataFrame, join: "_Join", checkpoint: Materializer
) -> DataFrame:
    """Return the `set_id` of each set that is similar to an earlier set."""
    posting_counts = _count_postings_per_cell(sets)
    candidates = join.candidates(
        sets.withColumn("undecided", lit(True)), posting_counts
    )
    closest = min_by(
        "partner", when(col("partner").isNotNull(), struct("distance", "partner"))
    )
    may_have_match = count("distance") > 0
    active = checkpoint(
        candidates.groupBy("set_id").agg(
            closest.alias("partner"), may_have_match.alias("undecided")
        )
    )
    active = checkpoint(
        _with_line_text(sets.select("set_id", *_LINE_KEY).join(active, "set_id"), docs)
    )
    confirmed = checkpoint(join.verified(active.select("set_id", "partner"), active))

    remaining = active.join(
        confirmed.withColumn("settled", lit(True)), "set_id", "left"
    )
    undecided = (col("undecided") & col("settled").isNull()).alias("undecided")
    summaries = active.select("set_id", "text").mapInArrow(
        join.summarize, f"set_id bigint, {line_sets.SUMMARY_SCHEMA}"
    )
    remaining = checkpoint(
        summaries.join(remaining.select("set_id", undecided), "set_id")
    )
    pairs = join.candidates(
        remaining,
        posting_counts,
        _count_postings_per_cell(remaining.filter("undecided")),
    )
    return confirmed.union(
        checkpoint(join.verified(pairs.select("set_id", "partner").distinct(), active))
    )


def _count_postings_per_cell(sets: DataFrame) -> np.ndarray:
    def count_postings(batches: Batches) -> np.ndarray:
        counts = np.zeros(_N_CELLS, np.uint32)
        for batch in batches:
            np.add.at(
                counts,
                line_sets.hashes_to_cells(flatten(batch["prefix"], "<u4")[0]),
                np.uint32(1),
            )
        return counts

    return sum_partition_vectors(
        sets.select("prefix"), count_postings, _N_CELLS, np.float32
    )


def _with_line_text(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the `text` of each set's line."""
    sets_by_doc = sets.groupBy(*DOC_KEY).agg(collect_list(struct("*")).alias("sets"))
    annotated = annotate_documents(
        docs.select("doc_id", "text"), sets_by_doc, lambda row: {"sets": row["sets"]}
    )
    exploded = annotated.select("sets", lines("text").alias("lines")).select(
        "lines", explode("sets").alias("set")
    )
    return exploded.select(
        "set.*", col("lines")[col("set.number")].alias("text")
    ).dropDuplicates(["set_id"])


@dataclass(frozen=True)
class _Join:
    threshold: float
    chunk_size: int
    levels: Broadcast

    def summarize(self, batches: Batches) -> Batches:
        """Replace the `text` of each line with its summary columns."""
        for batch in split_batches(batches):
            passthrough = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(
                passthrough
                | line_sets.summarize(batch["text"], self.levels.value, self.threshold)
            )

    def candidates(
        self,
        sets: DataFrame,
        counts: np.ndarray,
        undecided_counts: np.ndarray | None = None,
    ) -> DataFrame:
        """Pair sets with earlier sets that pass the filters. Both count arrays hold the number of postings per cell.

        If `undecided_counts` is given, return all pairs for the undecided sets. Otherwise see `_find_closest_pairs`.
        """
        exhaustive = undecided_counts is not None
        n_chunks = self._parts(counts)
        n_blocks = self._parts(undecided_counts) if exhaustive else None
        n_postings = (
            counts @ n_blocks + undecided_counts @ n_chunks
            if exhaustive
            else counts.sum()
        )
        n_shards = max(1, math.ceil(n_postings / _POSTINGS_PER_SHARD))
        grid = sets.sparkSession.sparkContext.broadcast((n_chunks, n_blocks))

        def partition_postings(batches: Batches) -> Batches:
            for batch in split_batches(batches, "prefix"):
                for band, entries in line_sets.build_postings(batch, self.threshold):
                    entries = _assign_buckets(entries, *grid.value)
                    yield pack_records(
                        entries,
                        entries["bucket"].astype(np.int64)
                        % n_shards
                        * line_sets.N_BANDS
                        + band,
                    )

        def find_shard_pairs(key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
            entries = unpack_records(
                packed, line_sets.posting_dtype(key[0].as_py() % line_sets.N_BANDS)
            )
            return (_find_all_pairs if exhaustive else _find_closest_pairs)(
                entries, self.threshold
            )

        packed = sets.select(
            "set_id", "size", "undecided", "prefix", "bitmap"
        ).mapInArrow(partition_postings, PACKED_SCHEMA)
        return packed.groupBy("shard").applyInArrow(find_shard_pairs, _PAIR_SCHEMA)

    def verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the `set_id` of each pair whose lines meet the similarity threshold."""

        def filter_similar(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                text_pairs = zip(
                    to_utf8_bytes(batch["text"]), to_utf8_bytes(batch["partner_text"])
                )
                yield batch.select(["set_id"]).filter(
                    [line_sets.is_similar(*pair, self.threshold) for pair in text_pairs]
                )

        set_texts = texts.select("set_id", "text")
        with_partners = join_skewed(
            pairs.dropna(), set_texts.toDF("partner", "partner_text"), ["partner"]
        )
        return join_skewed(with_partners, set_texts, ["set_id"]).mapInArrow(
            filter_similar, "set_id bigint"
        )

    def _parts(self, posting_counts: np.ndarray) -> np.ndarray:
        n_parts = np.ceil(posting_counts / self.chunk_size)
        return n_parts.astype(np.min_scalar_type(int(n_parts.max())))


def _assign_buckets(
    entries: np.ndarray, n_chunks: np.ndarray, n_blocks: np.ndarray | None
) -> np.ndarray:
    """Assign each posting to a bucket based on its word and chunk.

    With `n_blocks`, a word's undecided postings are also hashed into blocks, with one bucket per (block, chunk).
    Each posting is replicated to all blocks in its chunk and, if undecided, to all chunks in its block.
    """
    cells, hashes = line_sets.hashes_to_cells(entries["bucket"]), _hash_set_ids(
        entries, 0
    )
    chunks = n_chunks[cells].astype(np.int64)
    entries["crowded"], salts = chunks > 1, hashes % chunks
    if n_blocks is not None:
        blocks = n_blocks[cells].astype(np.int64)
        n_replicas = blocks + entries["undecided"] * (chunks - 1)
        entries = line_sets.repeated(entries, n_replicas)
        replica_ids = concat_ranges(0, n_replicas)
        hashes, chunks, blocks = (
            np.repeat(values, n_replicas) for values in (hashes, chunks, blocks)
        )
        block_ids = np.where(
            replica_ids < blocks, replica_ids, hashes // chunks % blocks
        )
        salts = (
            block_ids * chunks
            + (hashes % chunks + np.maximum(replica_ids - blocks + 1, 0)) % chunks
        )
    _salt_buckets(entries, salts)
    return entries


def _split_dense_buckets(entries: np.ndarray, threshold: float) -> None:
    """Split buckets that contain a large near-duplicate cluster into small chunks and flag them as `crowded`.

    Samples one small chunk per large bucket. A bucket is dense if its sample has more candidate pairs than postings.
    """
    _, buckets, sizes = np.unique(
        entries["bucket"], return_inverse=True, return_counts=True
    )
    n_chunks = -(-sizes[buckets] // _DENSE_CHUNK_SIZE)
    chunk_ids = _hash_set_ids(entries, 1) % n_chunks
    sampled = np.flatnonzero((n_chunks > 1) & (chunk_ids == 0))
    n_pairs = np.zeros(len(sizes), np.int64)
    for later, _, _ in _generate_ordered_pairs(entries[sampled], threshold):
        np.add.at(n_pairs, buckets[sampled[later]], 1)
    is_dense = n_pairs[buckets] > _DENSE_CHUNK_SIZE
    entries["crowded"] |= is_dense
    _salt_buckets(entries, chunk_ids * is_dense)


def _hash_set_ids(entries: np.ndarray, seed: int) -> np.ndarray:
    """Return a non-negative hash of each posting's `set_id`, so all postings of a set get the same value."""
    return (mix64(2 * entries["set_id"].astype(np.uint64) + seed) >> 1).astype(np.int64)


def _salt_buckets(entries: np.ndarray, salts: np.ndarray) -> None:
    entries["bucket"] += salts.astype(np.uint32) * np.uint32(0x9E3779B1)


def _generate_ordered_pairs(entries: np.ndarray, threshold: float) -> line_sets.Pairs:
    """Yield (later indexes, earlier indexes, distances) for candidate pairs whose later set is undecided."""
    ids = entries["set_id"].copy()
    undecided = entries["undecided"].copy()
    pairs = line_sets.candidates(entries, threshold, undecided, np.ones_like(undecided))
    if not undecided.all():
        pairs = chain(
            pairs, line_sets.candidates(entries, threshold, ~undecided, undecided)
        )
    for larger, smaller, distances in pairs:
        for later, earlier in ((larger, smaller), (smaller, larger)):
            mask = (ids[later] > ids[earlier]) & undecided[later]
            yield later[mask], earlier[mask], distances[mask].astype(np.int64)


def _find_closest_pairs(entries: np.ndarray, threshold: float) -> pa.Table:
    """Return one row per posting that may be part of a match, with its closest earlier candidate as `partner`.

    `distance` is null if the posting is guaranteed to have no earlier candidate in any chunk.
    """
    _split_dense_buckets(entries, threshold)
    no_match = np.iinfo(np.int64).max
    best = np.full(len(entries), no_match)
    is_active = entries["crowded"].copy()
    for later, earlier, distances in _generate_ordered_pairs(entries, threshold):
        np.minimum.at(best, later, distances << 32 | earlier)
        is_active[later] = is_active[earlier] = True
    best = best[is_active]
    is_chunked = entries["crowded"][is_active]
    return pa.table(
        {
            "set_id": entries["set_id"][is_active],
            "partner": pa.array(
                entries["set_id"].take(best & 0xFFFFFFFF, mode="clip"),
                mask=best == no_match,
            ),
            "distance": pa.array(best >> 32, mask=(best == no_match) & ~is_chunked),
        }
    )


def _find_all_pairs(entries: np.ndarray, threshold: float) -> pa.Table:
    ids = entries["set_id"]
    pairs = [np.empty((3, 0), np.int64)]
    for later, earlier, distances in _generate_ordered_pairs(entries, threshold):
        pairs.append(np.stack([ids[later], ids[earlier], distances]))
    return pa.table(
        list(np.concatenate(pairs, axis=1)), ["set_id", "partner", "distance"]
    )
