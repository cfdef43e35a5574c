"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

import math
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from skyledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    unflatten,
)
from skyledger.llm.corpus import temp_column_name
from skyledger.llm.tokens import Encoder, pack_token_ids
from skyledger.scratch import materialize

CAPACITY = 4096

# Larger batches have proportionally fewer distinct words to encode, but use about five times their size in memory.
_TEXT_BYTES_PER_BATCH = 12 << 20


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 1
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result only if it exceeds `capacity` tokens.

    Each output row has the `doc_id`, the `piece` index, its token offset in the document (`start`), its
    `length` and its `ids` as little-endian uint32 values. Null or empty text produces one piece containing
    only `end_id`, duplicate rows produce duplicate pieces, and other columns are ignored. The tokenizer
    file is read on the driver and broadcast to the executors.
    """
    tokenizer_config = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    end_token = pack_token_ids([end_id])

    def tokenize(batches: Batches) -> Batches:
        encoder = None
        for batch in split_batches(batches, max_bytes=_TEXT_BYTES_PER_BATCH):
            encoder = encoder or Encoder(tokenizer_config.value)
            encoded = encoder.encode(batch["text"])
            for chunk in split_batches([batch]):
                yield _pieces(
                    chunk["doc_id"],
                    [ids + end_token for ids in islice(encoded, len(chunk))],
                    capacity,
                )
            # Workers are reused, and Arrow would otherwise retain this memory during later tasks.
            encoded.close()
            pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, shard_size: int = 25_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, packing sequences as tightly as possible.

    Each `length` must be between 1 and `capacity`. Pieces are distributed evenly into shards of about
    `shard_size` rows, regardless of their ids or content. Each shard is packed by one task that receives only
    the lengths. Pieces of equal length are placed in input order. Sequence ids are not consecutive.
    """
    id_col = temp_column_name()
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    n_shards = max(1, math.ceil(indexed.count() / shard_size))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), (id_col, "ascending")])
        bins, offsets = pack_by_sum_of_squares(shard["length"].to_pylist(), capacity)
        return pa.table(
            {
                id_col: shard[id_col],
                "sequence_id": bins * n_shards + key[0].as_py(),
                "offset": offsets,
            }
        )

    lengths = indexed.select(
        id_col, "length", pmod(xxhash64(id_col), lit(n_shards)).alias("shard")
    )
    shards = lengths.repartition(n_shards, "shard").groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, f"{id_col} bigint, sequence_id bigint, offset bigint"
    )
    return indexed.join(assignments, id_col).drop(id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and the `doc_ids` and `offsets` needed for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    columns = [
        token_ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ]
    return (
        packed_pieces.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return the bin and offset of each.

    Each placement minimizes the sum of N(gap) squared, where N(gap) is the number of open bins with that
    much free space. This keeps gaps of every size available. Ties are broken by best fit.
    """
    # Half the change in that sum when a bin is removed from or added to each gap. Empty and full bins are excluded.
    remove_cost = np.full(capacity + 1, np.inf, np.float32)
    remove_cost[capacity] = 0
    add_cost = np.full(capacity + 1, 0.5, np.float32)
    add_cost[0] = 0
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    bins, offsets, n_bins = [], [], 0

    def update_costs(gap: int) -> None:
        n_open = len(bins_by_gap[gap])
        remove_cost[gap] = 0.5 - n_open if n_open else np.inf
        add_cost[gap] = 0.5 + n_open

    for length in lengths:
        if not length or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        remaining = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = remaining + length
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        if remaining:
            bins_by_gap[remaining].append(bin_id)
            update_costs(remaining)
        bins.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _pieces(doc_ids: pa.Array, encoded: list[bytes], capacity: int) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(encoded), "<u4")
    sizes = np.array([len(doc_bytes) // ids.itemsize for doc_bytes in encoded])
    n_pieces = -(-sizes // capacity)
    rows = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_indexes = concat_ranges(0, n_pieces)
    lengths = np.minimum(sizes[rows] - piece_indexes * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indexes.astype(np.int32),
            "start": piece_indexes * capacity,
            "length": lengths,
            "ids": unflatten(ids, lengths_to_offsets(lengths)),
        }
    )
