"""Utilities for processing Arrow batches with NumPy in bounded memory and shuffling the arrays in Spark."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

PACKED_SCHEMA = "shard bigint, records binary"
ROW_OVERHEAD_BYTES = 64

_MIN_BLOCKS = 64
_VECTOR_BLOCK_SCHEMA = "team bigint, block bigint, places binary, values binary"
_TASKS_PER_GROUP = 256


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below `limit`."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20
) -> Batches:
    """Split batches into chunks of about `max_bytes`, measured on `column` plus `ROW_OVERHEAD_BYTES` per row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_OVERHEAD_BYTES
        )
        yield from (batch[chunk] for chunk in runs(sizes, max_bytes))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert strings to UTF-8 `bytes` objects, treating nulls as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. This is the inverse of `flatten`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_records(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Pack fixed-size records into one `PACKED_SCHEMA` row per shard to avoid per-record shuffle overhead.

    Each payload is byte-transposed (all first bytes, then all second bytes, etc.) so small numbers compress well.
    """
    order = np.argsort(shards)
    shard_ids, starts = np.unique(shards[order], return_index=True)
    record_bytes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    payloads = [
        record_bytes[start:stop].T.tobytes()
        for start, stop in pairwise([*starts, len(records)])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int64),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for payload in packed["records"]
    ]
    record_bytes = np.empty(
        (sum(plane.shape[1] for plane in planes), dtype.itemsize), np.uint8
    )
    return (
        np.concatenate([plane.T for plane in planes], out=record_bytes)
        .view(dtype)
        .ravel()
    )


def sum_partition_vectors(
    df: DataFrame,
    partition_fn: Callable[[Batches], np.ndarray],
    length: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the resulting vectors of size `length`.

    Executors aggregate block by block, first within groups of tasks, so the driver collects only the final sum.
    """
    block_size = min(-(-length // _MIN_BLOCKS), 1 << 16)

    def encode_sparse_block(
        task_group: int, block_start: int, values: np.ndarray
    ) -> Batches:
        indices = np.flatnonzero(values).astype(np.uint16)
        if len(indices):
            payload = {
                "places": [indices.tobytes()],
                "values": [values[indices].astype(dtype).tobytes()],
            }
            yield pa.record_batch(
                {"team": [task_group], "block": [block_start], **payload}
            )

    def accumulate_block(total: np.ndarray, row: dict) -> None:
        total[np.frombuffer(row["places"], np.uint16)] += np.frombuffer(
            row["values"], dtype
        )

    def compute_blocks(batches: Batches) -> Batches:
        vector = partition_fn(batches)
        task_group = TaskContext.get().partitionId() // _TASKS_PER_GROUP
        for start in range(0, length, block_size):
            yield from encode_sparse_block(
                task_group, start, vector[start : start + block_size]
            )

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block_size)
        for batch in split_batches(batches, "values"):
            for row in batch.to_pylist():
                accumulate_block(total, row)
        yield from encode_sparse_block(0, key[0].as_py(), total)

    blocks = df.mapInArrow(compute_blocks, _VECTOR_BLOCK_SCHEMA)
    result = np.zeros(length, dtype)
    for group_cols in (["block", "team"], ["block"]):
        blocks = blocks.groupBy(*group_cols).applyInArrow(
            sum_blocks, _VECTOR_BLOCK_SCHEMA
        )
    for row in blocks.collect():
        accumulate_block(result[row["block"] :], row)
    return result
