"""Task-local steps of the line similarity join: summarizing word sets and generating candidate pairs.

All filters are exact: they never discard a pair whose Jaccard similarity meets the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import (
    lengths_to_offsets,
    flatten,
    mix64,
    concat_ranges,
    runs,
    unflatten,
)

# Words are counted in a fixed-size table whose cells are indexed by the top bits of the word hash.
CELL_BITS = 22
SUMMARY_SCHEMA = (
    "digest bigint, second_digest bigint, size bigint, prefix binary, bitmap binary"
)

# Maximum set size and bitmap width (in 64-bit words) for each band. Larger sets need wider bitmaps.
_BAND_SIZES = np.array([64, 160, 400, 900, 1 << 32])
_BAND_WORDS = np.array([1, 2, 4, 8, 16])
N_BANDS = len(_BAND_SIZES)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PAIRS_PER_BATCH = 1 << 16
_EPSILON = 1e-9

Pairs = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def hash_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count of each line."""
    data, offsets = flatten(
        pc.binary_join_element_wise(pc.ascii_lower(lines.cast(pa.string())), "", " ")
    )
    edges = np.flatnonzero(np.diff((data == 32) | (data - 9 < 5), prepend=True))
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    byte_pos = 8 * concat_ranges(1, n_extra_chunks)
    chunks = windows[starts[word_idx] + byte_pos] & _LOW_BYTE_MASKS.take(
        lengths[word_idx] - byte_pos, mode="clip"
    )
    np.add.at(hashes, word_idx, mix64(mix64(chunks) + byte_pos.view(np.uint64)))
    hashes += lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix64(hashes), np.diff(np.searchsorted(starts, offsets))


def hashes_to_cells(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to count table cells. Accepts full hashes or the upper 32 bits stored in a prefix."""
    return (hashes >> (8 * hashes.itemsize - CELL_BITS)).astype(np.intp)


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte on a log scale, which is precise enough to order words by rarity."""
    return np.minimum(6 * np.log2(counts.astype(np.float32) + 1), 255).astype(np.uint8)


def summarize(
    lines: pa.Array, levels: np.ndarray, threshold: float
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the `SUMMARY_SCHEMA` columns for up to 32,768 lines, each containing at least one word.

    The digests identify a word set. The prefix holds its rarest words, one more than a similar set can be missing.
    Each word toggles one bitmap bit, so two bitmaps' Hamming distance is at most their sets' symmetric difference size.
    """
    hashes, n_words = hash_words(lines)
    line_keys = np.repeat(np.arange(len(lines), dtype=np.uint64) << 49, n_words)
    sort_keys = (
        line_keys
        | (levels[hashes_to_cells(hashes)].astype(np.uint64) << 41)
        | (hashes >> 23)
    )
    hashes = hashes[np.argsort(sort_keys)]
    is_new = np.append(True, hashes[1:] != hashes[:-1])
    is_new[lengths_to_offsets(n_words)[:-1]] = True
    hashes = hashes[is_new]
    sizes = np.add.reduceat(is_new, lengths_to_offsets(n_words)[:-1])
    starts = lengths_to_offsets(sizes)[:-1]

    prefix_sizes = sizes - _min_partner_size(sizes, threshold) + 1
    n_bits = 64 * _BAND_WORDS[np.searchsorted(_BAND_SIZES, sizes)]
    bit_offsets = lengths_to_offsets(n_bits)
    bits = np.repeat(bit_offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(n_bits - 1, sizes)
    )
    parity = np.bincount(bits, minlength=bit_offsets[-1]).astype(np.uint8) & 1
    return {
        "digest": np.add.reduceat(hashes, starts).view(np.int64),
        "second_digest": np.add.reduceat(mix64(hashes), starts).view(np.int64),
        "size": sizes,
        "prefix": unflatten(
            (hashes[concat_ranges(starts, prefix_sizes)] >> 32).astype("<u4"),
            lengths_to_offsets(prefix_sizes),
        ),
        "bitmap": unflatten(np.packbits(parity), bit_offsets // 8),
    }


def posting_dtype(band: int) -> np.dtype:
    """Return the dtype of a posting: the inverted index entry for one prefix word of a set.

    `reach` is the maximum partner size for which this word could be the rarest shared word. A set probes
    for partners up to its own size, and is `indexed` where a set at least as large could match it.
    """
    numeric_fields = [
        ("bucket", "<u4"),
        ("set_id", "<i8"),
        ("size", "<u4"),
        ("reach", "<u4"),
    ]
    flag_fields = [("indexed", "?"), ("undecided", "?"), ("crowded", "?")]
    return np.dtype(
        [*numeric_fields, *flag_fields, ("bitmap", "<u8", (_BAND_WORDS[band],))]
    )


def build_postings(
    sets: pa.RecordBatch, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (band, postings) for summarized sets, replicating each set to lower bands that could hold a match."""
    sizes = sets["size"].to_numpy()
    prefixes, prefix_offsets = flatten(sets["prefix"], "<u4")
    bitmaps, bitmap_offsets = flatten(sets["bitmap"], "<u8")
    max_bands, min_bands = np.searchsorted(
        _BAND_SIZES, [sizes, _min_partner_size(sizes, threshold)]
    )
    for band, width in enumerate(_BAND_WORDS):
        rows = np.flatnonzero((min_bands <= band) & (band <= max_bands))
        if not len(rows):
            continue
        records = np.zeros(len(rows), posting_dtype(band))
        for name in ("set_id", "size", "undecided"):
            records[name] = sets[name].to_numpy(zero_copy_only=False)[rows]
        source_widths = _BAND_WORDS[max_bands[rows]]
        segments = bitmaps[concat_ranges(bitmap_offsets[rows], source_widths)].reshape(
            -1, width
        )
        records["bitmap"] = np.bitwise_xor.reduceat(
            segments, lengths_to_offsets(source_widths // width)[:-1]
        )

        counts = np.diff(prefix_offsets)[rows]
        entries = repeated(records, counts)
        size = np.repeat(sizes[rows], counts)
        entries["bucket"] = prefixes[concat_ranges(prefix_offsets[rows], counts)]
        max_partner_size = (
            (size - concat_ranges(0, counts)) * (1 + threshold) / threshold
            - size
            + _EPSILON * size
        ).astype(np.int64)
        entries["reach"] = np.minimum(max_partner_size, size)
        entries["indexed"] = (max_partner_size >= size) & (size <= _BAND_SIZES[band])
        yield band, entries


def repeated(records: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Apply `np.repeat` through a raw byte view, which is much faster than repeating structured records."""
    return np.repeat(records.view(f"V{records.itemsize}"), counts).view(records.dtype)


def candidates(
    entries: np.ndarray,
    threshold: float,
    probe_mask: np.ndarray,
    index_mask: np.ndarray,
) -> Pairs:
    """Yield batches of same-bucket posting pairs that pass the length, positional and bitmap filters.

    Each batch holds the posting indexes of the larger sets (selected by `probe_mask`), those of the
    smaller sets (selected by `index_mask`), and the Hamming distances between their bitmaps.
    """
    buckets = entries["bucket"].astype(np.int64) << 31
    sizes = entries["size"].astype(np.int64)
    order = np.argsort(buckets | sizes)
    buckets = buckets[order]
    sizes = sizes[order]
    bitmaps = entries["bitmap"].T.take(order, axis=1)
    indexed = np.flatnonzero((entries["indexed"] & index_mask)[order])
    index = (buckets | sizes)[indexed]
    indexed_bitmaps = bitmaps.take(indexed, axis=1)
    starts = np.searchsorted(index, buckets | _min_partner_size(sizes, threshold))
    counts = (
        np.maximum(
            np.searchsorted(index, buckets | entries["reach"][order], "right") - starts,
            0,
        )
        * probe_mask[order]
    )
    tolerance = (1 - threshold) / (1 + threshold) + _EPSILON
    max_distances = np.minimum(2 * sizes * tolerance, 64 * len(bitmaps)).astype(
        np.uint16
    )
    for batch in runs(counts, _PAIRS_PER_BATCH):
        partners = concat_ranges(starts[batch], counts[batch])
        distances = np.zeros(len(partners), np.uint16)
        for probe_bits, indexed_bits in zip(bitmaps, indexed_bitmaps):
            distances += np.bitwise_count(
                np.repeat(probe_bits[batch], counts[batch]) ^ indexed_bits[partners]
            )
        close_pairs = np.flatnonzero(
            distances <= np.repeat(max_distances[batch], counts[batch])
        )
        larger = batch.start + np.searchsorted(
            np.cumsum(counts[batch]), close_pairs, "right"
        )
        smaller = indexed[partners[close_pairs]]
        distances = distances[close_pairs]
        is_candidate = (larger != smaller) & (
            distances <= (sizes[larger] + sizes[smaller]) * tolerance
        )
        yield order[larger[is_candidate]], order[smaller[is_candidate]], distances[
            is_candidate
        ]


def is_similar(left: bytes, right: bytes, threshold: float) -> bool:
    """Return whether the exact Jaccard similarity of two lines' word sets meets the threshold."""
    left_words = set(left.lower().split())
    right_words = set(right.lower().split())
    overlap = len(left_words & right_words)
    return (
        overlap >= threshold * (len(left_words) + len(right_words) - overlap) - _EPSILON
    )


def _min_partner_size(sizes: np.ndarray, threshold: float) -> np.ndarray:
    return np.ceil(sizes * (threshold - _EPSILON)).astype(np.int64)
