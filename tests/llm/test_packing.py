import os
import random
import struct
import zlib
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    pack_by_sum_of_squares,
)
from skyledger.llm.queries import packing_report, get_tokenizer_path
from skyledger.llm.tokens import Encoder, pack_token_ids
from tests.builders import make_df
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

FRAGMENTS = [
    *"aZÉßİΣ12 \n\x0b\x1c\x85\u00a0.,'<|>\u0301\u030c\u0338J한😀",
    "'S",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def count_gapless_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    sequences = [
        list(pieces)
        for _, pieces in groupby(sorted(placements), lambda piece: piece[0])
    ]
    for pieces in sequences:
        end_offsets = [offset + length for _, offset, length in pieces]
        assert [offset for _, offset, _ in pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer.to_str())

    text_strategy = st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=8
    ).map("".join)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(text_strategy, max_size=8))
    @example(
        [
            "<|ENDOFTEXT|>a",
            *("a{0}. {0}{0}'s {0}1".format(chr(codepoint)) for codepoint in range(512)),
        ]
    )
    def assert_same_token_ids(texts: list[str]) -> None:
        expected = [
            pack_token_ids(encoding.ids)
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert list(encoder.encode(pa.array(texts, pa.string()))) == expected

    assert_same_token_ids()


def test_packs_every_token_exactly_once(spark, data_dir):
    rng = random.Random(15)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = [(n, generate_text(rng, rng.randrange(900))) for n in range(50)] + [
        (50, "a " * 4095),
        (51, "a " * 4096),
    ]
    rows += make_edge_case_rows()
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece = token_ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                )
            )
    report = packing_report(spark, data_dir(documents=documents(spark, rows))).toArrow()
    assert_same_rows(
        to_sorted_rows(report, "doc_id", "piece", "start", "length", "ids_crc32"),
        expected,
    )
    n_sequences = count_gapless_sequences(
        to_sorted_rows(report, "sequence_id", "offset", "length"), 4096
    )
    assert n_sequences <= sum(row[3] for row in expected) / 4096 + 2


def test_bin_choice_minimizes_sum_of_squares():
    def compute_sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    lengths, gaps = random.Random(16).choices(range(1, 21), k=300), []
    for length, bin_index, offset in zip(lengths, *pack_by_sum_of_squares(lengths, 20)):
        gaps = [*(gap for gap in gaps if gap < 20), 20]
        candidates = {
            n: [*gaps[:n], gap - length, *gaps[n + 1 :]]
            for n, gap in enumerate(gaps)
            if gap >= length
        }
        assert offset == 20 - gaps[bin_index] and compute_sum_of_squares(
            candidates[bin_index]
        ) == min(map(compute_sum_of_squares, candidates.values()))
        gaps = candidates[bin_index]


def test_sequence_ids_are_unique_across_shards_with_single_doc_id(spark):
    lengths = random.Random(17).choices(range(1, 60), k=3000)
    pieces_df = make_df(
        spark,
        "doc_id BIGINT, length BIGINT, offset STRING",
        *((7, n, "stale") for n in lengths),
    )
    placements = to_sorted_rows(
        pack_pieces(pieces_df, 100, shard_size=700), "sequence_id", "offset", "length"
    )
    assert (
        len(placements) == len(lengths)
        and count_gapless_sequences(placements, 100) <= 1.02 * sum(lengths) / 100
    )


def test_assemble_sequences_preserves_piece_order(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, [(1, "a b c d e f"), (2, None)]), get_tokenizer_path(), 5
        ),
        5,
    )
    first_piece, second_piece, empty_doc_piece = (
        ids for *_, ids in to_sorted_rows(packed_df, "doc_id", "piece", "ids")
    )
    sequences = to_sorted_rows(
        assemble_sequences(packed_df), "ids", "doc_ids", "offsets"
    )
    assert_same_rows(
        sequences,
        [(first_piece, [1], [0]), (second_piece + empty_doc_piece, [1, 2], [0, 2])],
    )
