"""Encode text as token ids using a tokenizer defined in the `tokenizers` library's JSON format."""

import codecs
import json
from collections.abc import Generator, Iterator, Sequence
from itertools import chain, count, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    to_utf8_bytes,
    lengths_to_offsets,
    flatten,
    split_batches,
    unflatten,
)

# Pipeline config of a tokenizer that lowercases its input and encodes each run of letters independently.
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# UTF-8 lead bytes of the combining accents, which compose differently with uppercase and lowercase letters.
_ACCENT_BYTES = (b"\xcc", b"\xcd")
# Runs of ASCII and Latin-1 letters, which need no Unicode normalisation.
_PLAIN_WORD_PATTERN = r"\A[a-zÀ-ÖØ-öø-ÿ]+\z"
# Byte-level vocabularies map visible bytes to themselves and all other bytes to code points starting at 256.
_FALLBACK_CODE_POINTS = count(256)
_BYTE_ALPHABET = "".join(
    chr(n if n > 32 and chr(n).isprintable() else next(_FALLBACK_CODE_POINTS))
    for n in range(256)
)
_WORDS_PER_BATCH = 2048


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class Encoder:
    """Encodes texts as token ids, without added special tokens, truncation or padding.

    If the tokenizer encodes each word independently of its context, only the distinct words
    in a batch are encoded, which is about ten times as fast.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        self._wordwise = all(
            config[name] == expected
            for name, expected in _WORDWISE_TOKENIZER_CONFIG.items()
        )
        self._wordwise &= not any(token["normalized"] for token in added_tokens)
        self._needs_context = [
            *_ACCENT_BYTES,
            *(token["content"].encode().lower() for token in added_tokens),
        ]

    def encode(self, texts: pa.Array) -> Generator[bytes, None, None]:
        """Yield each text's token ids in the `pack_token_ids` format. Null texts yield empty bytes."""
        batches = [
            batch["text"]
            for batch in split_batches(
                [pa.record_batch({"text": texts.cast(pa.string()).fill_null("")})]
            )
        ]
        utf8_texts = (text for batch in batches for text in to_utf8_bytes(batch))
        if not self._wordwise:
            yield from map(self._encode_whole, utf8_texts)
            return
        for text, ids in zip(utf8_texts, self._encode_by_word(batches)):
            yield (
                self._encode_whole(text)
                if any(map(text.lower().__contains__, self._needs_context))
                else ids
            )

    def _encode_whole(self, text: bytes) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _encode_by_word(self, batches: list[pa.Array]) -> Iterator[bytes]:
        word_batches = [_words(batch) for batch in batches]
        dict_chunks = (
            pa.chunked_array([words.flatten() for words in word_batches])
            .dictionary_encode()
            .chunks
        )
        distinct_words = dict_chunks[-1].dictionary
        starts = range(0, len(distinct_words), _WORDS_PER_BATCH)
        id_lookup = pa.concat_arrays(
            [
                self._encode_words(distinct_words[start : start + _WORDS_PER_BATCH])
                for start in starts
            ]
        )
        for words, dict_chunk in zip(word_batches, dict_chunks, strict=True):
            ids, word_offsets = flatten(id_lookup.take(dict_chunk.indices))
            yield from (
                ids[start:stop].tobytes()
                for start, stop in pairwise(word_offsets[words.offsets].tolist())
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the tokenizer's model, and all other words with the full pipeline."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        joined = b" ".join(to_utf8_bytes(pc.utf8_lower(words.filter(is_plain))))
        byte_level_words = (
            codecs.charmap_decode(joined, "strict", _BYTE_ALPHABET)[0].split(
                _BYTE_ALPHABET[32]
            )
            if joined
            else []
        )
        tokens = list(map(self._tokenizer.model.tokenize, byte_level_words))
        token_counts = np.zeros(len(words), np.int64)
        token_counts[is_plain.to_numpy(zero_copy_only=False)] = list(map(len, tokens))
        plain_ids = unflatten(
            np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), "<u4"),
            lengths_to_offsets(token_counts),
        )
        fallback_ids = pa.array(
            map(self._encode_whole, to_utf8_bytes(words.filter(pc.invert(is_plain)))),
            pa.binary(),
        )
        return pc.replace_with_mask(plain_ids, pc.invert(is_plain), fallback_ids)


def _words(texts: pa.Array) -> pa.ListArray:
    """ASCII-lowercase each text, then split it on whitespace and where a digit or punctuation follows a letter."""
    data, offsets = flatten(pc.ascii_lower(texts))
    candidates = np.flatnonzero((data[2:] >= ord("!")) & (data[2:] <= ord("@"))) + 2
    prev_bytes = data[candidates - 1]
    after_latin_letter = (
        (data[candidates - 2] == 0xC3) & (prev_bytes != 0x97) & (prev_bytes != 0xB7)
    )
    split_points = candidates[
        (prev_bytes >= ord("a")) & (prev_bytes <= ord("z")) | after_latin_letter
    ]
    delimited = unflatten(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    )
    return pc.ascii_split_whitespace(delimited.view(pa.string()))
