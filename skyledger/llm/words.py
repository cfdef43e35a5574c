"""Column expressions for splitting text into lines and words."""

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)


def build_token_pattern(is_separator: Callable[[str], bool]) -> str:
    """Build a regex that matches tokens delimited by the ASCII characters satisfying `is_separator`.

    Separators are listed individually because Java uses a lookup table for single characters but
    tests ranges sequentially, which is many times slower.
    """
    return (
        "[^"
        + "".join(rf"\x{code:02X}" for code in range(128) if is_separator(chr(code)))
        + "]+"
    )


WORD_PATTERN = build_token_pattern(lambda character: character in whitespace)
TERM_PATTERN = build_token_pattern(lambda character: not character.isalnum())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty_string(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def null_to_empty_array(items: Column | str) -> Column:
    return coalesce(items, array())


def index_range(count: Column) -> Column:
    """Return the indices from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return null_to_empty_array(when(count > 0, sequence(lit(0), count - 1)))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty_string(text), lit(WORD_PATTERN), 0)


def terms(text: Column | str) -> Column:
    """Tokenize text on ASCII whitespace and punctuation, lowercasing ASCII letters."""
    return regexp_extract_all(
        ascii_lower(null_to_empty_string(text)), lit(TERM_PATTERN), 0
    )


def extract_terms(text: str) -> list[str]:
    """Tokenize a Python string in the same way as `terms`."""
    return re.findall(
        TERM_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def count_terms(text: Column | str) -> Column:
    return regexp_count(null_to_empty_string(text), lit(TERM_PATTERN)).cast("long")


def lines(text: Column | str) -> Column:
    return split(null_to_empty_string(text), "\n")


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def join_lines_excluding(text_lines: Column, excluded_indices: Column) -> Column:
    """Join an array of lines with newlines, skipping those at the given zero-based indices."""
    remaining_indices = array_except(index_range(size(text_lines)), excluded_indices)
    return array_join(
        transform(remaining_indices, lambda index: text_lines[index]), "\n"
    )


def drop_lines(text: Column, indices: Column) -> Column:
    """Remove the lines at the given zero-based indices. The text is unchanged if `indices` is empty."""
    return when(
        size(indices) > 0,
        let(lines(text), lambda text_lines: join_lines_excluding(text_lines, indices)),
    ).otherwise(text)
