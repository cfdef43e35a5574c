"""Text normalization, tokenization and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    printf,
    regexp_extract_all,
    repeat,
    sequence,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

_MAX_DOUBLE_DIGITS = 17


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim surrounding spaces, preserving other whitespace and the Unicode normalization form."""
    return lower(trim(text))


def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters and decimal digits. Null yields an empty array."""
    words = regexp_extract_all(coalesce(text, lit("")), lit(r"[\p{L}\p{Nd}]+"), 0)
    return array_remove(split(lower(array_join(words, " ")), " "), "")


def utf8_length(text: Column | str) -> Column:
    return octet_length(text).cast("long")


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a double to `decimals` places, without negative zero. Very large values use scientific notation."""
    return coalesce(
        number.try_cast(f"decimal(18,{decimals})").cast("string"), number.cast("string")
    )


def shortest_decimal(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, with a fractional part and no exponent."""
    default_text = (number + 0.0).cast("string")
    # Java formats small numbers in scientific notation and sometimes adds an extra digit to long ones.
    candidates = transform(
        sequence(lit(0), lit(_MAX_DOUBLE_DIGITS)),
        lambda decimals: printf(
            concat(lit("%."), decimals.cast("string"), lit("e")), number
        ),
    )
    exact_matches = F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == number
    )
    shortest = get(
        transform(F.slice(exact_matches, 1, 1), _expand_scientific_notation), 0
    )
    return when(
        default_text.contains("E") | (length(default_text) > 15), shortest
    ).otherwise(default_text)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = translate(substring_index(scientific, "e", 1), "-.", "")
    exponent = substring_index(scientific, "e", -1).cast("int")
    padded = concat(
        repeat(lit("0"), -exponent),
        digits,
        repeat(lit("0"), exponent + 2 - length(digits)),
    )
    sign = when(scientific.startswith("-"), "-").otherwise("")
    return concat(sign, overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0))


def format_template(template: str, *values: Column) -> Column:
    """Fill the `{}` placeholders of a template in order. Returns null if any value is null."""
    literals = template.split("{}")
    parts = [lit(literals[0])]
    for value, literal in zip(values, literals[1:], strict=True):
        parts += [value.cast("string"), lit(literal)]
    return concat(*parts)
