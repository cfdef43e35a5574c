"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = [
    "version",
    "row",
    "number",
    "count",
    "lines",
    "words",
    "size",
    "host",
    "shard",
    "fingerprint",
    "a.b",
]

SYLLABLES = {
    "aa": ["ka", "ti", "mo", "lu", "sa", "ne", "pi"],
    "bb": ["sch", "ung", "rö", "keit", "ber", "ach", "ü"],
    "cc": ["до", "ра", "ми", "ст", "ов", "не"],
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, unusual characters, duplicates and edge-case IDs."""
    rng = random.Random(1)
    duplicate_row = (-4, generate_text(rng, 30))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 25)),
        (None, None),
        (-5, generate_text(rng, 20)),
        (-5, generate_text(rng, 21)),
        (-6, "\n".join(generate_text(rng, 60) for _ in range(500))),
        (
            -7,
            "ÉCOLE İx ǅ a\u00a0b c\u2028d e\x1cf \x00 😀*# <b>|$ J\u030c e\u0301 K\u212a",
        ),
        (-8, "x" * 70_000),
        (2**63 - 1, "One"),
        (-(2**63), "two Words\r\n"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns from (doc_id, text[, lang[, source]]) tuples."""
    full_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return (
        make_df(spark, DOCUMENTS_SCHEMA, *full_rows)
        .coalesce(2)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
