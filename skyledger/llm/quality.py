"""Quality rules: per-document text statistics and removal of boilerplate lines repeated within a host."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    get,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    key_columns,
    with_struct_fields,
)
from skyledger.llm.words import (
    has_word,
    let,
    lines,
    null_to_empty_string,
    null_to_empty_array,
    index_range,
    build_token_pattern,
    drop_lines,
    words,
)
from skyledger.operators.keyed import join_skewed
from skyledger.scratch import materialize, workspace

_SYMBOL_PATTERN = "[#*$%&|<>]"
_LETTERS_PATTERN = build_token_pattern(lambda char: not char.isalpha())
_WINDOW_SIZE = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than `max_documents` of a host's documents, or in more than
    `max_host_share` of them and at least `min_documents`. The second rule catches templates on small hosts.
    """

    max_documents: int = 10
    max_host_share: float = 0.05
    min_documents: int = 5
    min_words: int = 10
    min_remaining_share: float = 0.25
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Apply `compute_text_stats` and `remove_boilerplate`, then add quality flags.

    `base_failed` is true if the original text is too short (including null or empty) or too
    repetitive. `kept` is true if the document is neither `base_failed` nor `depleted`.
    """
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < limits.min_words) | is_repetitive
    cleaned_df = _drop_boilerplate_lines(
        compute_text_stats(docs),
        _find_boilerplate_lines(docs, host_col, limits),
        limits,
    )
    return cleaned_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~col("depleted")}
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Add text statistics columns without a shuffle. All counts are 0 for null or empty text.

    - `n_words` and `word_chars`: number of words and their total length in code points
    - `n_symbols`: characters typical of markup and spam
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line
    - `n_repeat_words`: words covered by five-word windows that occur more than once
    """

    def build_stats(all_words: Column) -> Column:
        lines_with_words = F.filter(lines("text"), has_word)
        stats = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": regexp_count(
                null_to_empty_string("text"), lit(_SYMBOL_PATTERN)
            ),
            "n_dup_lines": let(lines_with_words, _count_duplicates),
            "n_repeat_words": let(_hash_windows(all_words), _count_words_in_repeats),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    return with_struct_fields(docs, let(words("text"), build_stats))


def remove_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove lines from `text` that appear in too many documents from the same host.

    Lines are compared by their lowercased letter sequences, so templates match regardless of dates,
    counters and punctuation. Lines without letters are never removed. Null hosts are treated as one
    host, and duplicate rows count once. Adds `removed_lines` (zero-based line numbers) and `depleted`
    (true if the removal left too few words, or too small a fraction of the original words).
    """
    return _drop_boilerplate_lines(
        docs, _find_boilerplate_lines(docs, host_col, limits), limits
    )


def _find_boilerplate_lines(
    docs: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    """Return the boilerplate `lines` per document, omitting documents that have none."""
    with workspace(docs.sparkSession) as persist:
        hashed_df = persist(_hash_lines(docs, host_col))
        matched_df = join_skewed(
            hashed_df,
            _find_frequent_lines(hashed_df, limits),
            ["host", "line"],
            "left_semi",
        )
        boilerplate_df = matched_df.groupBy(*DOC_KEY).agg(
            sort_array(collect_set(struct("number", "n_words"))).alias("lines"),
            F.max("total").alias("total"),
        )
        return materialize(boilerplate_df)


def _drop_boilerplate_lines(
    docs: DataFrame, boilerplate_df: DataFrame, limits: QualityThresholds
) -> DataFrame:
    def build_columns(boilerplate: Column) -> dict[str, Column]:
        n_remaining = boilerplate["total"] - _array_sum(boilerplate["lines"]["n_words"])
        depleted = (n_remaining < limits.min_words) | (
            n_remaining < limits.min_remaining_share * boilerplate["total"]
        )
        line_numbers = null_to_empty_array(boilerplate["lines"]["number"])
        return {
            "text": drop_lines(col("text"), line_numbers),
            "removed_lines": line_numbers,
            "depleted": coalesce(depleted, lit(False)),
        }

    return annotate_documents(docs, boilerplate_df, build_columns)


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Hash each line that contains letters into a narrow row, with its document's word count as `total`."""

    def summarize_line(line: Column) -> Column:
        letter_runs = regexp_extract_all(lower(line), lit(_LETTERS_PATTERN), 0)
        return let(
            letter_runs,
            lambda runs: struct(
                xxhash64(runs).alias("line"), size(runs).alias("n_words")
            ),
        )

    summaries = transform(lines("text"), summarize_line).alias("lines")
    summaries_df = docs.select(
        *key_columns(), xxhash64(host_col).alias("host"), summaries
    )
    totals_df = summaries_df.withColumn("total", _array_sum(col("lines.n_words")))
    exploded_df = totals_df.select(
        *DOC_KEY, "host", "total", posexplode_outer("lines").alias("number", "summary")
    )
    return exploded_df.select(*DOC_KEY, "host", "total", "number", "summary.*").filter(
        "n_words > 0"
    )


def _find_frequent_lines(hashed_df: DataFrame, limits: QualityThresholds) -> DataFrame:
    def count_docs_by(*group_cols: str) -> DataFrame:
        return (
            hashed_df.select(*group_cols, *DOC_KEY)
            .distinct()
            .groupBy(*group_cols)
            .count()
        )

    doc_count = col("count")
    repeated_df = count_docs_by("host", "line").filter(
        doc_count >= min(limits.min_documents, limits.max_documents + 1)
    )
    with_host_size_df = join_skewed(
        repeated_df, count_docs_by("host").toDF("host", "host_size"), ["host"]
    )
    is_frequent = (doc_count > limits.max_documents) | (
        doc_count > limits.max_host_share * col("host_size")
    )
    return with_host_size_df.filter(is_frequent).select("host", "line")


def _hash_windows(all_words: Column) -> Column:
    starts = index_range(size(all_words) - (_WINDOW_SIZE - 1))
    return transform(
        starts,
        lambda start: xxhash64(
            *(all_words[start + offset] for offset in range(_WINDOW_SIZE))
        ),
    )


def _count_words_in_repeats(hashes: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_windows, index + offset)["hash"] for offset in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, index: least(
                    get(starts, index + 1) - start, lit(_WINDOW_SIZE)
                ),
            )
        )

    windows = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    return when(
        _count_duplicates(hashes) > 0,
        let(let(sort_array(windows), find_repeated_starts), count_covered_words),
    ).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)
