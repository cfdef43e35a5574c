"""ROUGE scores (Lin, 2004) of generated reports against the editors' reference texts."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    pandas_udf,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.text import tokens
from skyledger.operators.keyed import join_without_broadcast, get_last_per_key

_STRIPE_TOKENS = 4096


def rouge_n(pairs: DataFrame, key: str, sizes: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Replace `candidate_text` and `report_text` with the precision, recall and F1 for each n-gram size.

    Pairs are deduplicated on `key`. Each pair is scored within its own row, so
    n-grams are never shuffled or spilled.
    """
    passthrough_columns = pairs.drop("candidate_text", "report_text").columns
    words = struct(
        tokens("candidate_text").alias("candidate"),
        tokens("report_text").alias("report"),
    )
    overlap_df = pairs.dropDuplicates([key]).select(
        *passthrough_columns, evaluate_once(words).alias("_words")
    )
    for size in sizes:
        ngrams = struct(
            *(
                _build_sorted_ngrams(col("_words")[side], size).alias(side)
                for side in ("candidate", "report")
            )
        )
        overlap = _overlap(col("_grams.candidate"), col("_grams.report"))
        overlap_df = overlap_df.withColumn("_grams", evaluate_once(ngrams)).withColumn(
            f"_overlap{size}", evaluate_once(overlap)
        )
    return overlap_df.select(
        *passthrough_columns,
        *(score for size in sizes for score in _rouge_score_columns(size)),
    )


def _count_ngrams(words: Column, size: int) -> Column:
    return greatest(F.size(words) - (size - 1), lit(0))


def _build_sorted_ngrams(words: Column, size: int) -> Column:
    ngrams, *shifted_slices = (
        F.slice(words, offset + 1, _count_ngrams(words, size)) for offset in range(size)
    )
    for shifted in shifted_slices:
        ngrams = zip_with(
            ngrams, shifted, lambda ngram, word: concat_ws(" ", ngram, word)
        )
    return sort_array(ngrams)


def _overlap(first: Column, second: Column) -> Column:
    """Return the clipped overlap of two sorted arrays: the sum of each distinct n-gram's minimum count."""

    def get_duplicates(ngrams: Column) -> Column:
        return F.filter(ngrams, lambda ngram, index: ngram == get(ngrams, index - 1))

    return F.size(array_intersect(first, second)) + _count_ngram_overlap(
        get_duplicates(first), get_duplicates(second)
    )


def _count_ngram_overlap(first: Column, second: Column) -> Column:
    """Return the size of the multiset intersection of two n-gram arrays.

    Sorting both together puts an n-gram's occurrences in `first` before those in `second`, so one pass can match them.
    """

    def tag_source(ngrams: Column, is_second: bool) -> Column:
        return transform(
            ngrams,
            lambda ngram: struct(
                ngram.alias("gram"), lit(is_second).alias("is_second")
            ),
        )

    def build_state(ngram: Column, unmatched: Column, matched: Column) -> Column:
        return struct(
            ngram.alias("gram"), unmatched.alias("waiting"), matched.alias("matched")
        )

    def update_state(acc: Column, entry: Column) -> Column:
        unmatched = when(acc["gram"] == entry["gram"], acc["waiting"]).otherwise(0)
        match_state = build_state(
            entry["gram"], unmatched - 1, acc["matched"] + (unmatched > 0).cast("int")
        )
        return when(entry["is_second"], match_state).otherwise(
            build_state(entry["gram"], unmatched + 1, acc["matched"])
        )

    entries = sort_array(concat(tag_source(first, False), tag_source(second, True)))
    return aggregate(entries, build_state(lit(""), lit(0), lit(0)), update_state)[
        "matched"
    ]


def _rouge_score_columns(size: int) -> list[Column]:
    overlap = col(f"_overlap{size}")
    candidate_count = _count_ngrams(col("_words.candidate"), size)
    report_count = _count_ngrams(col("_words.report"), size)
    return [
        _share(overlap, candidate_count).alias(f"rouge{size}_precision"),
        _share(overlap, report_count).alias(f"rouge{size}_recall"),
        _share(2 * overlap, candidate_count + report_count).alias(f"rouge{size}_f1"),
    ]


def score_candidates(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute ROUGE-1 and ROUGE-2 for every candidate that has a reference report."""
    pairs = join_without_broadcast(
        candidates, targets.select("report_id", "report_text"), ["report_id"]
    )
    texts = pairs.select(
        "candidate_id", "report_id", "model_name", "candidate_text", "report_text"
    )
    return rouge_n(texts, "candidate_id")


def rank_models(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Rank the models within each language by the mean ROUGE-L of their latest candidate per report."""
    latest_candidates = get_last_per_key(
        candidates, ["model_name", "report_id"], ["candidate_id"]
    )
    tokenized_texts = (
        array_join(tokens(name), " ") for name in ("candidate_text", "report_text")
    )
    score = pandas_udf(_rouge_l, "double")(*tokenized_texts)
    mean_scores = (
        latest_candidates.join(targets, "report_id")
        .withColumn("score", score)
        .groupBy("lang", "model_name")
        .agg(count("*").alias("reports"), avg("score").alias("rouge_l"))
    )
    rank_window = Window.partitionBy("lang").orderBy(
        F.round("rouge_l", 9).desc(), asc_nulls_last("model_name")
    )
    return mean_scores.withColumn("model_rank", row_number().over(rank_window))


def common_subsequence_length(first: list[str], second: list[str]) -> int:
    """Return the longest common subsequence length, using the bit-vector method of Crochemore et al. (2001).

    `first` is processed in chunks, with carry bits propagated between them, so memory stays linear for any length.
    """
    carries, length = [0] * len(second), 0
    for start in range(0, len(first), _STRIPE_TOKENS):
        chunk = first[start : start + _STRIPE_TOKENS]
        token_masks: dict[str, int] = {}
        for bit, token in enumerate(chunk):
            token_masks[token] = token_masks.get(token, 0) | 1 << bit
        row = full_mask = (1 << len(chunk)) - 1
        for index, token in enumerate(second):
            matched = row & token_masks.get(token, 0)
            total = row + matched + carries[index]
            carries[index] = total >> len(chunk)
            row = (total | row - matched) & full_mask
        length += len(chunk) - row.bit_count()
    return length


def _rouge_l(candidates: pd.Series, reports: pd.Series) -> pd.Series:
    pairs = (
        (candidate.split(), report.split())
        for candidate, report in zip(candidates, reports)
    )
    return pd.Series(
        [
            2 * common_subsequence_length(a, b) / (len(a) + len(b) or 1)
            for a, b in pairs
        ],
        dtype=float,
    )


def _share(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
