"""Benchmark decontamination using a set similarity join with prefix filtering (Chaudhuri et al., 2006).

Each window of a benchmark item is a set of (shingle, offset) pairs. Any document span that meets the
containment threshold must include one of the window's rarest shingles, known as its prefix. Only prefix
shingles are joined with the corpus, and the few resulting candidates are verified word by word.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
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
    temp_column_name,
)
from skyledger.llm.words import count_terms, null_to_empty_array, index_range, terms
from skyledger.operators.keyed import join_skewed
from skyledger.scratch import materialize, workspace


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. It matches when
    a document has at least a `containment` fraction of its `shingle`-word shingles at the same relative
    offsets; 1 requires an exact match. Each broadcast is capped at about `max_broadcast` shingle hashes.
    Larger benchmarks are split into chunks, which costs one corpus scan each but gives the same result.
    """

    window: int = 10
    shingle: int = 5
    containment: float = 1.0
    max_broadcast: int = 4_000_000

    def __post_init__(self) -> None:
        if not (1 <= self.shingle <= self.window and 0 < self.containment <= 1):
            raise ValueError(
                "shingles must fit into a window, and containment must be above 0 and at most 1"
            )


def mark_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark `items` (`item_id`, `text`).

    Adds `n_words`, `hit_words` (zero-based positions of the words inside a match), `item_ids` (sorted)
    and `contaminated`. Matching ignores punctuation and ASCII case. Documents and items without words
    never match. An item with a null id still flags a document, but is omitted from `item_ids`.
    """

    def derive_columns(hits: Column) -> dict[str, Column]:
        return {
            "hit_words": null_to_empty_array(hits["hit_words"]),
            "item_ids": null_to_empty_array(hits["item_ids"]),
            "contaminated": hits.isNotNull(),
        }

    return annotate_documents(
        docs.withColumn("n_words", count_terms("text")),
        _aggregate_hits(docs, items, config),
        derive_columns,
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag and return the rest unchanged."""
    clean_col = temp_column_name()
    contaminated = find_occurrences(docs, items, config).select(*DOC_KEY).distinct()
    return (
        annotate_documents(docs, contaminated, lambda hit: {clean_col: hit.isNull()})
        .filter(col(clean_col))
        .drop(clean_col)
    )


def find_occurrences(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return window matches as `doc_id`, `version`, `item_id`, `start` and `length` (the last two in words)."""
    with workspace(docs.sparkSession) as checkpoint:
        shingles = checkpoint(_build_window_shingles(items, config))
        n_hashes, widths = shingles.agg(
            count_distinct("hash"), collect_set("width")
        ).first()
        n_chunks = max(1, math.ceil(n_hashes / config.max_broadcast))
        corpus = _build_corpus_shingles(
            docs, sorted(widths) or [config.shingle], config
        )
        hashes = shingles.select("hash").distinct()
        chunks = (
            hashes.filter(pmod("hash", lit(n_chunks)) == chunk)
            for chunk in range(n_chunks)
        )
        corpus_hits = reduce(
            DataFrame.union,
            (
                checkpoint(corpus.join(broadcast(chunk), "hash", "left_semi"))
                for chunk in chunks
            ),
        )
        return materialize(
            _verify_candidates(
                join_skewed(
                    corpus_hits,
                    _select_prefix_shingles(shingles, corpus_hits),
                    ["hash"],
                )
            )
        )


def _aggregate_hits(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    spans = collect_set(struct("start", "length"))
    positions = flatten(
        transform(
            spans,
            lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
        )
    )
    per_document = find_occurrences(docs, items, config).groupBy(*DOC_KEY)
    return per_document.agg(
        sort_array(array_distinct(positions)).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _build_window_shingles(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per item, window and shingle. `needed` is the number of shingles required for a match."""
    tokenized = items.select("item_id", terms("text").alias("words")).filter(
        size("words") > 0
    )
    length = least(size("words"), lit(config.window))
    starts = tokenized.select(
        "*",
        length.alias("length"),
        explode(index_range(size("words") - length + 1)).alias("at"),
    )
    windows = starts.select(
        "item_id",
        "length",
        F.slice("words", col("at") + 1, col("length")).alias("window"),
    )
    distinct_windows = windows.distinct().withColumn(
        "width", least("length", lit(config.shingle))
    )
    min_overlap = ceil(F.round(_n_shingles() * config.containment, 9))
    shingles = distinct_windows.select(
        "*",
        min_overlap.alias("needed"),
        explode(index_range(_n_shingles())).alias("offset"),
    )
    return shingles.withColumn(
        "hash", xxhash64(F.slice("window", col("offset") + 1, col("width")))
    )


def _build_corpus_shingles(
    docs: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Return every corpus shingle with its surrounding words, so verification does not have to reread the text."""
    tokenized = docs.select(*key_columns(), terms("text").alias("words"))
    per_width = tokenized.withColumn("width", explode(lit(widths)))
    width, position = col("width"), col("at")
    shingle_starts = per_width.withColumn(
        "at", explode(index_range(size("words") - width + 1))
    )
    # xxhash64 skips nulls, so this equals the hash of the shingle's word array.
    shingle_hash = xxhash64(
        *(when(width > i, get("words", position + i)) for i in range(config.shingle))
    )
    max_offset = config.window - config.shingle
    context_start = greatest(position - max_offset, lit(0))
    return shingle_starts.select(
        *DOC_KEY,
        "at",
        shingle_hash.alias("hash"),
        size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, max_offset + config.window).alias(
            "context"
        ),
    )


def _select_prefix_shingles(shingles: DataFrame, corpus_hits: DataFrame) -> DataFrame:
    """Select each window's k + 1 rarest shingles in the corpus, where k is the number of mismatches allowed."""
    with_counts = join_skewed(
        shingles, corpus_hits.groupBy("hash").count(), ["hash"], "left"
    )
    rank = row_number().over(
        Window.partitionBy("item_id", "window").orderBy(
            asc_nulls_first("count"), "offset"
        )
    )
    ranked = with_counts.withColumn("rarity", rank)
    return ranked.filter(col("rarity") <= _n_shingles() - col("needed") + 1).drop(
        "count", "rarity"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    start = col("at") - col("offset")
    in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))

    def shingle_matches(offset: Column) -> Column:
        doc_shingle = F.slice(
            "context", start - col("context_start") + offset + 1, col("width")
        )
        return doc_shingle == F.slice("window", offset + 1, col("width"))

    meets_threshold = size(
        F.filter(index_range(_n_shingles()), shingle_matches)
    ) >= col("needed")
    return candidates.filter(when(in_bounds, meets_threshold)).select(
        *DOC_KEY, "item_id", start.alias("start"), "length"
    )


def _n_shingles() -> Column:
    return col("length") - col("width") + 1
