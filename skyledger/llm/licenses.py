"""License detection using an exact set-containment join between text blocks and templates (Xiao et al., 2008)."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skyledger.llm.corpus import create_literal_table
from skyledger.llm.license_notices import PHRASES, TEMPLATES
from skyledger.llm.words import (
    let,
    null_to_empty_string,
    null_to_empty_array,
    index_range,
    terms,
    extract_terms,
)
from skyledger.scratch import materialize

# A newline ends a block only after a sentence or a blank line, so line-wrapped sentences are not split.
_BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*\n"
_MAX_TEMPLATE_WORDS = 1_000_000

Template = tuple[str, frozenset[str]]


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return the `doc_id`, `n_words` and detected licenses for each row.

    - `mentions`: the 0-based start position (`word`) and `label` of each occurrence of one of the `phrases`
    - `notices`: the 0-based `block` index, `label` and `containment` of each text block that contains
      at least a `threshold` fraction of the distinct words in one of the `templates`

    Both arrays are sorted, and are empty for null or empty text. Matching ignores punctuation and ASCII
    case. The text is read once and never shuffled: only words that appear in a template are retained.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    word_sets = [
        (label, frozenset(extract_terms(text)))
        for label, texts in templates.items()
        for text in texts
    ]
    if sum(len(words) for _, words in word_sets) > _MAX_TEMPLATE_WORDS:
        raise ValueError(
            "too many templates to send to every executor; scan for them in parts"
        )
    vocabulary = sorted({word for _, words in word_sets for word in words})
    scanned = materialize(_scan_documents(docs, vocabulary, phrases))
    blocks = scanned.select("row", posexplode("blocks").alias("block", "words"))
    notices = _match_templates(
        blocks, word_sets, _sort_words_by_rarity(blocks, vocabulary), threshold
    )
    notices_agg = sort_array(
        collect_set(struct("block", "label", "containment"))
    ).alias("notices")
    joined = scanned.join(notices.groupBy("row").agg(notices_agg), "row", "left")
    return joined.select(
        "doc_id", "n_words", "mentions", null_to_empty_array("notices").alias("notices")
    )


def _scan_documents(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    def extract_template_words(block: Column) -> Column:
        return array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    def summarize(blocks: Column) -> Column:
        return let(
            flatten(blocks),
            lambda words: struct(
                size(words).cast("long").alias("n_words"),
                _find_mentions(words, phrases).alias("mentions"),
                transform(blocks, extract_template_words).alias("blocks"),
            ),
        )

    tokenized_blocks = transform(
        split(null_to_empty_string("text"), _BLOCK_END_PATTERN), terms
    )
    scanned = docs.select("doc_id", let(tokenized_blocks, summarize).alias("summary"))
    return scanned.select(
        monotonically_increasing_id().alias("row"), "doc_id", "summary.*"
    )


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return array(
                *(words[start + offset] for offset in range(len(phrase)))
            ) == lit(phrase)

        starts = F.filter(index_range(size(words) - len(phrase) + 1), matches_at)
        matches = transform(
            starts, lambda start: struct(start.alias("word"), lit(label).alias("label"))
        )
        return null_to_empty_array(
            when(array_contains(words, max(phrase, key=len)), matches)
        )

    empty = array().cast("array<struct<word: bigint, label: string>>")
    tokenized = ((extract_terms(phrase), label) for phrase, label in phrases.items())
    return sort_array(
        concat(
            empty,
            *(find_occurrences(phrase, label) for phrase, label in tokenized if phrase),
        )
    )


def _sort_words_by_rarity(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by the number of corpus blocks containing each word, rarest first."""
    frequency = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: frequency.get(word, 0))


def _build_prefix_index(
    spark: SparkSession,
    templates: list[Template],
    word_order: list[str],
    threshold: float,
) -> DataFrame:
    """Index each template by its rarest words, using one more word than a matching block can be missing."""
    rank = {word: position for position, word in enumerate(word_order, start=1)}
    entries = []
    for template_id, (_, words) in enumerate(templates):
        min_overlap = math.ceil(round(threshold * len(words), 9))
        prefix = sorted(words, key=rank.get)[: len(words) - min_overlap + 1]
        entries += [(word, rank[word], template_id, min_overlap) for word in prefix]
    return create_literal_table(
        spark, entries, "word string, rank int, template int, needed int"
    )


def _match_templates(
    blocks: DataFrame,
    templates: list[Template],
    word_order: list[str],
    threshold: float,
) -> DataFrame:
    spark = blocks.sparkSession
    min_overlap = col("needed")
    index = _build_prefix_index(spark, templates, word_order, threshold)
    candidates = blocks.withColumn("word", explode("words")).join(
        broadcast(index), "word"
    )
    ranking = lit(word_order).cast("array<string>")
    # Positional filter: a pair is matched on its rarest shared word, so all other shared words rank after it.
    suffix = F.filter(
        "words", lambda word: array_position(ranking, word) >= col("rank")
    )
    filtered = candidates.filter(size("words") >= min_overlap).filter(
        size(suffix) >= min_overlap
    )
    template_rows = [
        (template_id, label, sorted(words))
        for template_id, (label, words) in enumerate(templates)
    ]
    template_table = create_literal_table(
        spark, template_rows, "template int, label string, wanted array<string>"
    )
    overlap = size(array_intersect("words", "wanted"))
    verified = filtered.join(broadcast(template_table), "template").filter(
        overlap >= min_overlap
    )
    return verified.select(
        "row", "block", "label", (overlap / size("wanted")).alias("containment")
    )
