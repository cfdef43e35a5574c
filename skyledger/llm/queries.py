"""Reports that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from skyledger.llm.decontamination import mark_contamination
from skyledger.llm.language_id import identify_languages, train_language_identifier
from skyledger.llm.language_model import score_documents, train_language_model
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.line_dedup import remove_similar_lines
from skyledger.llm.packing import tokenize_into_pieces, pack_pieces
from skyledger.llm.quality import apply_quality_rules
from skyledger.llm.secret_scan import (
    RULES,
    label_findings_by_rules,
    scan_secrets,
    train_secret_detector,
)
from skyledger.llm.simhash import group_near_duplicates
from skyledger.llm.urls import classify_urls, mine_block_rules, build_url_list
from skyledger.operators.keyed import join_skewed
from skyledger.sources.tables import read_input, read_inputs

# Allowlist and blocklist entries for hosts and paths. These take precedence over the labels.
URL_VERDICTS = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# DuckDB SQL equivalent of `contamination_report`, which joins all n-grams of the documents and benchmark items.
CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM worded WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, start, n, array_to_string(words[start + 1:start + n], ' ') AS phrase
    FROM (SELECT *, unnest(range(len(words) - n + 1)) AS start FROM worded, lengths)
    WHERE doc_id IS NOT NULL OR n = least(len(words), 10)
), hits AS (
    SELECT found.doc_id, wanted.item_id::VARCHAR AS item, unnest(range(found.start, found.start + found.n)) AS place
    FROM windows found JOIN windows wanted ON found.phrase = wanted.phrase AND wanted.doc_id IS NULL
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id, len(words)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the tokenizer used to build training sequences. `folder` defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether enough text remains after per-source boilerplate removal."""
    quality_df = apply_quality_rules(read_documents(spark, data_dir))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    boilerplate_cols = [_count_items("removed_lines", "n_removed_lines"), "depleted"]
    return quality_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", *boilerplate_cols
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a digest of the matched item ids."""
    marked_df = mark_contamination(
        read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
    return marked_df.select(
        "doc_id",
        "n_words",
        _count_items("hit_words", "n_hit"),
        _count_items("item_ids", "n_items"),
        sha2(_join_distinct_sorted(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out one of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores_df = score_documents(docs, model)
    return scores_df.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after removing near duplicates of earlier lines, with the removed line numbers."""
    deduped_df = remove_similar_lines(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "text", _count_items("removed_lines", "n_removed"), "removed_lines"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, using a detector trained on rule-labelled findings from the corpus."""
    docs = read_documents(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return scan_secrets(
        docs, train_secret_detector(label_findings_by_rules(docs))
    ).select(
        "doc_id",
        *(_count_items(filter_by_kind(kind), f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the corpus, holding out one of four folds."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    predictions_df = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "lang_share")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses found in each document. `score` is the highest template containment, or 0 if none matches."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count_items("mentions", "n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _join_distinct_sorted(col("mentions.label")).alias("base_labels"),
        _join_distinct_sorted(concat("mentions.label", "notices.label")).alias(
            "labels"
        ),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the URL list, falling back to rules mined from the list and the labels.

    Pages join to labels on the document id in the URL path, and are unwanted if labelled low quality or toxic.
    """
    pages_df, labels_df = read_inputs(spark, data_dir, "pages", "labels")
    doc_id = regexp_extract("url", r"[^/]/(\d+)", 1).try_cast("long").alias("doc_id")
    unwanted = ((col("quality") == 0) | (col("toxic") == 1)).alias("unwanted")
    labelled_df = join_skewed(
        pages_df.select("url", doc_id),
        labels_df.select("doc_id", unwanted),
        ["doc_id"],
        "left",
    )
    url_list = build_url_list(spark, URL_VERDICTS)
    return classify_urls(pages_df, url_list, mine_block_rules(labelled_df, url_list))


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the packed training sequences, replacing token ids with a checksum."""
    pieces_df = tokenize_into_pieces(
        read_documents(spark, data_dir), get_tokenizer_path(tokenizer_dir)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the lowest id in its connected component of near duplicates."""
    groups_df = group_near_duplicates(read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _is_held_out(folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2).alias("held_out")


def _count_items(items: Column | str, name: str) -> Column:
    return size(items).cast("long").alias(name)


def _join_distinct_sorted(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
