"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All
stages except the last preserve their input columns. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from skyledger.functions.evaluation import evaluate_once
from skyledger.llm.corpus import temp_column_name
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.language_id import filter_by_language, train_language_identifier
from skyledger.llm.line_dedup import remove_similar_lines
from skyledger.llm.packing import tokenize_into_pieces, pack_pieces
from skyledger.llm.queries import read_documents, get_tokenizer_path
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.words import has_word
from skyledger.scratch import materialize, workspace
from skyledger.sources.tables import read_input


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the languages in `lang`. Drop null texts and texts without letters."""
    return filter_by_language(docs, train_language_identifier(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and update `n_chars`. Drop modified documents with no words left."""
    removed_lines_col = temp_column_name()
    is_modified = size(removed_lines_col) > 0
    deduplicated = remove_similar_lines(docs, report_as=removed_lines_col).withColumn(
        "text", evaluate_once(col("text"))
    )
    cleaned = deduplicated.filter(~is_modified | has_word(col("text")))
    return cleaned.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    ).drop(removed_lines_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a `benchmark` item, or an entire shorter item. Keep null texts."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, sequence and offset of each document piece. A null text yields only an end token."""
    return pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path()).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written to shared storage before the next stage reads it."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
