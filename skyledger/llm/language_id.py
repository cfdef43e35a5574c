"""Language identification using a byte-level GRU whose predictions are pooled over each document's letters."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from skyledger.llm import byte_gru
from skyledger.llm.batches import to_utf8_bytes, split_batches
from skyledger.llm.corpus import temp_column_name, with_struct_fields
from skyledger.llm.optimizers import Adam, Weights

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, lang_share: double>"
_EXCERPT_CHARACTERS = 1024
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the language identifier.

    Training uses one excerpt from each of at most `max_documents` labelled documents, sampled by hash
    with an equal quota per language. Texts are split into consecutive windows of `window` bytes.
    """

    max_documents: int = 4000
    hidden: int = 8
    window: int = 64
    steps: int = 250
    batch: int = 128
    rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    weights: Weights
    window: int

    def pool(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text and language, the mean letter probability and the fraction of letters assigned to it."""
        windows, text_indices = _encode_windows(texts, self.window)
        totals = np.zeros((len(texts), 2, len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            chunk = slice(start, start + _WINDOWS_PER_BATCH)
            symbols = np.ascontiguousarray(windows[chunk].T)
            probs = byte_gru.probabilities(self.weights, symbols)
            letter_mask = _is_letter(symbols)
            sums = [
                (probs * letter_mask).sum(axis=1),
                ((probs == probs.max(axis=0)) & letter_mask).sum(axis=1),
            ]
            np.add.at(totals, text_indices[chunk], np.stack(sums).transpose(2, 0, 1))
        totals /= np.maximum(totals.sum(axis=2, keepdims=True), 1e-9)
        return totals[:, 0], totals[:, 1]


def train_language_identifier(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train the model on `text` and `lang`, ignoring rows with a null label or no letters.

    The result is independent of input partitioning. If there are no valid rows, `languages` is empty.
    """
    examples = _sample_excerpts(labelled, config)
    languages = tuple(sorted({lang for lang, _ in examples}))
    rng = np.random.default_rng(config.seed)
    weights = byte_gru.init_weights(config.hidden, len(languages), rng)
    if len(languages) > 1:
        windows, text_indices = _encode_windows(
            [text.encode() for _, text in examples], config.window
        )
        labels = np.array([languages.index(lang) for lang, _ in examples])[text_indices]
        sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
        optimizer = Adam(weights, config.rate, config.steps)
        for minibatch in rng.choice(
            len(windows), (config.steps, config.batch), p=sampling_probs
        ):
            symbols = np.ascontiguousarray(windows[minibatch].T)
            loss_weights = _is_letter(symbols) / np.float32(symbols.size)
            optimizer.step(
                byte_gru.compute_gradients(
                    weights, symbols, labels[minibatch], loss_weights
                )
            )
    return LanguageIdentifier(languages, weights, config.window)


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, `score` (its pooled probability) and `lang_share` (the fraction of letters assigned to it).

    Uses the full text and no other column, and requires no shuffle. Ties resolve to the first language
    in sorted order. Null texts and texts without letters get `und` with score 0, as do all texts if the
    model has no languages.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language scores at least `min_score` and is in `languages`, if given.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    pred_col = temp_column_name()
    is_allowed = col(pred_col)["lang_pred"].isin(
        [*(model.languages if languages is None else languages)]
    )
    is_confident = (col(pred_col)["score"] >= min_score) & (col(pred_col)["score"] > 0)
    return (
        docs.withColumn(pred_col, _predict_language(model))
        .filter(is_allowed & is_confident)
        .drop(pred_col)
    )


def _predict_language(model: LanguageIdentifier) -> Column:
    if not model.languages:
        return struct(*map(lit, [UNDETERMINED, 0.0, 0.0])).cast(_PREDICTION_SCHEMA)

    def predict_batch(texts: pa.Array) -> pa.Array:
        mean_probs, shares = model.pool(to_utf8_bytes(texts))
        best = np.arange(len(texts)), mean_probs.argmax(axis=1)
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        labels = pc.if_else(
            has_letter, pa.array(model.languages).take(best[1]), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [labels, mean_probs[best] * has_letter, shares[best] * has_letter],
            ["lang_pred", "score", "lang_share"],
        )

    @arrow_udf(_PREDICTION_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict_batch(batch["text"])
                for batch in split_batches([pa.record_batch({"text": texts})])
            ]
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each field a filter references.
    return identify.asNondeterministic()("text")


def _sample_excerpts(
    labelled: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    """Take a stratified sample: the lowest-hash texts of each language, up to about its quota and at least one."""
    valid_docs = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    text_hash = xxhash64("text", lit(config.seed))
    sample_key = (pmod(text_hash, lit(1 << 48)) + 1) / (1 << 48)
    per_language = valid_docs.groupBy("lang").agg(
        F.count("*").alias("size"), F.min(sample_key)
    )
    languages = per_language.orderBy(desc("size"), "lang").take(config.max_documents)
    if not languages:
        return []
    thresholds = {
        lang: max(config.max_documents / len(languages) / size, min_key)
        for lang, size, min_key in languages
    }
    priority = (
        sample_key
        / create_map(*(lit(value) for entry in thresholds.items() for value in entry))[
            col("lang")
        ]
    )
    start = (
        pmod(text_hash, greatest(length("text") - _EXCERPT_CHARACTERS, lit(0)) + 1) + 1
    )
    excerpts = valid_docs.select(
        priority.alias("turn"),
        "lang",
        substring("text", start, _EXCERPT_CHARACTERS).alias("excerpt"),
    )
    sampled = excerpts.filter("turn <= 1").distinct().orderBy(*excerpts.columns)
    return [(row["lang"], row["excerpt"]) for row in sampled.take(config.max_documents)]


def _encode_windows(
    texts: Sequence[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased, space-padded windows of `window_size` bytes and the source text index of each."""
    counts = [-(-len(text) // window_size) for text in texts]
    padded = b"".join(
        text.ljust(count * window_size) for text, count in zip(texts, counts)
    ).lower()
    return np.frombuffer(padded, np.uint8).reshape(-1, window_size), np.repeat(
        np.arange(len(texts)), counts
    )


def _is_letter(symbols: np.ndarray) -> np.ndarray:
    return (symbols >= 0x80) | ((symbols >= ord("a")) & (symbols <= ord("z")))
