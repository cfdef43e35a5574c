"""Document scoring with a neural language model trained on the full corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
"""

import copy
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from skyledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    flatten,
    mix64,
    concat_ranges,
    split_batches,
    sum_partition_vectors,
)
from skyledger.llm.log_bilinear import LogBilinear
from skyledger.operators.keyed import join_skewed
from skyledger.scratch import materialize

# The first two vocabulary ids are reserved. Their tokens cannot collide with real words.
_END, _RARE = 0, 1
_RESERVED_TOKENS = ["", " "]
_MAX_FREQUENT_WORD_BYTES = 64
_TOKENS_PER_BATCH = 6000
_MIN_TOKENS_PER_OOV_BUCKET = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The `vocabulary` most frequent words get their own token ids. All others are hashed into
    `stand_ins` out-of-vocabulary (OOV) buckets, or fewer if there are too few tokens to train that many.
    Each bucket has its own context and target embeddings, and its probability is split among its words
    in proportion to their add-one smoothed counts. Training runs for a single epoch:
    the documents are split across `merges` rounds, each task trains on its partition of a round, and
    the tasks' weights are averaged before the next round. Counts for at most `frequent_words` words
    are broadcast and the rest are joined; this limit does not affect the counts themselves.
    """

    vocabulary: int = 4096
    dimension: int = 16
    context: int = 2
    noise: int = 8
    batch: int = 4096
    rate: float = 0.1
    merges: int = 2
    frequent_words: int = 200_000
    seed: int = 0
    stand_ins: int = 12_288


@dataclass(frozen=True)
class Vocabulary:
    """In-vocabulary `words`, indexed by token id, and the OOV bucket ids (`stand_ins`) for all other words."""

    words: pa.Array
    stand_ins: np.ndarray

    def is_rare(self, ranks: np.ndarray) -> np.ndarray:
        return (ranks == _RARE) | (ranks >= len(self.words))

    def ids(self, tokens: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Return the id of each token, given its rank in any list that starts with `words`."""
        ids, is_oov = ranks.copy(), self.is_rare(ranks)
        ids[is_oov] = self.stand_ins[
            _hash_words(tokens.filter(is_oov)) % len(self.stand_ins)
        ]
        return ids


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Per token id, `totals` sums the add-one smoothed counts of its words and one unseen word."""

    network: LogBilinear
    vocabulary: Vocabulary
    totals: np.ndarray
    counts: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens in `text` and train the network on them.

    Every row is used; null or empty texts contribute only an end token. Counts are exact, and weights are
    reproducible for the same input partitioning. An empty input produces a model with no known words.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: there are fewer than sqrt(2 * n_tokens) distinct counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    frequent = _select_frequent_words(counts, histogram, config.frequent_words)
    n_tokens = sum(count * n for count, n in histogram)
    n_distinct = sum(n for _, n in histogram)

    freqs = frequent["count"].to_numpy()
    # Words seen only once go to the OOV buckets so that the buckets also get training data.
    vocab_size = min(
        config.vocabulary,
        len(_RESERVED_TOKENS) + np.count_nonzero(freqs[len(_RESERVED_TOKENS) :] > 1),
    )
    n_oov_buckets = np.clip(
        (n_tokens - freqs[:vocab_size].sum()) // _MIN_TOKENS_PER_OOV_BUCKET,
        1,
        config.stand_ins,
    )
    oov_ids = np.append(_RARE, vocab_size + np.arange(n_oov_buckets - 1))
    vocabulary = Vocabulary(
        pa.array(frequent["word"][:vocab_size].to_pylist(), pa.string()), oov_ids
    )
    token_counts, n_words = _count_entries(counts, vocabulary)
    network = LogBilinear(
        np.maximum(token_counts, 1), config.dimension, config.context, config.seed
    )
    for round_index in range(config.merges):
        round_texts = texts.filter(
            pmod(xxhash64("text"), lit(config.merges)) == round_index
        )
        _train_and_average(network, round_texts, vocabulary, config)
    return LanguageModel(
        network,
        vocabulary,
        token_counts + n_words + 1,
        counts,
        frequent,
        n_tokens,
        n_distinct,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities per row.

    `score` comes from the network and `base_score` from an add-one smoothed unigram model. Both are
    normalised over the training words plus one unseen word (one per OOV bucket for the network). Null or
    empty texts are scored as a single end token. Null and duplicate ids are preserved, and other columns
    are ignored. Only infrequent words are shuffled.
    """
    scored = materialize(
        _score_locally(docs, model).withColumn("row", monotonically_increasing_id())
    )
    infrequent = join_skewed(
        scored.select("row", explode("infrequent").alias("word")),
        model.counts,
        ["word"],
    )
    sums = infrequent.groupBy("row").agg(
        F.count("*").alias("n_more"), F.sum(log10(col("count") + 1)).alias("more")
    )
    normalizer = model.n_tokens + model.n_distinct + 1
    infrequent_log_sum = coalesce("more", lit(0.0))
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_more", lit(0))).alias("n_known"),
        (
            col("unigram")
            + infrequent_log_sum
            - col("n_tokens") * math.log10(normalizer)
        ).alias("base_score"),
        (col("neural") + infrequent_log_sum).alias("score"),
    )


def _score_locally(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute map-side partial scores from the network and broadcast counts, and list each row's infrequent words."""
    network = model.network
    frequent_bc = docs.sparkSession.sparkContext.broadcast(model.frequent)
    vocabulary = model.vocabulary
    log_totals = np.log10(model.totals)

    def score_partition(batches: Batches) -> Batches:
        words = frequent_bc.value["word"].combine_chunks()
        counts = frequent_bc.value["count"].to_numpy()
        log_counts = np.log10(counts + 1)
        for batch in split_batches(batches, max_bytes=1 << 22):
            tokens, lengths = _tokens(batch["text"])
            ranks = _lookup_token_ids(tokens, words)
            ids = vocabulary.ids(tokens, ranks)
            contexts = _build_contexts(ids, lengths, len(network.weights["places"]))
            chunks = (
                slice(start, start + _TOKENS_PER_BATCH)
                for start in range(0, len(ids), _TOKENS_PER_BATCH)
            )
            log_probs = np.concatenate(
                [
                    network.log_probabilities(contexts[:, chunk], ids[chunk])
                    for chunk in chunks
                ]
            )
            per_token = {
                "n_known": counts[ranks] > 0,
                "unigram": log_counts[ranks],
                "neural": log_probs / math.log(10)
                + (log_counts[ranks] - log_totals[ids]) * vocabulary.is_rare(ranks),
                "infrequent": ranks == _RARE,
            }
            sums = {
                name: np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
                for name, values in per_token.items()
            }
            sums["infrequent"] = pa.ListArray.from_arrays(
                lengths_to_offsets(sums["infrequent"]), tokens.filter(ranks == _RARE)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": lengths, **sums}
            )

    base_schema = "doc_id bigint, n_tokens bigint, n_known bigint"
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        score_partition,
        f"{base_schema}, unigram double, neural double, infrequent array<string>",
    )


def _train_and_average(
    network: LogBilinear,
    texts: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig,
) -> None:
    """Run one round of parameter averaging. Tasks emit deltas, so unchanged weights are not shuffled."""

    def train_partition(batches: Batches) -> np.ndarray:
        replica, n_tokens = copy.deepcopy(network), 0
        rng = np.random.default_rng([config.seed, TaskContext.get().partitionId()])
        for batch in split_batches(batches):
            tokens, lengths = _tokens(batch["text"])
            ids = vocabulary.ids(tokens, _lookup_token_ids(tokens, vocabulary.words))
            contexts = _build_contexts(ids, lengths, config.context)
            for minibatch in np.array_split(
                rng.permutation(len(ids)), math.ceil(len(ids) / config.batch)
            ):
                replica.learn(
                    contexts.take(minibatch, axis=1),
                    ids[minibatch],
                    config.noise,
                    config.rate,
                    rng,
                )
            n_tokens += len(ids)
        return n_tokens * np.append(replica.state() - network.state(), 1)

    weighted_sum = sum_partition_vectors(
        texts, train_partition, len(network.state()) + 1, np.float32
    )
    if weighted_sum[-1]:
        network.restore(network.state() + weighted_sum[:-1] / weighted_sum[-1])


def _count_tokens(batches: Batches) -> Batches:
    for batch in split_batches(batches, max_bytes=1 << 24):
        yield pa.record_batch(
            pc.value_counts(_tokens(batch["text"])[0]).flatten(), ["word", "count"]
        )


def _count_entries(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return a two-row array with the training token count and the distinct word count of each token id."""
    n_ids = len(vocabulary.words) + len(vocabulary.stand_ins) - 1

    def count_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros((2, n_ids))
        for batch in split_batches(batches, "word"):
            ids = vocabulary.ids(
                batch["word"], _lookup_token_ids(batch["word"], vocabulary.words)
            )
            sums += [
                np.bincount(ids, weights, n_ids)
                for weights in (batch["count"].to_numpy(), None)
            ]
        return sums.ravel()

    return sum_partition_vectors(counts, count_partition, 2 * n_ids).reshape(2, n_ids)


def _select_frequent_words(
    counts: DataFrame, histogram: list[tuple[int, int]], limit: int
) -> pa.Table:
    """Return the reserved tokens followed by at most `limit` short words in descending order of count."""
    cumulative_words = np.cumsum([n_words for _, n_words in histogram])
    cutoff = max(
        (
            count
            for (count, _), n_words in zip(histogram, cumulative_words)
            if n_words > limit
        ),
        default=0,
    )
    is_eligible = (col("count") > cutoff) & (
        octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    )
    frequent = counts.filter(
        is_eligible | (col("word") == _RESERVED_TOKENS[_END])
    ).toArrow()
    is_end = pc.field("word") == _RESERVED_TOKENS[_END]
    reserved = pa.table(
        [_RESERVED_TOKENS, [sum(frequent.filter(is_end)["count"].to_pylist()), 0]],
        schema=frequent.schema,
    )
    return pa.concat_tables(
        [
            reserved,
            frequent.filter(~is_end).sort_by(
                [("count", "descending"), ("word", "ascending")]
            ),
        ]
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count per text. A trailing space produces the empty end token."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return token_lists.flatten(), token_lists.value_lengths().to_numpy().astype(
        np.int64
    )


def _lookup_token_ids(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, vocabulary).fill_null(_RARE).to_numpy().astype(np.intp)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash all bytes of each word, deterministically across processes. Words must be non-empty."""
    values, offsets = flatten(words)
    indexed_bytes = (concat_ranges(1, np.diff(offsets)) << 8 | values).view(np.uint64)
    return np.add.reduceat(mix64(indexed_bytes), offsets[:-1])


def _build_contexts(
    ids: np.ndarray, lengths: np.ndarray, context_size: int
) -> np.ndarray:
    """Build the context matrix: row k holds the ids lagged by k + 1, padded with `_END` at the start of each text."""
    positions = concat_ranges(0, lengths)
    return np.stack(
        [
            np.where(positions >= lag, np.roll(ids, lag), _END)
            for lag in range(1, context_size + 1)
        ]
    )
