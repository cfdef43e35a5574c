"""Secret scanning with regex rules, plus a character-level CNN that classifies the remaining candidate strings."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, left, lit, right, xxhash64

from skyledger.llm import char_cnn
from skyledger.llm.batches import Batches, runs, split_batches
from skyledger.llm.optimizers import Adam, Weights, sigmoid
from skyledger.llm.secret_examples import generate_synthetic_findings
from skyledger.llm.words import null_to_empty_string
from skyledger.scratch import workspace

# Secret kind -> (regex pattern, capture group of the value, minimum value length).
RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
LEARNED_KIND = "learned"

_KINDS = [*RULES, LEARNED_KIND]
_VALUE_PATTERN = re.compile(r"(?P<assigned>[!#-&(-+\--~]{6,})")
_ASSIGNMENT_PATTERN = rf"""[:=] *["']?(?:Bearer |Basic )?{_VALUE_PATTERN.pattern}"""
_CANDIDATE_PATTERN = re.compile(
    rf"{_ASSIGNMENT_PATTERN}|(?P<bare>[A-Za-z0-9+/_.-]{{8,}}(?:=+(?![!-~]))?)"
)
# Passwords can contain separators, so a separator only ends a URL or connection string field if a field name follows.
_SEPARATORS = "&;?"
_FIELD_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+=")
_FIELD_PATTERN = re.compile(
    rf"[^{_SEPARATORS}]+(?:[{_SEPARATORS}]++(?!{_FIELD_NAME_PATTERN.pattern})[^{_SEPARATORS}]+)*"
)
_MACHINE_GENERATED_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]|[A-Z]{16}")
_UNCOVERED_PATTERN = re.compile(rb"\0+")
# Every rule match and candidate contains one of these patterns, so texts without them can be skipped.
_PREFILTER_PATTERN = r"[0-9:=]|[a-z][A-Z]|[A-Z]{16}|[a-f]{24}"
_CONTEXT_CHARACTERS = 24
_CHUNK_CHARACTERS = 1024
_CHARACTERS_PER_BATCH = 1 << 14
_FINDING_SCHEMA = "before string, value string, after string, secret boolean"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)

Span = tuple[int, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the secret detector.

    The dataset has up to `max_findings` distinct findings per label, sampled by hash, plus `generated`
    synthetic findings. A quarter is held out to calibrate probabilities and select the decision
    threshold, which is 0.5 unless a lower value is needed to reach `min_recall`.
    """

    max_findings: int = 1000
    generated: int = 3000
    min_recall: float = 0.98
    steps: int = 300
    batch: int = 48
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class SecretDetector:
    weights: Weights
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, examples: Sequence[char_cnn.Example]) -> np.ndarray:
        return sigmoid(
            self.slope * _score_examples(self.weights, examples) + self.intercept
        )


def label_findings_by_rules(docs: DataFrame) -> DataFrame:
    """Extract each candidate as `before`, `value` and `after`, with a rule-based label in place of a manual one.

    `secret` is true if a rule matches, false for short values outside an assignment, and null otherwise,
    including for the unmatched parts of a partly matched candidate. Null rows are worth labelling manually.
    """

    def extract_findings(text: str) -> Iterator[dict]:
        for (
            (start, end),
            is_assigned,
            overlaps_rule,
            uncovered_spans,
        ) in _find_candidates(text, _find_rule_spans(text)):
            is_secret = (
                True
                if overlaps_rule
                else None if is_assigned or end - start >= 20 else False
            )
            for span, label in (
                dict.fromkeys(uncovered_spans) | {(start, end): is_secret}
            ).items():
                yield dict(
                    zip(
                        ["before", "value", "after"], _extract_with_context(text, *span)
                    ),
                    secret=label,
                )

    def label_batches(batches: Batches) -> Batches:
        schema = pa.schema(
            {
                "before": pa.string(),
                "value": pa.string(),
                "after": pa.string(),
                "secret": pa.bool_(),
            }
        )
        for batch in split_batches(batches):
            findings = [
                finding
                for _, text in _prefilter_texts(batch["text"])
                for finding in extract_findings(text)
            ]
            yield pa.RecordBatch.from_pylist(findings, schema)

    return docs.select("text").mapInArrow(label_batches, _FINDING_SCHEMA)


def train_secret_detector(
    findings_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SecretDetector:
    """Train the detector on findings with a `value`, its `before` and `after` context, and a `secret` label.

    Null strings are treated as empty, and findings with a null label are ignored. If there are no
    findings, the model is trained on synthetic data only.
    """
    rows = [
        *_sample_findings(findings_df, config),
        *generate_synthetic_findings(config.generated, config.seed),
    ]
    examples = [
        (before[-_CONTEXT_CHARACTERS:], value, after[:_CONTEXT_CHARACTERS])
        for before, value, after, _ in rows
    ]
    labels = np.array([is_secret for *_, is_secret in rows], bool)
    if min(labels.sum(), (~labels).sum()) < 4:
        raise ValueError(
            "training needs at least four secrets and four harmless findings"
        )
    rng = np.random.default_rng(config.seed)
    indices_by_label = np.lexsort([rng.random(len(rows)), labels])
    val_indices = indices_by_label[::4]
    train_indices = np.delete(indices_by_label, np.s_[::4])

    weights = char_cnn.initial_weights(rng)
    optimizer = Adam(weights, config.rate, config.steps)
    for batch_indices in rng.choice(train_indices, (config.steps, config.batch)):
        optimizer.step(
            char_cnn.gradients(
                weights, [examples[i] for i in batch_indices], labels[batch_indices]
            )
        )

    val_scores = _score_examples(weights, [examples[i] for i in val_indices])
    val_labels = labels[val_indices]
    slope, intercept = _calibrate(val_scores, val_labels)
    positive_probs = sigmoid(slope * val_scores[val_labels] + intercept)
    threshold = min(
        0.5, np.quantile(positive_probs, 1 - config.min_recall, method="lower")
    )
    return SecretDetector(weights, slope, intercept, float(threshold))


def scan_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`, `probability`), sorted by start and then by `RULES` order.

    Offsets are in code points, and `end` is exclusive. Rule matches are always reported. Candidates,
    or parts of candidates, that no rule covers are reported as `learned` if they meet the detector's
    threshold. Null and empty texts give an empty array. Each row is scanned using only its own text,
    so no shuffle is needed.
    """

    @arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
    )
    def find_secrets(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_detect_secrets(batch["text"], detector) for batch in batches]
        )

    return docs.withColumn("secrets", find_secrets("text"))


def _detect_secrets(texts: pa.Array, detector: SecretDetector) -> pa.Array:
    locations, examples = [], []
    for row_index, text in _prefilter_texts(texts):
        rule_matches = _find_rule_spans(text)
        candidates = [
            (LEARNED_KIND, span, span)
            for *_, uncovered_spans in _find_candidates(text, rule_matches)
            for span in uncovered_spans
        ]
        for kind, span, value_span in sorted(
            rule_matches + candidates,
            key=lambda match: (match[1][0], _KINDS.index(match[0])),
        ):
            locations.append((row_index, kind, span))
            examples.append(_extract_with_context(text, *value_span))
    secrets = [[] for _ in range(len(texts))]
    for (row_index, kind, span), probability in zip(
        locations, detector.probabilities(examples)
    ):
        if kind != LEARNED_KIND or probability >= detector.threshold:
            secrets[row_index].append((kind, *span, probability))
    return pa.array(secrets, pa.list_(_SPAN_TYPE))


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _find_rule_spans(text: str) -> list[tuple[str, Span, Span]]:
    """Return `(kind, match_span, value_span)` for each rule match."""
    return [
        (kind, match.span(), match.span(group))
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]


def _find_candidates(
    text: str, rule_matches: list[tuple[str, Span, Span]]
) -> Iterator[tuple[Span, bool, bool, list[Span]]]:
    """Yield `(span, is_assigned, overlaps_rule, uncovered_spans)` for each candidate."""
    coverage_mask = bytearray(len(text))
    for _, (start, end), _ in rule_matches:
        coverage_mask[start:end] = b"\1" * (end - start)
    for (start, end), is_assigned in _find_value_spans(
        text, _CANDIDATE_PATTERN, 0, len(text)
    ):
        overlaps_rule = 1 in coverage_mask[start:end]
        uncovered_spans = (
            list(_find_uncovered_spans(text, coverage_mask, (start, end), is_assigned))
            if overlaps_rule
            else [(start, end)]
        )
        yield (start, end), is_assigned, overlaps_rule, uncovered_spans


def _find_uncovered_spans(
    text: str, coverage_mask: bytearray, candidate: Span, is_assigned: bool
) -> Iterator[Span]:
    """Yield a candidate's value spans that no rule covers. Unnamed fields count as part of the assigned value."""
    for gap in _UNCOVERED_PATTERN.finditer(coverage_mask, *candidate):
        for field in _FIELD_PATTERN.finditer(text, *gap.span()):
            has_name = text[
                field.start() - 1
            ] in _SEPARATORS and _FIELD_NAME_PATTERN.match(field[0])
            pattern = (
                _VALUE_PATTERN if is_assigned and not has_name else _CANDIDATE_PATTERN
            )
            yield from (
                span for span, _ in _find_value_spans(text, pattern, *field.span())
            )


def _find_value_spans(
    text: str, pattern: re.Pattern, pos: int, endpos: int
) -> Iterator[tuple[Span, bool]]:
    """Yield `(span, is_assigned)` for each assigned or machine-generated value between `pos` and `endpos`."""
    for match in pattern.finditer(text, pos, endpos):
        is_assigned = match.lastgroup == "assigned"
        start = match.start(match.lastgroup)
        value = match[match.lastgroup]
        if is_assigned or _MACHINE_GENERATED_PATTERN.search(value):
            yield (start, start + len(value.rstrip(".") or value)), is_assigned


def _extract_with_context(text: str, start: int, end: int) -> char_cnn.Example:
    return (
        text[max(0, start - _CONTEXT_CHARACTERS) : start],
        text[start:end],
        text[end : end + _CONTEXT_CHARACTERS],
    )


def _score_examples(
    weights: Weights, examples: Sequence[char_cnn.Example]
) -> np.ndarray:
    """Score each example. Long values are split into chunks to bound memory use and take the maximum chunk score."""
    example_indices, chunks = [], []
    for example_index, (before, value, after) in enumerate(examples):
        for start in range(0, len(value) or 1, _CHUNK_CHARACTERS):
            example_indices.append(example_index)
            chunks.append((before, value[start : start + _CHUNK_CHARACTERS], after))
    scores = np.full(len(examples), -np.inf)
    for batch_slice in runs(
        np.array([len(value) + 2 * _CONTEXT_CHARACTERS for _, value, _ in chunks]),
        _CHARACTERS_PER_BATCH,
    ):
        np.maximum.at(
            scores,
            example_indices[batch_slice],
            char_cnn.scores(weights, chunks[batch_slice]),
        )
    return scores


def _sample_findings(
    findings_df: DataFrame, config: TrainingConfig
) -> list[tuple[str, str, str, bool]]:
    examples_df = findings_df.filter(col("secret").isNotNull()).select(
        right(null_to_empty_string("before"), lit(_CONTEXT_CHARACTERS)).alias("before"),
        left(null_to_empty_string("value"), lit(_CHUNK_CHARACTERS)).alias("value"),
        left(null_to_empty_string("after"), lit(_CONTEXT_CHARACTERS)).alias("after"),
        "secret",
    )
    with workspace(findings_df.sparkSession) as persist:
        shuffled_df = persist(examples_df.distinct()).orderBy(
            xxhash64(*examples_df.columns, lit(config.seed))
        )
        samples = (
            shuffled_df.filter(col("secret") == label).take(config.max_findings)
            for label in (False, True)
        )
        return [tuple(row) for rows in samples for row in rows]


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method, with targets smoothed by class size."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    features = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, features.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])
