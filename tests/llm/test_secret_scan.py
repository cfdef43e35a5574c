"""Tests for secret scanning. All credentials are fake."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from skyledger.llm.queries import secret_report
from skyledger.llm.secret_examples import generate_synthetic_findings
from skyledger.llm.secret_scan import (
    TrainingConfig,
    scan_secrets,
    train_secret_detector,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows

FINDINGS_SCHEMA = "before STRING, value STRING, after STRING, secret BOOLEAN"
FRAGMENTS = [
    "PassWord",
    "api_key",
    "apikey",
    "token",
    "ſecret",
    "=",
    " : ",
    '"',
    " ",
    "\n",
    "😀",
    "abc",
    "x9/+.-_",
]
FRAGMENTS += [
    "AKIA",
    "EXAMPLE0",
    "AKIAEXAMPLEEXAMPLE",
    "0123456789ab",
    "abcdefabcdef",
    "passwd='",
    "secret=",
]


def find_rule_matches(text: str) -> list[tuple[int, int, str, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    return sorted(
        (m.start(), rank, kind, m.end())
        for rank, kind in enumerate(matches)
        for m in matches[kind]
    )


@pytest.fixture(scope="module")
def detector(spark):
    return train_secret_detector(
        make_df(
            spark, FINDINGS_SCHEMA, (None, None, None, False), ("a", "b", "c", None)
        )
    )


def test_rule_matches_are_exact_and_always_reported(spark, data_dir):
    rng = random.Random(20)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=n % 60))) for n in range(400)
    ] + make_edge_case_rows()
    rows += [
        (400, "AKIA" + "X" * 16),
        (401, "abcdef" * 4),
        (402, "token=" + "Ab1" * 50_000),
    ]
    expected = []
    for doc_id, text in rows:
        spans = find_rule_matches(text or "")
        counts = [
            sum(kind == target_kind for _, _, kind, _ in spans)
            for target_kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report = to_sorted_rows(
        secret_report(spark, data_dir(documents=documents(spark, rows)))
    )
    rule_results = [
        (
            *row[:5],
            ",".join(span for span in row[5].split(",") if "learned" not in span),
        )
        for row in report
    ]
    assert_same_rows(rule_results, expected)
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3))


def test_model_detects_secrets_missed_by_rules_and_ignores_benign_text(spark, detector):
    secrets = [
        "ghp_MadeUp9xQ2zL7vKp4Rw8TnB3cYd6HsJ1fGm0",
        "q7Zk!x2Pw9#L",
        "bWFkZSB1cCBmb3IgYSB0ZXN0IG9ubHk+Zk9x==",
    ]
    texts = [
        f"é see {secrets[0]}.",
        f'pwd = "{secrets[1]}"',
        f"Authorization: Bearer {secrets[2]}",
    ]
    benign_text = "Call +1 (017) 555-7713 or ann.34@mail7.example.com on 2024-06-30, version: v1.2.3-beta, 10.20.30.40"
    scanned_rows = to_sorted_rows(
        scan_secrets(
            documents(spark, list(enumerate([*texts, benign_text]))), detector
        ),
        "text",
        "secrets",
    )
    detected = {
        text: [text[span["start"] : span["end"]] for span in spans]
        for text, spans in scanned_rows
    }
    assert detected == {text: [secret] for text, secret in zip(texts, secrets)} | {
        benign_text: []
    }


def test_model_classifies_candidate_parts_not_matched_by_rules(spark, detector):
    # These credentials are fake.
    token = "ghp_MadeUp9xQ2zL7vKp4Rw8TnB3cYd6HsJ1fGm0"
    key = "bWFkZSB1cCBmb3IgYSB0ZXN0IG9ubHk+Zk9x=="
    expected = {
        f"https://api.example.com/v1?token=abcdef12&auth={token}": [
            "token=abcdef12",
            token,
        ],
        f"https://api.example.com/v1?auth={token}&token=abcdef12": [
            token,
            "token=abcdef12",
        ],
        f"Server=dbhost;Password=hunter22;AccountKey={key}": ["Password=hunter22", key],
        "password=Summer24!xK9#pq7Zt": ["password=Summer24", "!xK9#pq7Zt"],
        "password=Summer24!xK9&pq7Z;t4Q": ["password=Summer24", "!xK9&pq7Z;t4Q"],
        f"see {token}.{'0a' * 12}": [token, "0a" * 12],
        "https://api.example.com/v1?token=abcdef12&page=2": ["token=abcdef12"],
    }
    scanned_rows = to_sorted_rows(
        scan_secrets(documents(spark, list(enumerate(expected))), detector),
        "text",
        "secrets",
    )
    assert {
        text: [text[span["start"] : span["end"]] for span in spans]
        for text, spans in scanned_rows
    } == expected


def test_recall_and_precision_on_unseen_findings(detector):
    unseen_findings = generate_synthetic_findings(2000, seed=99)
    predictions = (
        detector.probabilities(
            [
                (before[-24:], value, after[:24])
                for before, value, after, _ in unseen_findings
            ]
        )
        >= detector.threshold
    )
    labels = np.array([is_secret for *_, is_secret in unseen_findings])
    assert predictions[labels].mean() >= 0.97 and labels[predictions].mean() >= 0.97


def test_noisy_labels_produce_calibrated_probabilities_and_lower_threshold(spark):
    rng = random.Random(21)
    positive_rates = {"sure": 1.0, "maybe": 0.25, "never": 0.0}
    rows = [
        (f"{n} ", name, "", rng.random() < rate)
        for n in range(600)
        for name, rate in positive_rates.items()
    ]
    model = train_secret_detector(
        make_df(spark, FINDINGS_SCHEMA, *rows),
        TrainingConfig(max_findings=2000, generated=0, steps=100),
    )
    p_sure, p_maybe, p_never = model.probabilities(
        [("123 ", name, "") for name in positive_rates]
    )
    assert (
        p_never < model.threshold <= p_maybe
        and p_maybe == pytest.approx(0.25, abs=0.12)
        and p_sure > 0.9
    )
