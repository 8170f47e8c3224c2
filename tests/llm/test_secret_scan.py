"""Test the secret scanner against reference regexes and on held-out lines.

All credentials here are fake test values and grant no access.
"""

import random
import re

import numpy as np
import pyarrow as pa

from bankfolio.llm.secret_scan import find_candidates, recall_threshold, scan_secrets
from bankfolio.llm.starter.findings import labelled_lines
from bankfolio.llm.starter.models import secret_model
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, VERY_LONG_TEXT, documents, sort_rows

ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = {
    "assign": (ASSIGNMENT, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def base_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_rule_matches_are_always_reported():
    fragments = (
        "token ToKeN to\N{KELVIN SIGN}en ſecret api_key apikey passwd = = : \" ' "
    )
    fragments += "AKIA AKIA ABCD1234 0123abcd ff é 𝒜 ."
    rng = random.Random(0)
    texts = ["".join(rng.choices([*fragments.split(), " "], k=30)) for _ in range(1500)]
    results = secret_model()(pa.array(texts))
    expected = [base_spans(text) for text in texts]
    assert [
        [finding[:3] for finding in findings if finding[0] in BASE_RULES]
        for findings in results
    ] == expected
    assert {span[0] for spans in expected for span in spans} == BASE_RULES.keys()


def test_held_out_recall_and_false_positive_rate():
    texts, secrets = zip(*labelled_lines(2000, seed=1))
    results = secret_model()(pa.array(texts))
    has_secret = np.not_equal(secrets, None)
    assert np.mean([bool(findings) for findings in results], where=has_secret) > 0.97
    flagged_by_network = [
        any(kind not in BASE_RULES for kind, *_ in findings) for findings in results
    ]
    assert np.mean(flagged_by_network, where=~has_secret) < 0.02


def test_network_classifies_single_case_tokens():
    # These credentials are fake test values.
    secrets_by_template = {
        "Authorization: Bearer {}": "correct-horse-battery-staple",
        "send Bearer {} with it": "quiet-river-amber-lantern",
        "curl -H 'Authorization: Bearer {}' localhost": "QZXKVJWPRMTBHGFDLNYCSA",
    }
    benign_texts = [
        "see /usr/share/common-licenses/apache for more",
        "a state-of-the-art-and-well-known method",
        "set MAXIMUM_NUMBER_OF_RETRIES to five",
        "-" * 60,
    ]
    texts = [
        template.format(secret) for template, secret in secrets_by_template.items()
    ] + benign_texts
    assert [candidate.row for candidate in find_candidates(pa.array(texts))[1]] == list(
        range(len(texts))
    )
    results = secret_model()(pa.array(texts))
    values = [
        [text[start:end] for _, start, end, _ in findings]
        for text, findings in zip(texts, results)
    ]
    assert values == [[secret] for secret in secrets_by_template.values()] + [[]] * len(
        benign_texts
    )


def test_threshold_is_lowered_to_meet_target_recall():
    probabilities = [0.05, 0.2, *[0.9] * 8]
    assert [recall_threshold(probabilities, recall) for recall in (1.0, 0.85, 0.5)] == [
        0.05,
        0.2,
        0.5,
    ]


def test_scan_detects_secrets_and_ignores_benign_and_edge_case_rows(spark):
    key = "ghp_" + "Zq3Xv9LmT2bR7kWp" * 2
    expected_by_text = {
        f"𝒜é use {key} here": [("token", key)],
        "mysql://app:Vb7#kq2ZxP9w@localhost": [
            ("url_password", "://app:Vb7#kq2ZxP9w@")
        ],
        "pwd: ${DB_PASSWORD} and call theLongerHandlerForAll2 now": [],
        f"{VERY_LONG_TEXT} {key}": [("token", key)],
        "0a" * 300_000: [("hex", "0a" * 300_000)],
    }
    rows = [*enumerate(expected_by_text), *EDGE_CASE_DOCUMENTS]
    texts = dict(rows)
    results = [
        (
            doc_id,
            [
                (finding.kind, texts[doc_id][finding.start : finding.end])
                for finding in findings
            ],
        )
        for doc_id, findings in scan_secrets(
            documents(spark, rows), secret_model()
        ).collect()
    ]
    assert sort_rows(results) == sort_rows(
        (doc_id, expected_by_text.get(text, [])) for doc_id, text in rows
    )
