"""Detect credentials in text by matching regex rules and scoring each candidate with a CNN.

Matches of the three base rules are always reported. Matches of the broader extended rules are
reported only if a character-level CNN, given the value and its context, scores them high enough.
Probabilities are calibrated on held-out candidates, and each extended rule uses the highest
threshold (capped at 0.5) that meets the target recall on them.

Null or empty text has no findings. Each row is scanned independently, regardless of its id. Other
columns are ignored, and empty input produces empty output.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bankfolio.llm.char_cnn import CharCNN, symbols, extract_windows
from bankfolio.llm.fitting import Adam, Temperature, minibatches
from bankfolio.llm.frames import map_texts, text_of


class SecretRule(NamedTuple):
    """A regex reported as a full match if its value (the last group, if any) is long enough."""

    name: str
    pattern: str
    shortest_value: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        shortest_value=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
EXTENDED_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s([A-Za-z0-9+/=\r\n]{32,})",
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s/@]{4,128})@"),
    SecretRule(
        "credential",
        r"""(?i)(?:pass(?:word|wd|phrase)|pwd|secret|token|key|credentials?)"""
        r"""["']? *[:=] *["']?([^\s"'&,;]{8,})""",
    ),
    SecretRule("token", "[A-Za-z0-9+/_-]{20,}"),
)
RULES = BASE_RULES + EXTENDED_RULES
_WINDOWS_PER_BATCH = 512
_FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, start: long, end: long, probability: double>>"
)


class Candidate(NamedTuple):
    """A match in the text at index `row`, with code point offsets. Sorts in reporting order."""

    row: int
    start: int
    kind: int
    end: int
    value: tuple[int, int]


def find_candidates(texts: pa.Array) -> tuple[dict[int, str], list[Candidate]]:
    """Return matching texts keyed by row, and each rule's leftmost non-overlapping matches.

    An extended rule's match is skipped if its value is fully covered by earlier rules' matches.
    """
    matched_texts = {}
    coverage_masks = {}
    candidates = []
    for rule_index, rule in enumerate(RULES):
        pattern = re.compile(rule.pattern, re.ASCII)
        # Prefilter with Arrow's regex engine, which rejects most texts much faster than Python's.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            if row not in matched_texts:
                matched_texts[row] = texts[row].as_py()
                coverage_masks[row] = np.zeros(len(matched_texts[row]), bool)
            for match in pattern.finditer(matched_texts[row]):
                start, end = value_span = match.span(pattern.groups)
                is_covered = (
                    rule in EXTENDED_RULES and coverage_masks[row][start:end].all()
                )
                if end - start >= rule.shortest_value and not is_covered:
                    candidates.append(
                        Candidate(
                            row, match.start(), rule_index, match.end(), value_span
                        )
                    )
                    coverage_masks[row][match.start() : match.end()] = True
    return matched_texts, sorted(candidates)


def _logits(
    network: CharCNN, texts: dict[int, str], candidates: Sequence[Candidate]
) -> np.ndarray:
    """Return the (non-secret, secret) logits of each candidate's highest-scoring window."""
    inputs: Iterator[tuple[int, str]] = (
        (index, window)
        for index, candidate in enumerate(candidates)
        for window in extract_windows(texts[candidate.row], *candidate.value)
    )
    max_logits = np.full(len(candidates), -np.inf)
    while batch := list(islice(inputs, _WINDOWS_PER_BATCH)):
        indices, windows = zip(*batch)
        np.maximum.at(max_logits, list(indices), network(symbols(windows)))
    return np.column_stack([np.zeros(len(candidates)), max_logits])


@dataclass(frozen=True)
class SecretModel:
    """A secret detector. `thresholds` holds the minimum probability to report for each of `RULES`."""

    network: CharCNN
    calibration: Temperature
    thresholds: tuple[float, ...]

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the (kind, start, end, probability) findings for each text."""
        matched_texts, candidates = find_candidates(texts)
        probs = self.calibration(_logits(self.network, matched_texts, candidates))[:, 1]
        findings = [[] for _ in range(len(texts))]
        for (row, start, rule_index, end, _), prob in zip(candidates, probs.tolist()):
            if prob >= self.thresholds[rule_index]:
                findings[row].append((RULES[rule_index].name, start, end, prob))
        return findings


def recall_threshold(positive_probs: Iterable[float], recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that achieves `recall` on true secrets."""
    sorted_probs = sorted(positive_probs)
    return (
        min(0.5, sorted_probs[int((1 - recall) * len(sorted_probs))])
        if sorted_probs
        else 0.5
    )


def fit_secret_model(
    examples: Sequence[tuple[str, str | None]],
    recall: float = 0.98,
    steps: int = 500,
    batch_size: int = 64,
    seed: int = 0,
) -> SecretModel:
    """Fit a model on in-memory (text, secret or None) examples.

    A candidate is labelled positive if its value overlaps the secret. Every fourth example is held
    out for calibration and threshold selection.
    """
    texts, candidates = find_candidates(
        pa.array([text for text, _ in examples], pa.string())
    )

    def is_secret(candidate: Candidate) -> bool:
        (text, secret), (start, end) = examples[candidate.row], candidate.value
        return secret is not None and start - len(secret) < text.index(secret) < end

    training_examples = [
        (window, is_secret(candidate))
        for candidate in candidates
        if candidate.row % 4
        for window in extract_windows(texts[candidate.row], *candidate.value)
    ]
    inputs = symbols([window for window, _ in training_examples])
    labels = np.array([label for _, label in training_examples])
    rng = np.random.default_rng(seed)
    network = CharCNN.initial(rng)
    optimiser = Adam(network.weights, 0.015, steps, decay=0.02)
    for batch_indices in minibatches(len(labels), batch_size, steps, rng):
        optimiser.step(network.gradients(inputs[batch_indices], labels[batch_indices]))

    holdout = [candidate for candidate in candidates if candidate.row % 4 == 0]
    logits = _logits(network, texts, holdout)
    holdout_labels = np.array(list(map(is_secret, holdout)))
    calibration = Temperature.fit(logits, holdout_labels.astype(int))
    probs = calibration(logits)[:, 1]
    rule_indices = np.array([candidate.kind for candidate in holdout])
    thresholds = [
        (
            0.0
            if rule in BASE_RULES
            else recall_threshold(
                probs[holdout_labels & (rule_indices == index)], recall
            )
        )
        for index, rule in enumerate(RULES)
    ]
    return SecretModel(network, calibration, tuple(thresholds))


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each document's `doc_id` and its `findings`, sorted by `start`, then `RULES` order.

    Each finding has a `kind`, a `start` and an exclusive `end` in code points, and a `probability`.
    """
    return map_texts(
        docs, ["doc_id"], text_of(), lambda texts: [model(texts)], _FINDINGS_SCHEMA
    )
