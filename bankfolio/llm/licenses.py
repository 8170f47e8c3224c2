"""License detection using a paragraph classifier and template matching.

Paragraphs are delimited by lines without words. Each is scored by a sparse multinomial logistic
regression on the word n-grams that occur in the license templates. The classes are the license
families and "unknown", and probabilities are calibrated on held-out paragraphs. A paragraph may
state several licenses, so individual lines are also scored, as are line ranges that may contain a
wrapped notice. A prediction is confirmed if the passage contains most of the word bigrams of one of
its family's templates. Overlapping matches for the same statement are deduplicated, keeping the
closest match.

A null or empty text has no findings. Every input row produces one result, regardless of its id.
Other columns are ignored, and empty input produces empty output.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, transform

from bankfolio.llm.buffers import (
    ALPHANUMERIC,
    Words,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from bankfolio.llm.fitting import Adam, Temperature, Weights, softmax
from bankfolio.llm.frames import map_texts, text_of

_NGRAM_SIZES = (1, 2, 3)
_PREFILTER_SLOTS = 1 << 18
_WORDS_PER_BATCH = 1 << 18
_UNKNOWN_CLASS = 0
_FINDINGS_SCHEMA = """findings array<struct<
    family: string, start: long, end: long, probability: double, similarity: double
>>"""


def _words(texts: Sequence[str]) -> Words:
    return Words.of(pa.array(texts, pa.string()), ALPHANUMERIC)


def _lookup_ngrams(
    ngrams: np.ndarray, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the `ngrams` found in the sorted `vocab`, and their vocab indices."""
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[vocab % _PREFILTER_SLOTS] = True
    positions = np.flatnonzero(
        prefilter[ngrams.view(np.int64) & (_PREFILTER_SLOTS - 1)]
    )
    vocab_ids = np.searchsorted(vocab, ngrams[positions]).clip(max=len(vocab) - 1)
    found = vocab[vocab_ids] == ngrams[positions]
    return positions[found], vocab_ids[found]


@dataclass(frozen=True)
class _Presence:
    """Sparse binary matrix marking which vocabulary n-grams occur in each of `count` paragraphs."""

    paragraphs: np.ndarray
    ngrams: np.ndarray
    count: int

    @classmethod
    def of(
        cls, hashes: np.ndarray, bounds: np.ndarray, vocab: np.ndarray
    ) -> "_Presence":
        flat_indices = []
        for size in _NGRAM_SIZES:
            ngrams, ngram_bounds = ngram_hashes(hashes, bounds, size)
            positions, vocab_ids = _lookup_ngrams(ngrams, vocab)
            paragraph_ids = np.searchsorted(ngram_bounds, positions, "right") - 1
            flat_indices.append(paragraph_ids * len(vocab) + vocab_ids)
        return cls(
            *np.divmod(np.unique(np.concatenate(flat_indices)), len(vocab)),
            len(bounds) - 1,
        )

    def logits(self, weights: Weights) -> np.ndarray:
        sums = [
            np.bincount(self.paragraphs, coefs[self.ngrams], self.count)
            for coefs in weights["of"]
        ]
        return np.transpose(sums) + weights["offsets"]

    def gradients(self, weights: Weights, labels: np.ndarray) -> Weights:
        errors = softmax(self.logits(weights))
        errors[np.arange(self.count), labels] -= 1
        vocab_size = weights["of"].shape[1]
        sums = [
            np.bincount(self.ngrams, error[self.paragraphs], vocab_size)
            for error in errors.T
        ]
        return {"of": np.array(sums) / self.count, "offsets": errors.mean(axis=0)}


def _word_bigrams(hashes: np.ndarray) -> frozenset[tuple[int, int]]:
    words = hashes.tolist()
    return frozenset(zip(words, words[1:]))


def _best_template_match(
    bigrams: frozenset, templates: Sequence[frozenset]
) -> tuple[float, frozenset]:
    """Return the highest fraction of any template covered by `bigrams`, and the shared bigrams.

    Ties go to the template with more shared bigrams.
    """
    matches = (
        (len(shared := bigrams & template) / len(template), shared)
        for template in templates
    )
    return max(matches, key=lambda match: (match[0], len(match[1])))


def _paragraph_bounds(
    bounds: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each paragraph's first and last line, given each line's word bounds and text index."""
    has_words = np.diff(bounds) > 0
    continues = has_words[:-1] & has_words[1:] & (text_ids[:-1] == text_ids[1:])
    is_first = has_words & ~np.append(False, continues)
    is_last = has_words & ~np.append(continues, False)
    return np.flatnonzero(is_first), np.flatnonzero(is_last)


class _LicenseMatch(NamedTuple):
    """A passage classified as a license family, and the bigrams `shared` with its best template."""

    lines: range
    family: str
    probability: float
    similarity: float
    shared: frozenset


def _deduplicate_matches(matches: Iterator[_LicenseMatch]) -> list[_LicenseMatch]:
    """Return the best match for each license statement, in text order.

    Matches are ranked by highest similarity, then most shared bigrams, then fewest lines. A fragment
    of a notice may be classified as another family, but its shared bigrams are then a subset of the
    full notice's.
    """
    selected, selected_by_line = [], defaultdict(list)
    for match in sorted(
        matches,
        key=lambda match: (-match.similarity, -len(match.shared), len(match.lines)),
    ):
        overlaps = (other for line in match.lines for other in selected_by_line[line])
        if not any(
            match.family == other.family or match.shared <= other.shared
            for other in overlaps
        ):
            selected.append(match)
            for line in match.lines:
                selected_by_line[line].append(match)
    return sorted(selected, key=lambda match: (match.lines.start, match.lines.stop))


@dataclass(frozen=True)
class LicenseModel:
    """License family classifier.

    Class 0 is "unknown" and has no family. `templates` holds each class's sets of word bigrams.
    """

    families: tuple[str | None, ...]
    ngrams: np.ndarray
    weights: Weights
    calibration: Temperature
    templates: tuple[list[frozenset], ...]

    def __call__(self, texts: pa.Array) -> list[list[dict]]:
        """Return each text's passages classified as a license family, one per statement."""
        words = Words.of(texts, ALPHANUMERIC)
        line_feeds = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
        line_starts = np.append(0, line_feeds + 1)
        bounds = np.searchsorted(words.starts, line_starts)
        text_ids = np.searchsorted(words.text_offsets, line_feeds, "right") - 1
        matches = self._statements(words.hashes(), bounds, text_ids)

        findings = [[] for _ in range(len(texts))]
        for text_id, text_matches in groupby(
            matches, lambda match: text_ids[match.lines[0]]
        ):
            deduped = _deduplicate_matches(text_matches)
            spans = np.array(
                [
                    (line_starts[match.lines[0]], line_feeds[match.lines[-1]])
                    for match in deduped
                ]
            )
            for match, (start, end) in zip(
                deduped, words.code_points(text_id, spans).tolist()
            ):
                finding = {
                    "family": match.family,
                    "start": start,
                    "end": end,
                    "probability": match.probability,
                    "similarity": match.similarity,
                }
                findings[text_id].append(finding)
        return findings

    def _passages(
        self, hashes: np.ndarray, bounds: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last line of each candidate paragraph, line and range, in order."""
        para_firsts, para_lasts = _paragraph_bounds(bounds, text_ids)
        lines = concat_ranges(para_firsts, para_lasts - para_firsts + 1)
        # A line with no word from a template bigram adds nothing at either end of a range.
        positions, _ = _lookup_ngrams(
            ngram_hashes(hashes, bounds[[0, -1]], 2)[0], self.ngrams
        )
        start_lines = np.unique(np.searchsorted(bounds, positions, "right") - 1)
        end_lines = np.unique(np.searchsorted(bounds, positions + 1, "right") - 1)
        # After the first line, allow for the longest template plus as many inserted words.
        max_words = 2 * max(
            len(template) for templates in self.templates for template in templates
        )
        max_end_lines = np.minimum(
            np.searchsorted(bounds, bounds[start_lines + 1] + max_words, "right") - 1,
            para_lasts[np.searchsorted(para_lasts, start_lines)],
        )
        first_end_idx = np.searchsorted(end_lines, start_lines, "right")
        range_counts = (
            np.searchsorted(end_lines, max_end_lines, "right") - first_end_idx
        )
        first_lines = np.concatenate(
            [para_firsts, lines, np.repeat(start_lines, range_counts)]
        )
        last_lines = np.concatenate(
            [para_lasts, lines, end_lines[concat_ranges(first_end_idx, range_counts)]]
        )
        return np.divmod(np.unique(first_lines * len(bounds) + last_lines), len(bounds))

    def _statements(
        self, hashes: np.ndarray, bounds: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[_LicenseMatch]:
        """Yield the passages classified as a license family, ordered by first line."""
        first_lines, last_lines = self._passages(hashes, bounds, text_ids)
        sizes = bounds[last_lines + 1] - bounds[first_lines]
        for batch in slice_by_size(sizes, _WORDS_PER_BATCH):
            words = hashes[concat_ranges(bounds[first_lines[batch]], sizes[batch])]
            features = _Presence.of(
                words, lengths_to_offsets(sizes[batch]), self.ngrams
            )
            probs = self.calibration(features.logits(self.weights))
            predictions = probs.argmax(axis=1)
            for i in np.flatnonzero(predictions != _UNKNOWN_CLASS):
                lines = range(first_lines[batch][i], last_lines[batch][i] + 1)
                label = predictions[i]
                bigrams = _word_bigrams(
                    hashes[bounds[lines.start] : bounds[lines.stop]]
                )
                similarity, shared = _best_template_match(
                    bigrams, self.templates[label]
                )
                yield _LicenseMatch(
                    lines, self.families[label], probs[i, label], similarity, shared
                )


def fit_license_model(
    paragraphs: Sequence[tuple[str, str | None]],
    templates: Sequence[tuple[str, str]],
    steps: int = 120,
    l2_penalty: float = 1e-5,
) -> LicenseModel:
    """Fit a model on in-memory (paragraph, family or None) examples and (family, text) templates.

    Each template must have at least two words. Every fifth example is held out for calibration.
    """
    families = (None, *sorted({family for family, _ in templates}))
    template_words = _words([text for _, text in templates])
    hashes = template_words.hashes()
    ngrams_by_size = [
        ngram_hashes(hashes, template_words.bounds, size)[0] for size in _NGRAM_SIZES
    ]
    vocab = np.unique(np.concatenate(ngrams_by_size))
    bigrams_by_class = tuple([] for _ in families)
    for (family, _), template_hashes in zip(
        templates, np.split(hashes, template_words.bounds[1:])
    ):
        bigrams_by_class[families.index(family)].append(_word_bigrams(template_hashes))

    def featurize(
        examples: Sequence[tuple[str, str | None]],
    ) -> tuple[_Presence, np.ndarray]:
        words = _words([text for text, _ in examples])
        labels = np.array([families.index(family) for _, family in examples])
        return _Presence.of(words.hashes(), words.bounds, vocab), labels

    train_features, labels = featurize(
        [example for i, example in enumerate(paragraphs) if i % 5]
    )
    weights = {
        "of": np.zeros((len(families), len(vocab))),
        "offsets": np.zeros(len(families)),
    }
    optimizer = Adam(weights, 0.4, steps)
    for _ in range(steps):
        gradients = train_features.gradients(weights, labels)
        gradients["of"] += l2_penalty * weights["of"]
        optimizer.step(gradients)
    holdout_features, labels = featurize(paragraphs[::5])
    calibration = Temperature.fit(holdout_features.logits(weights), labels)
    return LicenseModel(families, vocab, weights, calibration, bigrams_by_class)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.7
) -> DataFrame:
    """Return each document's `doc_id`, sorted confirmed `families`, and all `findings`.

    A finding is a passage from `start` to `end` in code points, with its predicted `family` and
    `probability`, its `similarity` to the closest template, and whether it is `confirmed`.
    """
    scanned = map_texts(
        docs, ["doc_id"], text_of(), lambda texts: [model(texts)], _FINDINGS_SCHEMA
    )
    findings = transform(
        "findings",
        lambda x: x.withField("confirmed", x["similarity"] >= min_similarity),
    )
    confirmed = F.filter(findings, lambda x: x["confirmed"])
    families = array_sort(array_distinct(confirmed["family"]))
    return scanned.select(
        "doc_id", families.alias("families"), findings.alias("findings")
    )
