"""Language-agnostic, document-level features for text quality scoring."""

import string

import numpy as np
import pyarrow as pa

from bankfolio.llm.buffers import (
    NON_SPACE,
    Words,
    distinct_counts,
    ngram_hashes,
    lengths_to_offsets,
    segment_ids,
    value_buffer,
)

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}
STATISTICS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "one_byte_words",
    "repeated_words",
    "repeated_trigrams",
    "echoed_words",
    "repeated_lines",
)


def _count_character_classes(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = value_buffer(texts)
    lookup_table = bytearray(256)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
        for byte in characters.encode():
            lookup_table[byte] = class_id
    class_ids = np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)
    return [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]


def _count_lines(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the total and distinct non-blank lines in each text, ignoring word order."""
    line_feeds = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_starts = np.unique(np.searchsorted(words.starts, np.append(0, line_feeds)))[
        :-1
    ]
    bounds = np.searchsorted(line_starts, words.bounds)
    return np.diff(bounds), distinct_counts(
        np.add.reduceat(hashes, line_starts), bounds
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a `STATISTICS` row per text. Non-log features are ratios; blank texts yield zeros."""
    words = Words.of(texts, NON_SPACE)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    word_counts = words.counts

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.bounds])

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        ngrams, bounds = ngram_hashes(hashes, words.bounds, n)
        return safe_divide(
            np.diff(bounds) - distinct_counts(ngrams, bounds), np.diff(bounds)
        )

    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        np.diff(segment_ids(words.bounds)) == 0
    )
    word_bytes = sum_per_text(lengths)
    line_counts, distinct_line_counts = _count_lines(words, hashes)
    columns = [
        *(
            safe_divide(counts, word_bytes)
            for counts in _count_character_classes(texts)
        ),
        np.log1p(word_counts),
        np.log1p(safe_divide(word_bytes, word_counts)),
        np.log1p(safe_divide(word_counts, line_counts)),
        safe_divide(sum_per_text((lengths > 1) & (lengths < 5)), word_counts),
        safe_divide(sum_per_text(lengths == 1), word_counts),
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(3),
        safe_divide(sum_per_text(repeats_previous), word_counts),
        safe_divide(line_counts - distinct_line_counts, line_counts),
    ]
    return np.stack(columns, axis=1).astype(np.float32)
