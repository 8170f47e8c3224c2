"""Extract word shingles, as hashes for sketching and as word tuples for exact verification.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
size produces a single shingle of all its words, and a text without words produces none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bankfolio.llm.buffers import (
    NON_SPACE,
    Words,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, including duplicates, and per-text offsets."""
    words = Words.of(texts, NON_SPACE)
    # Pad short texts to the shingle size; zero marks a missing word.
    offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, shingle_size), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    return ngram_hashes(padded, offsets, shingle_size)


def shingle_sets(
    texts: pa.Array, shingle_size: int
) -> Iterator[set[tuple[bytes, ...]]]:
    """Yield each text's set of shingles. Consecutive identical texts share the same set object."""
    previous_text, shingles = None, set()
    for value in texts.cast(pa.binary()):
        if (text := value.as_py()) != previous_text:
            previous_text, words = text, text.lower().split()
            shingles = set(
                zip(*(words[start:] for start in range(min(shingle_size, len(words)))))
            )
        yield shingles
