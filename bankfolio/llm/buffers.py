"""NumPy views of Arrow text columns, plus shared word-splitting and hashing utilities."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Lookup tables marking word bytes: any non-whitespace byte, or letters, digits and non-ASCII bytes.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(bytes([value]).isalnum() or value > 127 for value in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length) of all segments."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def value_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from `values` and `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totalling at most `max_size`. An oversized row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Apply `slice_by_size` to the byte lengths of a text column."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 `text` to code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, which are stored newline-terminated in `data`.

    ASCII letters are lowercased, which preserves byte offsets. Text i starts at byte
    `text_offsets[i]` and contains the words from `bounds[i]` to `bounds[i + 1]`.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Split texts into maximal runs of the bytes marked in `word_bytes`."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        raw, text_offsets = value_buffer(terminated)
        data = raw.tobytes().lower()
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, tail_counts)
        block_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = blocks[self.starts[word_ids] + block_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - block_offsets, 8)]
        tail_hashes = mix64(mix64(tail_blocks) + block_offsets.astype(np.uint64))
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def code_points(self, text_index: int, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in `data` to code point offsets in the text at `text_index`."""
        start, end = self.text_offsets[text_index : text_index + 2]
        return code_point_offsets(self.data[start:end], positions - start)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return the hashes of all word n-grams within each segment, and their segment offsets."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    ngrams = hashes
    for shift in range(1, n):
        ngrams = mix64(ngrams[:-1]) + hashes[shift:]
    return ngrams[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)


def distinct_counts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct values in each segment."""
    sorted_values = values.copy()
    offset_list = offsets.tolist()
    for start, end in zip(offset_list, offset_list[1:]):
        sorted_values[start:end].sort()
    is_new = np.ones(len(sorted_values) + 1, bool)
    is_new[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_new[offsets] = True
    return np.diff(lengths_to_offsets(is_new)[offsets])
