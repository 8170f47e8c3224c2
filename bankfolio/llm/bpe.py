"""Byte-pair encoding and decoding with a published byte-level `tokenizer.json`.

Each task splits its texts into chunks at word boundaries and deduplicates them. The tokenizer's
normalizer and pre-tokenizer turn the chunks into words, a `PairIndex` applies the merges to all
words at once, and each text's tokens are gathered from its chunks. The token ids match those of the
`tokenizers` library without added special tokens, truncation or padding.

Null text is treated as empty and yields no tokens; null tokens decode to empty text. Every row is
encoded regardless of its id. Other columns are ignored, and empty input produces empty output.
"""

import json
import re
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit, shiftright
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from bankfolio.llm.buffers import (
    binary_column,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    value_buffer,
)
from bankfolio.llm.frames import SLICE_BYTES, map_texts, text_of
from bankfolio.llm.pair_index import Merges, PairIndex

# Maximum bytes of a batch's text per `PairIndex`. Larger values save merges but use more memory.
INDEX_BYTES = 10 << 20
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Fast path: most chunks are a single word of Latin letters, mapped with a per-letter lookup table.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_LETTERS = [chr(code) for code in range(256) if re.match(_LETTER, chr(code))]
_PLAIN_WORD = f"^ ?{_LETTER}+$"
_PUNCTUATION = "!#$%&*,.:;?"


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that are guaranteed to span a word boundary.

    A boundary occurs before a space or newline that follows non-whitespace, and between an ASCII
    letter and a `_PUNCTUATION` character.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(b" \n")] = True
    is_boundary[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
    ] = False
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))
    ] = True
    return is_boundary.ravel()


_WORD_BOUNDARY_TABLE = _build_word_boundary_table()


def _byte_alphabet() -> str:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onwards."""
    fallback_codes = iter(range(256, 512))
    is_visible = [
        chr(value).isprintable() and chr(value) != " " for value in range(256)
    ]
    return "".join(
        chr(value if is_visible[value] else next(fallback_codes))
        for value in range(256)
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    decoder = spec["decoder"]
    added_tokens = spec["added_tokens"]
    pre_tokenizer_json = json.dumps(spec["pre_tokenizer"])
    if (
        model["type"] != "BPE"
        or '"ByteLevel"' not in pre_tokenizer_json
        or '"add_prefix_space": true' in pre_tokenizer_json
        or (decoder and decoder["type"] != "ByteLevel")
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        or any(
            re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in added_tokens
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class _PreTokenizedChunks(NamedTuple):
    """Chunks split into words of symbol ids, before any merges are applied."""

    symbols: np.ndarray
    word_lengths: np.ndarray
    words_per_chunk: np.ndarray


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as token ids. The symbol tables map alphabet code points to ids."""

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    added_tokens: dict[str, int]
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    merges: Merges

    def _words(self, text: str) -> list[str]:
        normalized = self.normalizer.normalize_str(text) if self.normalizer else text
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)]

    def _symbols(self, joined_words: str, lengths: np.ndarray) -> np.ndarray:
        """Return the symbol id of each character in the concatenated words."""
        code_points = np.frombuffer(joined_words.encode("utf-16-le"), np.uint16)
        symbols = self.inner_symbols[code_points]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = self.final_symbols[code_points[last_indices]]
        return symbols

    def _split_plain(self, chunks: pa.Array) -> _PreTokenizedChunks:
        char_map = {ord(letter): "".join(self._words(letter)) for letter in _LETTERS}
        char_map[ord(" ")] = "".join(self._words(" a"))[:-1]
        widths = np.array([len(char_map.get(code, "")) for code in range(256)])
        joined = value_buffer(chunks)[0].tobytes().decode()
        offsets = lengths_to_offsets(
            widths[np.frombuffer(joined.encode("latin-1"), np.uint8)]
        )
        lengths = np.diff(
            offsets[lengths_to_offsets(pc.utf8_length(chunks).to_numpy())]
        )
        symbols = self._symbols(joined.translate(char_map), lengths)
        return _PreTokenizedChunks(symbols, lengths, np.ones(len(chunks), np.int64))

    def _split_any(self, chunks: pa.Array) -> _PreTokenizedChunks:
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        added_pattern = re.compile(
            "({})".format("|".join(map(re.escape, longest_first)) or "(?!)")
        )
        words, word_counts, added_ids = [], [], {}
        for chunk in chunks.to_pylist():
            chunk_start = len(words)
            for piece in added_pattern.split(chunk):
                if piece in self.added_tokens:
                    added_ids[len(words)] = self.added_tokens[piece]
                    words.append("?")
                else:
                    words += self._words(piece)
            word_counts.append(len(words) - chunk_start)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._symbols("".join(words), lengths)
        symbols[lengths_to_offsets(lengths)[list(added_ids)]] = list(added_ids.values())
        return _PreTokenizedChunks(symbols, lengths, np.array(word_counts, np.int64))

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the token ids of all chunks, plus each chunk's start offset and token count."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        groups = (chunks.filter(is_plain), self._split_plain), (
            chunks.filter(~is_plain),
            self._split_any,
        )
        parts = [
            split(group[row_slice])
            for group, split in groups
            for row_slice in slice_by_bytes(group, 1 << 18)
        ]
        symbols, lengths, word_counts = map(np.concatenate, zip(*parts))
        tokens, word_offsets = PairIndex(
            symbols, lengths_to_offsets(lengths), self.merges
        ).merge_all()
        chunk_offsets = word_offsets[lengths_to_offsets(word_counts)]
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return (
            tokens.astype("<u4"),
            chunk_offsets[positions],
            np.diff(chunk_offsets)[positions],
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = zip(
            *(
                _split_into_chunks(texts[row_slice])
                for row_slice in slice_by_bytes(texts, SLICE_BYTES)
            )
        )
        chunks = pa.chunked_array(chunks).dictionary_encode().chunks
        tokens, starts, token_counts = self._encode_chunks(
            chunks[-1].dictionary.cast(pa.string())
        )
        packed = []
        for batch, text_offsets in zip(chunks, offsets):
            chunk_ids = batch.indices.to_numpy()
            counts = token_counts[chunk_ids]
            gathered = tokens[concat_ranges(starts[chunk_ids], counts)]
            packed.append(
                binary_column(gathered, 4 * lengths_to_offsets(counts)[text_offsets])
            )
        return pa.concat_arrays(packed).cast(pa.binary())


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries; return the chunks and each text's chunk offsets.

    An empty chunk is appended, so there is always at least one.
    """
    data, offsets = value_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _WORD_BOUNDARY_TABLE.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    chunks = binary_column(data, np.append(starts, len(data))).cast(pa.binary())
    return chunks, np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class Decoder:
    """Decodes token ids to text by joining their `pieces` with `separator`."""

    pieces: pa.Array
    separator: bytes

    def __call__(self, packed: pa.Array) -> pa.Array:
        parts = [
            self._spell(packed[row_slice])
            for row_slice in slice_by_bytes(packed, SLICE_BYTES)
        ]
        return pa.concat_arrays(parts)

    def _spell(self, packed: pa.Array) -> pa.Array:
        data, offsets = value_buffer(packed)
        pieces = list_column(self.pieces.take(data.view("<u4")), offsets // 4)
        joined = pc.binary_join(pieces, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def load_tokenizer(path: str) -> tuple[Encoder, Decoder]:
    """Load a `tokenizer.json` on the driver; executors do not need the file.

    The pre-tokenizer must treat a run of letters as one complete word, as the common ones do.
    If the file has no decoder, decoding joins the tokens with spaces.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    _validate_tokenizer_spec(spec)
    model, alphabet = spec["model"], _byte_alphabet()
    vocab = model["vocab"]
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}

    def build_symbol_table(suffix: str) -> np.ndarray:
        table = np.zeros(512, np.int32)
        table[[ord(symbol) for symbol in alphabet]] = [
            vocab[symbol + suffix] for symbol in alphabet
        ]
        return table

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = Merges.of(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    )
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    pipeline = Tokenizer.from_str(json.dumps(spec | empty_model))
    symbol_tables = build_symbol_table(""), build_symbol_table(
        model["end_of_word_suffix"] or ""
    )
    encoder = Encoder(
        pipeline.normalizer,
        pipeline.pre_tokenizer,
        added_tokens,
        *symbol_tables,
        merges,
    )

    char_to_byte = {ord(symbol): value for value, symbol in enumerate(alphabet)}
    pieces = [b""] * (max((vocab | added_tokens).values()) + 1)
    for token, token_id in (vocab | added_tokens).items():
        is_byte_level = spec["decoder"] and token not in added_tokens
        pieces[token_id] = (
            token.translate(char_to_byte).encode("latin-1")
            if is_byte_level
            else token.encode()
        )
    return encoder, Decoder(
        pa.array(pieces, pa.binary()), b"" if spec["decoder"] else b" "
    )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    n_tokens = shiftright(length("tokens"), 2).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), *encoded.columns[1:])


def encode(
    docs: DataFrame, encoder: Encoder, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Encode each document as `doc_id`, `n_tokens` and `tokens` (little-endian 32-bit ids)."""
    packed = map_texts(
        docs,
        ["doc_id"],
        text_of(),
        lambda texts: [encoder(texts)],
        "tokens binary",
        index_bytes,
    )
    return _with_token_count(packed)


def decode(encoded: DataFrame, decoder: Decoder) -> DataFrame:
    """Add the decoded `text`, including special tokens, to the output of `encode`."""
    tokens = coalesce("tokens", lit(b""))
    passthrough_cols = ["doc_id", "n_tokens", "tokens"]
    return map_texts(
        encoded,
        passthrough_cols,
        tokens,
        lambda packed: [decoder(packed)],
        "text string",
    )


def round_trip(
    docs: DataFrame, encoder: Encoder, decoder: Decoder, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Compute `encode` followed by `decode`, with one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        tokens = encoder(texts)
        return [tokens, decoder(tokens)]

    schema = "tokens binary, text string"
    return _with_token_count(
        map_texts(docs, ["doc_id"], text_of(), encode_and_decode, schema, index_bytes)
    )
