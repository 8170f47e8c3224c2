"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bankfolio.llm import bpe
from bankfolio.llm.pair_index import Merges, PairIndex
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, sort_rows
from tests.tables import collect_sorted_rows

PIECES = [
    *"aaeeST.,.,''!?-0123   \n\t\r\x00\x1c\x85\u00a0\u2003\u200b\u0301\u0345éÉßÿΣİǅ²Ⅷ😀日ᄀ\u1161",
    *("the", "ing", " And", "'s", "'LL", "</w>"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
    *("ha" * 9, "o" * 13, "!" * 7),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def reference_round_trip(path: str, texts: list[str]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    decoded = tokenizer.decode_batch(encoded, skip_special_tokens=False)
    return [
        (np.array(ids, "<u4").tobytes(), text) for ids, text in zip(encoded, decoded)
    ]


def test_merges_apply_by_rank_left_to_right_within_word_boundaries():
    merges = Merges.of([(0, 0, 2), (0, 1, 3), (2, 2, 4)])
    symbols = np.array([0, 0, 0, 0, 0, 0, 0, 0, 1, 0], np.int32)
    tokens, offsets = PairIndex(symbols, np.array([0, 5, 9, 10]), merges).merge_all()
    assert [word.tolist() for word in np.split(tokens, offsets[1:-1])] == [
        [4, 0],
        [2, 3],
        [0],
    ]


def reference_bpe_merge(
    word: list[int], rules: list[tuple[int, int, int]]
) -> list[int]:
    tokens = list(word)
    for left, right, merged in rules:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("letters", [1, 2, 4, 8])
def test_batched_merges_match_sequential_merges(letters):
    rng = random.Random(letters)
    for _ in range(25):
        pair_to_token = {}
        while len(pair_to_token) < 30:
            vocab_size = letters + len(pair_to_token)
            pair_to_token.setdefault(
                (rng.randrange(vocab_size), rng.randrange(vocab_size)), vocab_size
            )
        rules = [(*pair, merged) for pair, merged in pair_to_token.items()]
        words = [rng.choices(range(letters), k=rng.randint(1, 20)) for _ in range(80)]
        word_starts = np.cumsum([0, *map(len, words)])
        index = PairIndex(
            np.concatenate(words, dtype=np.int32), word_starts, Merges.of(rules)
        )
        tokens, offsets = index.merge_all()
        actual = [word.tolist() for word in np.split(tokens, offsets[1:-1])]
        assert actual == [reference_bpe_merge(word, rules) for word in words]


def test_random_texts_match_reference_tokenizer(path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(4000)]
    texts += [
        f"a{chr(code)}b {chr(code)}."
        for code in [*range(0x300), *range(0x300, 0xD800, 37)]
    ]
    encoder, decoder = bpe.load_tokenizer(path)
    for batch in (texts, [""], [" ", ""]):
        tokens = encoder(pa.array(batch))
        actual = zip(tokens.to_pylist(), decoder(tokens).to_pylist())
        assert list(actual) == reference_round_trip(path, batch)


def test_edge_case_documents_match_reference_tokenizer(spark, path):
    encoder, decoder = bpe.load_tokenizer(path)
    docs = documents(spark, EDGE_CASE_DOCUMENTS).coalesce(2)
    expected = reference_round_trip(
        path, [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    )
    decoded_rows = collect_sorted_rows(bpe.decode(bpe.encode(docs, encoder), decoder))
    assert decoded_rows == collect_sorted_rows(bpe.round_trip(docs, encoder, decoder))
    assert decoded_rows == sort_rows(
        (doc_id, len(tokens) // 4, tokens, text)
        for (doc_id, _), (tokens, text) in zip(EDGE_CASE_DOCUMENTS, expected)
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    spec = dict(
        model={"type": "Unigram"}, pre_tokenizer=None, decoder=None, added_tokens=[]
    )
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="later merge"):
        Merges.of([(2, 0, 3), (0, 1, 2)])
