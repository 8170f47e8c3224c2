"""Detect benchmark contamination in documents using an Aho-Corasick automaton.

Texts are normalised to words separated by single spaces, with ASCII letters lowercased. The
automaton indexes every word n-gram of every question and answer; a passage shorter than n words is
indexed whole. Each document is scanned once, and matches are mapped back to its original offsets.

Null or empty text has no words, in both documents and benchmark items. Items that share an id count
as one, and a null item id is reported as an empty string. Each document row produces one result,
regardless of its id. Other columns are ignored. Empty input produces empty output, and an empty
benchmark produces no hits.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bankfolio.llm.buffers import (
    ALPHANUMERIC,
    Words,
    lengths_to_offsets,
    slice_by_bytes,
)
from bankfolio.llm.frames import (
    SLICE_BYTES,
    prepare_for_python_workers,
    text_of,
    find_skewed_keys,
)
from bankfolio.llm.keys import document_key, anti_join_documents
from bankfolio.operators.skew import lookup_join
from bankfolio.sources.scratch import materialize

NGRAM_SIZE = 10
# An automaton uses up to about 700 bytes per byte of benchmark text, in every Python worker.
AUTOMATON_TEXT_BYTES = 1_000_000
_FINDINGS_SCHEMA = """struct<
    n_words: long,
    item_ids: array<string>,
    spans: array<struct<start: long, end: long, first_word: long, n_words: long>>
>"""


def _normalise(words: Words) -> tuple[str, np.ndarray]:
    """Return the space-delimited words (one character per byte) and the offset of each space."""
    translation_table = bytes(
        value if ALPHANUMERIC[value] else ord(" ") for value in range(256)
    )
    translated = np.frombuffer(words.data.translate(translation_table), np.uint8)
    keep_mask = translated != ord(" ")
    keep_mask[words.ends] = True
    return " " + translated[keep_mask].tobytes().decode("latin-1"), lengths_to_offsets(
        words.ends - words.starts + 1
    )


def _build_automaton(items: pa.Table, window: int) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to (word count, ids of the items containing it)."""
    words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
    normalised, space_offsets = _normalise(words)
    ids_by_ngram = defaultdict(set)
    for item_id, first, count in zip(
        items["item_id"].to_pylist(), words.bounds, words.counts
    ):
        size = int(min(window, count))
        for start in range(first, first + count - size + 1) if count else ():
            ids_by_ngram[
                normalised[space_offsets[start] : space_offsets[start + size] + 1], size
            ].add(item_id)
    automaton = ahocorasick.Automaton()
    for (ngram, size), item_ids in ids_by_ngram.items():
        automaton.add_word(ngram, (size, tuple(item_ids)))
    automaton.make_automaton()
    return automaton


def _merge_spans(
    words: Words, text_idx: int, hits: list[tuple[int, int]]
) -> list[dict]:
    """Merge a text's overlapping or adjacent word ranges into spans with code point offsets."""
    starts, ends = np.transpose(sorted(hits))
    ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    base = words.bounds[text_idx]
    byte_offsets = np.stack([words.starts[base + starts], words.ends[base + ends - 1]])
    rows = np.vstack(
        [words.code_points(text_idx, byte_offsets), starts, ends - starts]
    ).T.tolist()
    return [dict(zip(("start", "end", "first_word", "n_words"), row)) for row in rows]


def _scan(texts: pa.Array, automaton: ahocorasick.Automaton) -> Iterator[dict]:
    """Yield the word count, matched item ids and matched spans for each text."""
    words = Words.of(texts, ALPHANUMERIC)
    normalised, space_offsets = _normalise(words)
    text_offsets = space_offsets[words.bounds].tolist()
    for text_idx, (first, last) in enumerate(pairwise(words.bounds.tolist())):
        findings = {"n_words": last - first, "item_ids": [], "spans": []}
        text = normalised[text_offsets[text_idx] : text_offsets[text_idx + 1] + 1]
        if len(automaton) and (matches := list(automaton.iter(text))):
            end_offsets, payloads = zip(*matches)
            ends = (
                np.searchsorted(
                    space_offsets, np.add(end_offsets, text_offsets[text_idx])
                )
                - first
            )
            hits = [
                (end - size, end) for end, (size, _) in zip(ends.tolist(), payloads)
            ]
            item_ids = set().union(*(ids for _, ids in set(payloads)))
            findings |= {
                "item_ids": sorted(item_ids),
                "spans": _merge_spans(words, text_idx, hits),
            }
        yield findings


def _merge_findings(shard_findings: list[dict]) -> dict:
    """Merge a text's per-shard findings into the result a single automaton would produce."""
    spans = []
    all_spans = (span for findings in shard_findings for span in findings["spans"])
    for span in sorted(all_spans, key=itemgetter("start")):
        last = spans[-1] if spans else None
        if (
            last
            and (word_offset := span["first_word"] - last["first_word"])
            <= last["n_words"]
        ):
            last["end"] = max(last["end"], span["end"])
            last["n_words"] = max(last["n_words"], word_offset + span["n_words"])
        else:
            spans.append(span)
    item_ids = set().union(*(findings["item_ids"] for findings in shard_findings))
    return {
        "n_words": shard_findings[0]["n_words"],
        "item_ids": sorted(item_ids),
        "spans": spans,
    }


def _scan_column(automaton: Broadcast) -> Column:
    findings_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(findings_type)

    @arrow_udf(findings_type)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for row_slice in slice_by_bytes(texts, SLICE_BYTES):
            rows += _scan(texts[row_slice], automaton.value)
        return pa.array(rows, arrow_type)

    return scan(text_of())


def _merge_findings_column(shard_findings: Column) -> Column:
    findings_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(findings_type)

    @arrow_udf(findings_type)
    def merge(rows: pa.Array) -> pa.Array:
        return pa.array([_merge_findings(row) for row in rows.to_pylist()], arrow_type)

    return merge(shard_findings)


def _shard_benchmark(
    items: DataFrame, fields: Sequence[str], automaton_text_bytes: int
) -> list[DataFrame]:
    """Hash-partition the benchmark's (`item_id`, `text`) passages into one shard per automaton."""
    passages_df = items.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        explode(array(*map(text_of, fields))).alias("text"),
    )
    (total_bytes,) = passages_df.agg(
        F.sum(octet_length("text") + octet_length("item_id") + 1)
    ).first()
    num_shards = math.ceil((total_bytes or 1) / automaton_text_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    return [passages_df.filter(shard_id == i) for i in range(num_shards)]


def _broadcast_automaton(shard: DataFrame, window: int) -> Broadcast:
    return shard.sparkSession.sparkContext.broadcast(
        _build_automaton(shard.toArrow(), window)
    )


def _materialize_hits(
    docs: DataFrame, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Materialize the `key` and per-shard `hits` of each document that matches any shard."""
    hit_dfs = []
    for shard in shards:
        automaton = _broadcast_automaton(shard, window)
        # A row filter would be pushed below the projection, evaluating the scan UDF twice.
        hit = F.filter(
            array(_scan_column(automaton)),
            lambda findings: F.size(findings["spans"]) > 0,
        )
        hit_dfs.append(
            materialize(
                prepare_for_python_workers(docs).select(document_key(), explode(hit))
            )
        )
        automaton.destroy()
    hits_df = reduce(DataFrame.union, hit_dfs).toDF("key", "found")
    return materialize(hits_df.groupBy("key").agg(collect_set("found").alias("hits")))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = NGRAM_SIZE,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, matched `item_ids`, `spans` and `n_hit` for each document.

    `items` has an `item_id` and the text columns `fields`, such as a question and an answer. A span
    is a maximal run of matched words, with `start` and `end` in code points of the original text.
    `n_hit` is the number of matched words.

    The benchmark's size is checked before broadcasting. If it exceeds `automaton_text_bytes`, it is
    sharded across several automata, which does not change the result. Each additional shard takes
    one more scan and materializes only its hits.
    """
    first_shard, *other_shards = _shard_benchmark(items, fields, automaton_text_bytes)
    findings = _scan_column(_broadcast_automaton(first_shard, window))
    findings_df = prepare_for_python_workers(docs).select(
        "doc_id", document_key(), findings.alias("found")
    )
    if other_shards:
        findings_df = materialize(findings_df)
        hits_df = _materialize_hits(docs, other_shards, window)
        findings_df = lookup_join(
            findings_df, hits_df, ["key"], "left", find_skewed_keys(findings_df, "key")
        )
        shard_findings = array_append(coalesce("hits", array()), col("found"))
        findings_df = findings_df.withColumn(
            "found", _merge_findings_column(shard_findings)
        )
    n_hit = aggregate(
        "found.spans.n_words", lit(0).cast("long"), lambda acc, n: acc + n
    )
    return findings_df.select("doc_id", "found.*", n_hit.alias("n_hit"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = NGRAM_SIZE,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` hits, preserving all columns."""
    shards = _shard_benchmark(items, fields, automaton_text_bytes)
    if len(shards) > 1:
        return anti_join_documents(docs, _materialize_hits(docs, shards, window))
    findings = _scan_column(_broadcast_automaton(shards[0], window))
    return prepare_for_python_workers(docs).filter(F.size(findings["spans"]) == 0)
