"""Joins on document keys that shuffle as little text as possible.

Operators work on compact keys and then fetch or drop the matching documents. The join strategy
depends on the key count. Small key sets are broadcast. For larger sets, a fixed-size Bloom filter
is broadcast instead, and only the documents that pass it are shuffled. Key sets that would saturate
the filter are joined to all documents in a single scan. All strategies return the same rows, and
none sorts the texts.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    min_by,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from bankfolio.llm.frames import text_of
from bankfolio.session import get_shuffle_partitions
from bankfolio.sources.scratch import materialize

# A key is an id and a digest, so this many keys take under 50 MB.
BROADCAST_KEYS = 400_000
# Bloom filter size in 64-bit words, with a similar memory footprint. The false positive rate is 6%
# at ten million keys.
FILTER_WORDS = 1 << 20
_BIT_SHIFTS = (46, 52, 58)
# Above this many keys per word, the false positive rate reaches about 50%.
_KEYS_PER_WORD = 32
_KEYS_PER_TASK = 400_000


def document_key() -> Column:
    """Build an (id, text digest) join key that distinguishes documents with null or shared ids."""
    return struct("doc_id", unhex(sha2(text_of(), 256)).alias("digest")).alias("key")


def _bloom_word_and_mask(id_col: str) -> tuple[Column, Column]:
    """Return the Bloom filter word index and three-bit mask for an id."""
    id_hash = xxhash64(id_col)
    one = lit(1).cast("long")
    positions = [shiftrightunsigned(id_hash, shift) % 64 for shift in _BIT_SHIFTS]
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return pmod(id_hash, lit(FILTER_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def split_by_bloom_filter(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows that may match a `key` in `keys` and rows that definitely do not."""
    word_index, mask = _bloom_word_and_mask("key.doc_id")
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    word_index, mask = _bloom_word_and_mask("row.doc_id")
    rows = docs.select(struct("*").alias("row"))
    probed = rows.join(broadcast(bloom_filter), word_index == col("word"), "left")
    may_match = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).select("row.*"), probed.filter(~may_match).select(
        "row.*"
    )


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return docs.select(document_key(), struct("*").alias("row")).join(keys, "key", how)


def _partition_for_hash_join(keys: DataFrame, count: int) -> DataFrame:
    """Repartition `count` distinct keys so each task's hash join build side fits in memory."""
    num_partitions = max(
        get_shuffle_partitions(keys.sparkSession), math.ceil(count / _KEYS_PER_TASK)
    )
    return keys.repartition(num_partitions, "key").hint("shuffle_hash")


def join_documents(keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Inner join materialized, distinct `keys` to `docs` on `key`, adding each match as `row`."""
    count = keys.count()
    if count <= BROADCAST_KEYS:
        return _join_on_document_key(docs, broadcast(keys), "inner")
    candidates = (
        docs
        if count > _KEYS_PER_WORD * FILTER_WORDS
        else split_by_bloom_filter(docs, keys)[0]
    )
    return _join_on_document_key(
        candidates, _partition_for_hash_join(keys, count), "inner"
    )


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the full rows of `docs` that have no match in the materialized, distinct `keys`."""
    keys, count = keys.select("key"), keys.count()
    if count <= BROADCAST_KEYS:
        return _join_on_document_key(docs, broadcast(keys), "anti").select("row.*")
    if count > _KEYS_PER_WORD * FILTER_WORDS:
        return _join_on_document_key(
            docs, _partition_for_hash_join(keys, count), "anti"
        ).select("row.*")
    candidates, unmatched = split_by_bloom_filter(docs, keys)
    return unmatched.union(
        _join_on_document_key(
            candidates, _partition_for_hash_join(keys, count), "anti"
        ).select("row.*")
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `document_key` is marked `kept` in `keep_flags`.

    `keep_flags` must have one row per document. Rows with the same id and text are deduplicated,
    keeping the one with the smallest row hash.
    """
    dropped_or_duplicate_keys = materialize(
        keep_flags.groupBy("key", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    unique_docs = anti_join_documents(docs, dropped_or_duplicate_keys)
    duplicate_keys = dropped_or_duplicate_keys.filter("kept").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unique_docs.union(
        join_documents(duplicate_keys, docs)
        .groupBy("key")
        .agg(canonical_row)
        .select("row.*")
    )
