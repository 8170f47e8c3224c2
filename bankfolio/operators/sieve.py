"""Bloom filter pre-filtering that removes most non-matching rows before a join shuffles them.

A fixed-size Bloom filter of the join keys is broadcast. More keys only raise the false positive
rate, and an exact join must follow to remove the false positives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

# Filter size in 64-bit words. Ten million keys give a 6% false positive rate.
_FILTER_WORDS = 1 << 20
_BIT_SHIFTS = (46, 52, 58)


def _bloom_word_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its three-bit mask within that word."""
    key_hash = xxhash64(*key)
    one = lit(1).cast("long")
    positions = [shiftrightunsigned(key_hash, shift) % 64 for shift in _BIT_SHIFTS]
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return pmod(key_hash, lit(_FILTER_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], among: Column | bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidates that satisfy `among` and may match `keys_df`, and the rest."""
    word_index, mask = _bloom_word_and_mask(key)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask) & among
    # The always-true partition ID check stops Spark pushing a semi or anti join below the filter.
    candidates = probed.filter(is_candidate & (spark_partition_id() >= 0))
    return candidates.select(*rows.columns), probed.filter(~is_candidate).select(
        *rows.columns
    )


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all `rows` whose key occurs in `keys_df`, plus any false positives."""
    return split_by_bloom_filter(rows, keys_df, key)[0]


def bloom_semi_join(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run an exact semi join with `keys_df`, pre-filtering `rows` to reduce the shuffle."""
    return apply_bloom_filter(rows, keys_df, key).join(
        keys_df.select(*key), list(key), "semi"
    )
