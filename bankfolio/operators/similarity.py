"""Similarity self-join that finds all strings at edit distance 1 without comparing every pair.

The alphabet is split into three character classes. An edit removes at most one character and adds
at most one, so at least one class is unaffected: two strings one edit apart share at least one of
their three projections. Strings are bucketed by projection, and nearly all buckets are small
enough to compare pairwise. Strings in larger buckets are grouped by their hashes with one position
masked, which only true pairs share. Together the two strategies give an exact result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from bankfolio.operators.sieve import apply_bloom_filter
from bankfolio.operators.skew import semi_join
from bankfolio.sources.scratch import materialize

# Characters each projection removes. The classes are about equally common in upper-case Latin text.
_PROJECTIONS = ("[^ABCDFGHJKL]+", "[^EMNPQRU]+", "[ABCDFGHJKLEMNPQRU]+")
MAX_SMALL_BUCKET_SIZE = 24


def _with_projections(df: DataFrame) -> DataFrame:
    projections = [
        xxhash64("block", lit(index), regexp_replace("text", pattern, ""))
        for index, pattern in enumerate(_PROJECTIONS)
    ]
    return df.select(
        struct("block", "text").alias("entry"),
        explode(array(*projections)).alias("crowd"),
    )


def _group_into_buckets(projected: DataFrame) -> DataFrame:
    """Return one bucket per shared projection, with null `entries` if it exceeds the size limit."""
    # Spark applies the row_number limit before the shuffle, so no task gets an entire large bucket.
    row_number = F.row_number().over(Window.partitionBy("crowd").orderBy("crowd"))
    bucket_size = size("entries")
    return (
        projected.withColumn("place", row_number)
        .filter(col("place") <= MAX_SMALL_BUCKET_SIZE + 1)
        .groupBy("crowd")
        .agg(collect_list("entry").alias("entries"))
        .filter(bucket_size > 1)
        .withColumn(
            "entries", when(bucket_size <= MAX_SMALL_BUCKET_SIZE, col("entries"))
        )
    )


def _candidates_in_small_buckets(buckets: DataFrame) -> DataFrame:
    exploded = buckets.select("entries", posexplode("entries").alias("place", "left"))
    following_entries = F.slice("entries", col("place") + 2, MAX_SMALL_BUCKET_SIZE)
    return exploded.select("left", explode(following_entries).alias("right"))


def _candidates_by_mask(entries: DataFrame) -> DataFrame:
    """Return pairs that match after masking zero or one character of each at the same position."""
    text, pos = col("entry.text"), col("place")
    masks = [
        xxhash64("entry.block", pos, F.left(text, pos), substr(text, pos + 1 + width))
        for width in (0, 1)
    ]
    # Each entry explodes to two rows per character, so only hashes are shuffled. Entries sharing
    # a mask differ in a single character, so the alphabet size bounds each group.
    masked = (
        entries.withColumn("id", xxhash64("entry"))
        .withColumn("place", explode(sequence(lit(0), length(text))))
        .select("id", explode(array_distinct(array(*masks))).alias("mask"))
    )
    window = (
        Window.partitionBy("mask")
        .orderBy("mask")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = masked.withColumn("others", collect_list("id").over(window)).select(
        col("id").alias("leftId"), explode("others").alias("rightId")
    )
    for side in ("left", "right"):
        lookup = entries.select(
            xxhash64("entry").alias(f"{side}Id"), col("entry").alias(side)
        )
        pairs = pairs.join(lookup, f"{side}Id")
    return pairs.select("left", "right")


def find_one_edit_pairs(rows: DataFrame, text: Column, block: Column) -> DataFrame:
    """Return all distinct (`block`, `textA`, `textB`) at Levenshtein distance 1, textA < textB.

    `rows` should be unique on block and text, and cheap to scan twice.
    """
    projected = _with_projections(rows.select(block.alias("block"), text.alias("text")))
    buckets = materialize(_group_into_buckets(projected))
    large_buckets = buckets.filter(col("entries").isNull())
    candidates = _candidates_in_small_buckets(buckets)
    if not large_buckets.isEmpty():
        prefiltered = apply_bloom_filter(projected, large_buckets, ["crowd"])
        entries = (
            semi_join(prefiltered, large_buckets, ["crowd"]).select("entry").distinct()
        )
        candidates = candidates.unionByName(_candidates_by_mask(materialize(entries)))

    left = col("left.text")
    right = col("right.text")
    return (
        candidates.filter(col("left.block") == col("right.block"))
        .filter((left != right) & (levenshtein(left, right, 1) == 1))
        .select("left.block", least(left, right), greatest(left, right))
        .toDF("block", "textA", "textB")
        .distinct()
    )
