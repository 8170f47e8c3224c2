"""Generate cross-cluster candidate pairs for a Jaccard similarity join.

Uses prefix and positional filtering (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008), which has no false negatives. Elements are sorted by ascending frequency, so the
overlap of two sets is bounded by their suffix lengths at the first shared element. Large groups of
near duplicates therefore join only on their rare edits, avoiding an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from bankfolio.llm.frames import find_skewed_keys
from bankfolio.operators.skew import with_group_totals
from bankfolio.sources.scratch import materialize

_SETS_PER_BLOCK = 256


def _can_reach_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    return (100 + threshold_pct) * overlap >= threshold_pct * (size + other_size)


def _prefixes(elements: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's rarest cross-cluster elements, with inclusive suffix lengths in `remain`."""
    aggregations = {
        "holders": count("*"),
        "first": F.min("cluster"),
        "last": F.max("cluster"),
    }
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("element")
    )
    return (
        with_group_totals(
            elements, ["element"], aggregations, find_skewed_keys(elements, "element")
        )
        .filter(col("first") != col("last"))
        .select(
            *elements.columns,
            row_number().over(frequency_window).cast("long").alias("remain")
        )
        .filter(100 * col("remain") >= threshold_pct * col("size"))
    )


def find_candidate_pairs(elements: DataFrame, threshold_pct: int) -> DataFrame:
    """Return distinct (`node`, `neighbour`) candidates, including all similar cross-cluster pairs.

    `elements` must be materialized, with one row per distinct (`node`, `element`) holding the node's
    `size`, its `cluster` and the cluster's `weight`. For each element, the highest-weight cluster is
    excluded from the probe side of the join, so weights should reflect cluster sizes.
    """
    prefixes = materialize(_prefixes(elements, threshold_pct))
    size = col("size")
    suffix_length = col("remain")
    # The smaller set in a pair must be able to reach the threshold against a set of equal size.
    aggregations = {
        "smallest": F.min(
            when(_can_reach_threshold(suffix_length, size, size, threshold_pct), size)
        ),
        "heaviest": F.max(struct("weight", "cluster")),
        "holders": count("*"),
    }
    postings = materialize(
        with_group_totals(
            prefixes, ["element"], aggregations, find_skewed_keys(prefixes, "element")
        )
        .filter(
            _can_reach_threshold(suffix_length, size, col("smallest"), threshold_pct)
        )
        .select(
            "element",
            struct("node", "cluster", "size", "remain").alias("holder"),
            (col("cluster") != col("heaviest.cluster")).alias("outsider"),
            ceil(col("holders") / _SETS_PER_BLOCK).alias("blocks"),
        )
    )
    exploded_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    block_id = pmod(xxhash64("holder.node"), col("blocks"))
    probes = postings.filter("outsider").select("element", exploded_block_ids, "holder")
    targets = postings.select("element", block_id, "holder", "outsider")
    left, right = col("one"), col("other")
    max_overlap = least(left["remain"], right["remain"])
    return (
        probes.toDF("element", "block", "one")
        .join(
            targets.toDF("element", "block", "other", "probes_too"),
            ["element", "block"],
        )
        .filter(left["cluster"] != right["cluster"])
        .filter(~col("probes_too") | (left["node"] < right["node"]))
        .filter(
            _can_reach_threshold(
                max_overlap, left["size"], right["size"], threshold_pct
            )
        )
        .select(
            least(left["node"], right["node"]), greatest(left["node"], right["node"])
        )
        .toDF("node", "neighbour")
        .distinct()
    )
