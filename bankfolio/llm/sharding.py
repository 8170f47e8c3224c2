"""Assign documents to shards using a weighted hash tree of regions, racks and shards.

At each level, the document id is hashed to an exponential arrival time for every child, with a rate
equal to the child's weight, and the earliest is selected (weighted rendezvous hashing, as in Weil
et al., "CRUSH", 2006). A child's draw is independent of its siblings, so reweighting moves
documents only into or out of the subtrees whose weights changed.

A tree may contain vacant shards, which are reserved but receive no rows. A subtree with a vacancy
is delayed by the gap between its earliest active shard and its earliest shard overall. Exponential
times are memoryless, so active shards still receive rows exactly by weight, and activating a vacant
shard moves rows only into that shard.

Only built-in Spark expressions are used. Rows with the same id share a shard, as do rows with a
null id; null text counts as zero bytes. Other columns do not affect placement, and empty input
produces empty output.
"""

import json
import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    crc32,
    from_json,
    get,
    length,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from bankfolio.llm.frames import text_of
from bankfolio.operators.ordering import with_running_sums
from bankfolio.sources.scratch import materialize

LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A leaf of the tree. Rack and shard ids are unique across the whole tree."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equal-weight shards 0 to `num_shards` - 1, padding the last region with vacant ones."""
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            index // shards_per_region,
            index // shards_per_rack,
            index,
            vacant=index >= num_shards,
        )
        for index in range(
            shards_per_region * math.ceil(num_shards / shards_per_region)
        )
    ]


def _build_tree_nodes(shards: Sequence[Shard], depth: int = 0) -> list[dict]:
    nodes = []
    for node_id, group in groupby(sorted(shards), lambda shard: shard[depth]):
        leaves = list(group)
        nodes.append(
            {
                "id": node_id,
                "weight": sum(shard.weight for shard in leaves),
                "vacancy": any(shard.vacant for shard in leaves),
                "children": (
                    _build_tree_nodes(leaves, depth + 1)
                    if depth + 1 < len(LEVELS)
                    else None
                ),
            }
        )
    return nodes


def _tree_literal(shards: Sequence[Shard]) -> Column:
    if any(shard.weight <= 0 for shard in shards) or all(
        shard.vacant for shard in shards
    ):
        raise ValueError("A tree needs positive weights and at least one open shard.")
    schema = "string"
    for _ in LEVELS:
        schema = f"array<struct<id: int, weight: double, vacancy: boolean, children: {schema}>>"
    return from_json(lit(json.dumps(_build_tree_nodes(shards))), schema)


def _exponential_draw(key: Column, node: Column, depth: int) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(key, lit(depth), node["id"]), 11)
    return -log((hash_bits + 1) / 2.0**53) / node["weight"]


def _arrival_time(key: Column, node: Column, depth: int) -> Column:
    """Return the earliest arrival time for `key` among the active shards under `node`."""
    if depth + 1 == len(LEVELS):
        delay = lit(math.inf)
    else:
        active_times = transform(
            node["children"], lambda child: _arrival_time(key, child, depth + 1)
        )
        base_times = transform(
            node["children"], lambda child: _exponential_draw(key, child, depth + 1)
        )
        delay = array_min(active_times) - array_min(base_times)
    return _exponential_draw(key, node, depth) + when(node["vacancy"], delay).otherwise(
        0.0
    )


def _select_earliest_node(key: Column, nodes: Column, depth: int) -> Column:
    def build_sort_key(node: Column, index: Column) -> Column:
        return struct(
            _arrival_time(key, node, depth).alias("arrival"), index.alias("place")
        )

    return get(nodes, array_min(transform(nodes, build_sort_key))["place"])


def place(df: DataFrame, key: Column, shards: Sequence[Shard]) -> DataFrame:
    """Assign `region`, `rack` and `shard` by hashing `key`, replacing columns with those names."""
    assigned = df.select(struct("*").alias("row"), key.alias("key"))
    nodes = _tree_literal(shards)
    for depth, level in enumerate(LEVELS):
        assigned = assigned.withColumn(
            level, _select_earliest_node(col("key"), nodes, depth)
        )
        nodes = col(level)["children"]
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in LEVELS
    ]
    return assigned.select(
        *passthrough_cols, *[col(level)["id"].alias(level) for level in LEVELS]
    )


def shard_manifest(docs: DataFrame, shards: Sequence[Shard]) -> DataFrame:
    """Return each document's `doc_id`, `size`, `text_crc32`, shard assignment, `slot` and `offset`.

    `size` is the text's length in bytes plus one separator. Within a shard, documents are ordered by
    id, then checksum; `slot` is the zero-based row index and `offset` is the byte offset. Each shard
    is indexed in slices across multiple tasks.
    """
    text_bytes = text_of().cast("binary")
    metadata = docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    assigned = materialize(place(metadata, col("doc_id"), shards))
    indexed = with_running_sums(
        assigned.withColumn("rows", lit(1)),
        ["shard"],
        ["doc_id", "text_crc32", "size"],
        ["rows", "size"],
        few_groups=True,
    )
    return indexed.select(
        *assigned.columns,
        col("rowsBefore").alias("slot"),
        col("sizeBefore").alias("offset"),
    )


def write_shards(docs: DataFrame, shards: Sequence[Shard], path: str) -> None:
    """Write `docs` as Parquet to the new directory `path`, partitioned by region, rack and shard."""
    sort_cols = [*LEVELS, "doc_id"]
    assigned = place(docs, col("doc_id"), shards)
    sorted_docs = assigned.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_docs.write.partitionBy(*LEVELS).parquet(path)
