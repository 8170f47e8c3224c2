"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

1. Compute a SetSketch for every text, and collapse identical texts into one node.
2. Assign nodes that match on a band of registers to the same LSH bucket.
3. Pair each node with the hub (the most central node) of each of its buckets. Keep a pair if the
   sketches' joint likelihood is consistent with the threshold and the full shingle sets confirm it.
4. Where a bucket still contains several clusters, generate cross-cluster candidate pairs with an
   exact prefix filter and verify them in the same way.
5. Compute the connected components of the verified edges.

Buckets are never capped or expanded into all pairs. There are no false positive edges, and the
sketches miss a true edge with a probability of at most about `miss_rate`.

Null texts and texts without words match nothing. A component's id is its smallest non-null
`doc_id`, or null if it has none. Rows with the same id and text get the same result. Other columns
are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    xxhash64,
)

from bankfolio.llm import set_sketch
from bankfolio.llm.buffers import binary_column, distinct_counts, value_buffer
from bankfolio.llm.frames import map_texts, text_of, find_skewed_keys
from bankfolio.llm.keys import document_key, filter_kept_documents, join_documents
from bankfolio.llm.prefix_filter import find_candidate_pairs
from bankfolio.llm.shingles import shingle_hashes, shingle_sets
from bankfolio.operators.graph import connected_components
from bankfolio.operators.skew import find_hot_keys, lookup_join, with_group_totals
from bankfolio.sources.scratch import materialize

_EDGE_COLUMNS = ("node", "neighbour")
_CACHE_SIZED_SLICE = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings.

    Texts match if the Jaccard similarity of their `shingle_words`-word shingles reaches `percent`.
    """

    percent: int = 80
    shingle_words: int = 5
    band_registers: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "percent must be from 1 to 100, and miss_rate between 0 and 1."
            )

    @property
    def bands(self) -> int:
        """Number of bands that keeps the false negative rate at the threshold within `miss_rate`."""
        mismatch_prob = 1 - (self.percent / 100) ** self.band_registers
        return (
            math.ceil(math.log(self.miss_rate, mismatch_prob)) if mismatch_prob else 1
        )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's `key`, shingle set `size` and sketch `registers`."""

    def sketch(texts: pa.Array) -> list:
        hashes, bounds = shingle_hashes(texts, config.shingle_words)
        registers = set_sketch.sketch(hashes, bounds, config.registers)
        row_starts = 2 * config.registers * np.arange(len(texts) + 1)
        return [distinct_counts(hashes, bounds), binary_column(registers, row_starts)]

    schema = "size long, registers binary"
    return map_texts(
        docs, [document_key()], text_of(), sketch, schema, _CACHE_SIZED_SLICE
    )


def _distinct_texts(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct text that has words, keeping its smallest `doc_id`."""
    return (
        sketches.filter(col("size") > 0)
        .groupBy("key.digest", "size", "registers")
        .agg(F.min("key.doc_id").alias("doc_id"))
        .withColumn("node", monotonically_increasing_id())
    )


def _shared_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (`node`, `bucket`, `members`) for the LSH buckets that contain more than one node."""
    band_bytes = 2 * config.band_registers
    band = col("band")
    band_values = substring("registers", band * band_bytes + 1, lit(band_bytes))
    banded = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(config.bands - 1)))
    ).select("node", xxhash64(band, band_values).alias("bucket"))
    hot_keys = find_hot_keys(banded, ["bucket"])
    with_counts = with_group_totals(
        banded, ["bucket"], {"members": count("*")}, hot_keys
    )
    return with_counts.filter(col("members") > 1)


def _build_candidates(
    docs: DataFrame, nodes: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return the nodes that share a bucket, with their sketch, `text` and `rank`.

    Rank increases with the total size of a node's buckets, so central nodes rank highest.
    """
    ranks = buckets.groupBy("node").agg(F.sum("members").alias("company"))
    candidates = materialize(nodes.join(ranks, "node"))
    keys = candidates.select(struct("doc_id", "digest").alias("key"), "node")
    matched_docs = join_documents(keys, docs.select("doc_id", "text"))
    texts = matched_docs.select(
        "node", text_of("row.text").alias("text")
    ).dropDuplicates(["node"])
    rank = struct("company", "node").alias("rank")
    return candidates.select("node", "size", "registers", rank).join(texts, "node")


def _join_endpoint_values(
    pairs: DataFrame, candidates: DataFrame, value: Column
) -> DataFrame:
    """Join each endpoint's `value` to the materialized `pairs` as `of_node` and `of_neighbour`."""
    joined = pairs
    for side in _EDGE_COLUMNS:
        values = candidates.select(col("node").alias(side), value.alias(f"of_{side}"))
        joined = lookup_join(joined, values, [side], hot=find_skewed_keys(pairs, side))
    return joined


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter pairs by the sketch likelihood test, then by exact Jaccard similarity."""
    threshold = config.percent / 100

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = [batch[f"of_{side}"] for side in _EDGE_COLUMNS]
            buffers = [
                value_buffer(endpoint.field("registers"))[0] for endpoint in endpoints
            ]
            sketches = [
                data.view(np.uint16).reshape(-1, config.registers) for data in buffers
            ]
            sizes = [endpoint.field("size").to_numpy() for endpoint in endpoints]
            comparison = set_sketch.Comparison.of(*sketches, *sizes)
            yield batch.select(_EDGE_COLUMNS).filter(
                comparison.may_reach(threshold, config.miss_rate)
            )

    def meets_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= config.percent * (len(left) + len(right) - overlap)

    def filter_by_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                shingle_sets(batch[f"of_{side}"], config.shingle_words)
                for side in _EDGE_COLUMNS
            ]
            yield batch.select(_EDGE_COLUMNS).filter(
                pa.array(map(meets_threshold, *sets), pa.bool_())
            )

    pairs = materialize(pairs)
    for filter_fn, value in (
        (filter_by_sketch, struct("size", "registers")),
        (filter_by_jaccard, col("text")),
    ):
        if not pairs.isEmpty():
            enriched_pairs = _join_endpoint_values(pairs, candidates, value)
            pairs = materialize(enriched_pairs.mapInArrow(filter_fn, pairs.schema))
    return pairs


def _unresolved_candidates(
    hub_pairs: DataFrame, edges: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the candidates that share a bucket with another cluster, ignoring each bucket's hub.

    A node's `cluster` is the highest-ranked node among itself and the hubs it has an edge to.
    """
    ranks = candidates.select("node", "rank")
    hub_ranks = edges.join(ranks.toDF("neighbour", "rank"), "neighbour").select(
        "node", "rank"
    )
    clusters = materialize(
        ranks.union(hub_ranks)
        .groupBy("node")
        .agg(F.max("rank").alias("top"))
        .select(
            "node", col("top.node").alias("cluster"), col("top.company").alias("weight")
        )
    )
    min_max_aggs = {"first": F.min("cluster"), "last": F.max("cluster")}
    unresolved = with_group_totals(
        hub_pairs.join(clusters, "node"),
        ["bucket"],
        min_max_aggs,
        find_skewed_keys(hub_pairs, "bucket"),
    ).filter(col("first") != col("last"))
    return candidates.join(unresolved.select(*clusters.columns).distinct(), "node")


def _explode_shingles(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    def get_distinct_hashes(texts: pa.Array) -> list[pa.Array]:
        hashes, bounds = shingle_hashes(texts, config.shingle_words)
        hashes_by_text = np.split(hashes.view(np.int64), bounds[1:-1])
        return [pa.array(map(np.unique, hashes_by_text), pa.list_(pa.int64()))]

    passthrough_cols = ["node", "size", "cluster", "weight"]
    shingles = map_texts(
        nodes,
        passthrough_cols,
        col("text"),
        get_distinct_hashes,
        "elements array<long>",
    )
    return shingles.select(*passthrough_cols, explode("elements").alias("element"))


def _build_similarity_edges(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified (`node`, `neighbour`) edges to recover the connected components."""
    buckets = materialize(_shared_buckets(nodes, config))
    candidates = materialize(_build_candidates(docs, nodes, buckets))
    ranked = buckets.join(candidates.select("node", "rank"), "node")
    hub_agg = {"hub": F.max("rank")}
    hub_pairs = materialize(
        with_group_totals(
            ranked, ["bucket"], hub_agg, find_skewed_keys(buckets, "bucket")
        )
        .select("bucket", "node", col("hub.node").alias("neighbour"))
        .filter(col("node") != col("neighbour"))
    )
    hub_edges = _verify_pairs(
        hub_pairs.select(*_EDGE_COLUMNS).distinct(), candidates, config
    )
    shingles = materialize(
        _explode_shingles(
            _unresolved_candidates(hub_pairs, hub_edges, candidates), config
        )
    )
    cross_cluster_pairs = find_candidate_pairs(shingles, config.percent)
    return hub_edges.union(_verify_pairs(cross_cluster_pairs, candidates, config))


def _mark_near_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(_sketch_documents(docs, config))
    nodes = materialize(_distinct_texts(sketches))
    components = connected_components(_build_similarity_edges(docs, nodes, config))
    node_components = nodes.join(components, "node", "left").select(
        "digest", "doc_id", coalesce("component", "node").alias("component")
    )
    canonical_agg = {"first": F.min(struct(isnull("doc_id"), "doc_id", "digest"))}
    component_lookup = with_group_totals(
        node_components,
        ["component"],
        canonical_agg,
        find_skewed_keys(components, "component"),
    )
    component_lookup = component_lookup.select(
        "digest",
        col("first.doc_id").alias("component_id"),
        (col("first.digest") == col("digest")).alias("first_text"),
    )

    members = sketches.select("key.*", col("size").alias("n_shingles"))
    component_id = coalesce("component_id", "doc_id")
    joined = lookup_join(
        members,
        component_lookup,
        ["digest"],
        "left",
        find_skewed_keys(members, "digest"),
    )
    is_kept = col("doc_id").eqNullSafe(component_id)
    return joined.withColumns({"component_id": component_id, "kept": is_kept})


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    `kept` is true when `doc_id` equals `component_id`.
    """
    return _mark_near_duplicates(docs, config).drop("digest", "first_text")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to one row per connected component, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest digest.
    """
    key = struct("doc_id", "digest")
    is_kept = col("kept") & col("first_text")
    return filter_kept_documents(
        docs,
        _mark_near_duplicates(docs, config).select(key, is_kept).toDF("key", "kept"),
    )
