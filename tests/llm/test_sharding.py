"""Test weighted hash tree sharding: row distribution, rebalancing, manifests and output files."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from bankfolio.llm.sharding import (
    Shard,
    build_uniform_tree,
    place,
    shard_manifest,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, sort_rows
from tests.tables import collect_sorted_rows

KEYS = 30_000


def get_shard_ids(spark, tree: list[Shard]) -> list[int]:
    return place(spark.range(KEYS), col("id"), tree).toArrow()["shard"].to_pylist()


@pytest.mark.parametrize("count", [1, 4, 11, 16])
def test_adding_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(spark, count):
    before = get_shard_ids(spark, build_uniform_tree(count))
    after = get_shard_ids(spark, build_uniform_tree(count + 1))
    assert {new for old, new in zip(before, after) if old != new} == {count}
    expected_counts = dict.fromkeys(range(count + 1), KEYS / (count + 1))
    assert Counter(after) == pytest.approx(expected_counts, rel=0.1)


def test_reweighting_rebalances_proportionally_and_only_towards_heavier_subtree(spark):
    tree = build_uniform_tree(24)
    reweighted_tree = [
        shard._replace(weight=3.0) if shard.shard == 0 else shard for shard in tree
    ]
    before = get_shard_ids(spark, tree)
    after = get_shard_ids(spark, reweighted_tree)
    expected_counts = {
        shard.shard: KEYS * shard.weight / 26 for shard in reweighted_tree
    }
    assert Counter(after) == pytest.approx(expected_counts, rel=0.12)

    def levels_shared_with_shard_0(shard: int) -> int:
        return tree[shard][:3].count(0)

    moves = {(old, new) for old, new in zip(before, after) if old != new}
    assert all(
        levels_shared_with_shard_0(a) < levels_shared_with_shard_0(b) for a, b in moves
    )


def test_manifest_is_contiguous_and_matches_written_shards(spark, tmp_path):
    rows = (
        [(i, "é" * i) for i in range(200)]
        + [(7, "a hot id")] * 100
        + EDGE_CASE_DOCUMENTS
    )
    docs_df = documents(spark, rows)
    tree = build_uniform_tree(5)
    manifest_df = shard_manifest(docs_df, tree)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert collect_sorted_rows(
        manifest_df, "doc_id", "size", "text_crc32"
    ) == sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    next_positions = {}
    for shard, slot, offset, size in collect_sorted_rows(
        manifest_df, "shard", "slot", "offset", "size"
    ):
        assert (slot, offset) == next_positions.get(shard, (0, 0))
        next_positions[shard] = (slot + 1, offset + size)

    write_shards(docs_df, tree, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    placement_cols = ("doc_id", "region", "rack", "shard")
    assert collect_sorted_rows(stored_df, *placement_cols) == collect_sorted_rows(
        manifest_df, *placement_cols
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 0, weight=0)], [Shard(0, 0, 0, vacant=True)]]
)
def test_rejects_tree_without_usable_shards(spark, tree):
    with pytest.raises(ValueError):
        place(spark.range(1), col("id"), tree)
