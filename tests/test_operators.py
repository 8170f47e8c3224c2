"""Test the shared operators against brute-force results and check task balance under skew."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    size,
    sort_array,
    spark_partition_id,
    when,
)

from bankfolio.operators import nesting
from bankfolio.operators.distances import find_nearest_sources
from bankfolio.operators.graph import connected_components
from bankfolio.operators.ordering import paginate, with_running_sums
from bankfolio.operators.similarity import find_one_edit_pairs
from bankfolio.operators.skew import (
    find_hot_keys,
    lookup_join,
    semi_join,
    with_group_totals,
)
from bankfolio.session import GROUP_ROWS_SETTING
from tests.tables import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tiny_tasks")

ROWS = 24_000


@pytest.fixture
def skewed(spark, settings) -> DataFrame:
    """Return skewed data: a third of the rows are duplicates with key 0, a third have null keys."""
    settings({GROUP_ROWS_SETTING: 1000, "spark.sql.shuffle.partitions": 32})
    bucket = col("id") % 3
    key = when(bucket == 0, 0).when(bucket == 1, col("id"))
    return spark.range(ROWS, numPartitions=16).select(
        key.alias("key"), lit(1).alias("one")
    )


def largest_task_share(df: DataFrame) -> float:
    sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_sorted_rows(skewed.filter(hot_keys.match).distinct(), "key") == [
        (None,),
        (0,),
    ]
    assert not find_hot_keys(skewed.filter("key > 0"), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "anti", "semi"])
def test_skew_joins_balance_partitions_and_match_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, ROWS, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    if how == "semi":
        joined_df = semi_join(skewed, lookup_df, ["key"])
    else:
        joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    baseline_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(baseline_df)
    assert largest_task_share(joined_df) < 0.2 < largest_task_share(baseline_df)


def test_group_totals_balance_partitions_under_skew(skewed):
    totals_df = with_group_totals(skewed, ["key"], {"size": count("*")})
    assert collect_sorted_rows(totals_df.groupBy("size").count()) == [
        (1, ROWS // 3),
        (ROWS // 3, 2 * ROWS // 3),
    ]
    assert largest_task_share(totals_df) < 0.1


@pytest.mark.parametrize("nest", [nesting.nest, nesting.nest_by_record])
def test_nesting_drops_hot_orphan_keys_and_reports_oversized_parent(
    spark, skewed, monkeypatch, nest
):
    def get_array_sizes(*keys: int | None) -> list[tuple]:
        parents_df = create_df(spark, [(key,) for key in keys], "key bigint")
        nested_df = nest(parents_df, skewed, "key", "items")
        return collect_sorted_rows(nested_df.select("key", size("items").alias("size")))

    assert get_array_sizes(0, 1) == [(0, ROWS // 3), (1, 1)]
    monkeypatch.setattr(nesting, "MAX_ARRAY_BYTES", 5000 * 32)
    assert get_array_sizes(None, 1) == [(None, 0), (1, 1)]
    with pytest.raises(nesting.OversizedParentError, match=f"0 has {8000 * 32} bytes"):
        get_array_sizes(0, 1)


def test_size_guard_counts_bytes_and_duplicate_parents_for_any_key(spark, monkeypatch):
    def create_parents(copies: int) -> DataFrame:
        return create_df(spark, [("k",)] * copies, "key string")

    # Each record takes four 8-byte words, plus one for its key and five for its text: 80 bytes.
    children_df = create_df(spark, [("k", "é" * 20)] * 6, "key string, text string")
    monkeypatch.setattr(nesting, "MAX_ARRAY_BYTES", 1000)
    assert (
        len(
            nesting.nest_by_record(
                create_parents(2), children_df, "key", "items"
            ).first()[1]
        )
        == 12
    )
    with pytest.raises(Exception, match="k has 1440 bytes"):
        nesting.nest_by_record(create_parents(3), children_df, "key", "items").collect()
    monkeypatch.setattr(nesting, "MAX_ARRAY_BYTES", 479)
    with pytest.raises(Exception, match="k has 480 bytes"):
        nesting.nest_matched_children(
            create_parents(1), children_df, "key", "items", children_df.columns
        ).collect()
    with pytest.raises(Exception, match="k has 480 bytes"):
        nesting.nest(create_parents(1), children_df, "key", "items").collect()


def test_salt_count_scales_with_key_frequency(spark):
    key = when(col("id") < 100, "small").when(col("id") < 500, "large")
    df = spark.range(501).select(key.alias("key"))
    salt_count = find_hot_keys(df, ["key"], limit=100).salt_count.alias("salts")
    assert collect_sorted_rows(df.select("key", salt_count).distinct()) == [
        (None, 1),
        ("large", 32),
        ("small", 8),
    ]


def test_running_sums_split_identical_rows_across_partitions(skewed):
    sums_df = with_running_sums(skewed, ["key"], ["one"], ["one"])
    for predicate in ("key = 0", "key IS NULL"):
        sums = collect_sorted_rows(sums_df.filter(predicate), "oneBefore", "oneTotal")
        assert sums == [(prefix_sum, ROWS // 3) for prefix_sum in range(ROWS // 3)]
    assert largest_task_share(sums_df) < 0.2


def test_running_sums_respect_descending_order_across_slices(spark):
    values = random.Random(1).sample(range(-500, 500), 300)
    df = create_df(
        spark, [("a", value) for value in values], "key string, value bigint"
    )
    sums_df = with_running_sums(df, ["key"], [desc("value")], ["value"])
    descending = sorted(values, reverse=True)
    expected = sorted(zip(descending, accumulate(descending, initial=0)))
    assert collect_sorted_rows(sums_df, "value", "valueBefore") == expected


def test_paginate_fills_pages_in_sort_order(spark):
    values_by_key = {
        "big": [None] * 9 + [i // 4 for i in range(91)],
        "few": [1, 2, 3],
        "even": [5] * 7,
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in reversed(values)
    ]
    pages_df = paginate(
        create_df(spark, rows, "key string, value int"), "key", ["value"], "items", 7
    )
    assert collect_sorted_rows(pages_df, "key", "page", "pageCount", "items.value") == [
        (key, start // 7 + 1, -(-len(values) // 7), values[start : start + 7])
        for key, values in sorted(values_by_key.items())
        for start in range(0, len(values), 7)
    ]


def one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("alphabet", ["AEZ", "ЯЮ𝒜", "ABEMOZ Я"])
def test_one_edit_pairs_match_brute_force_for_small_and_large_blocks(spark, alphabet):
    rng = random.Random(2)
    entries = {
        (rng.choice("xy"), "".join(rng.choices(alphabet, k=rng.randrange(6))))
        for _ in range(700)
    }
    df = create_df(spark, list(entries), "place string, name string")
    assert collect_sorted_rows(
        find_one_edit_pairs(df, text=col("name"), block=col("place"))
    ) == [
        (block, left, right)
        for (block, left), (other_block, right) in combinations(sorted(entries), 2)
        if block == other_block and one_edit_apart(left, right)
    ]


def test_connected_components_on_long_chain_star_and_disjoint_pairs(spark):
    chain = [f"chain{i}" for i in range(600)]
    components = [chain, *[[f"left{i}", f"right{i}"] for i in range(50)]]
    edges = [edge for nodes in components for edge in zip(nodes, nodes[1:])]
    components.append(["hub", *[f"spoke{i}" for i in range(400)]])
    edges += [("hub", spoke) for spoke in components[-1][1:]]
    labels_df = connected_components(
        create_df(spark, edges, "node string, neighbour string")
    )
    actual_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(actual_df, "nodes") == sorted(
        (sorted(nodes),) for nodes in components
    )


def test_nearest_sources_on_chains_exceeding_task_row_limit(spark, settings):
    settings({GROUP_ROWS_SETTING: 150})
    lengths = {"long": 121, "short": 51, "lost": 90}
    memberships = [
        (f"{name}{i + offset:03}", f"{name}-tie{i}")
        for name, length in lengths.items()
        for i in range(length - 1)
        for offset in (0, 1)
    ]
    endpoints = {name: (0, lengths[name] - 1) for name in ("long", "short")}
    sources = [(f"{name}{end:03}",) for name in endpoints for end in endpoints[name]]
    nearest_df = find_nearest_sources(
        create_df(spark, memberships, "node string, tie string"),
        create_df(spark, sources, "node string"),
    )
    assert collect_sorted_rows(nearest_df) == [
        (
            f"{name}{i:03}",
            *min((abs(i - end), f"{name}{end:03}") for end in endpoints[name]),
        )
        for name in endpoints
        for i in range(lengths[name])
    ]
