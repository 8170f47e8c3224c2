"""Test set sketches, prefix filtering and connected components against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest

from bankfolio.llm import set_sketch
from bankfolio.llm.buffers import mix64
from bankfolio.llm.near_dedup import SimilarityConfig, find_near_duplicates
from bankfolio.llm.prefix_filter import find_candidate_pairs
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    documents,
    sort_rows,
    words,
)
from tests.tables import create_df, collect_sorted_rows

ELEMENTS = "node long, size long, cluster long, weight long, element long"


def build_sketches(*spans: tuple[int, int], registers: int = 180) -> np.ndarray:
    elements = np.concatenate([np.arange(*span, dtype=np.uint64) for span in spans])
    offsets = np.cumsum([0, *(end - start for start, end in spans)])
    return set_sketch.sketch(mix64(elements + 1), offsets, registers)


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def all_pairs_components(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i, _ in enumerate(tokens[:-4] or tokens[:1])}
        for tokens in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if right not in components[left] and is_similar(
            shingle_sets[left], shingle_sets[right], threshold_pct
        ):
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    results = []
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        min_doc_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        results.append((doc_id, len(shingles), min_doc_id, doc_id == min_doc_id))
    return sort_rows(results)


def test_merged_sketches_equal_sketch_of_union():
    first, second, union, empty = build_sketches(
        (0, 700), (400, 1000), (0, 1000), (0, 0)
    )
    assert np.array_equal(set_sketch.merge(first, second), union)
    assert np.array_equal(set_sketch.merge(first, empty), first)


@pytest.mark.parametrize(
    "start, end", [(0, 1000), (80, 1080), (0, 500), (600, 3000), (1000, 1500)]
)
def test_joint_estimate_approximates_jaccard_similarity(start, end):
    left, right = build_sketches((0, 1000), (start, end), registers=2048)[:, None]
    comparison = set_sketch.Comparison.of(
        left, right, np.array([1000]), np.array([end - start])
    )
    expected = (min(end, 1000) - start) / max(end, 1000)
    assert comparison.estimate()[0] == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize("shift, passing", [(0, 1.0), (3, 1.0), (18, 0.0)])
def test_likelihood_filter_keeps_all_pairs_at_threshold(shift, passing):
    starts = range(0, 300_000, 100)
    sizes = np.full(3000, 37)
    left, right = (
        build_sketches(*[(start + offset, start + offset + 37) for start in starts])
        for offset in (0, shift)
    )
    comparison = set_sketch.Comparison.of(left, right, sizes, sizes)
    assert comparison.may_reach(0.85, 1e-6).mean() == passing


def test_prefix_filter_finds_all_similar_cross_cluster_pairs(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randint(1, 14))) for _ in range(300)]
    rows = [
        (i, len(elements), i % 7, i % 7 // 2, x)
        for i, elements in enumerate(sets)
        for x in elements
    ]
    candidates = set(
        collect_sorted_rows(find_candidate_pairs(create_df(spark, rows, ELEMENTS), 80))
    )
    cross_cluster = {(a, b) for a, b in combinations(range(300), 2) if a % 7 != b % 7}
    assert (
        {(a, b) for a, b in cross_cluster if is_similar(sets[a], sets[b], 80)}
        <= candidates
        <= cross_cluster
    )


def test_prefix_filter_skips_sets_that_share_only_boilerplate(spark):
    sets = [{*range(40), *range(100 * i, 100 * i + 6)} for i in range(1, 500)]
    rows = [
        (i, len(elements), i, 0, element)
        for i, elements in enumerate(sets)
        for element in elements
    ]
    assert find_candidate_pairs(create_df(spark, rows, ELEMENTS), 80).isEmpty()


def test_connected_components_match_brute_force(spark):
    rng = random.Random(1)

    def mutate_tokens(tokens: list[str], num_edits: int) -> list[str]:
        mutated = list(tokens)
        for _ in range(num_edits):
            mutated[rng.randrange(len(mutated))] = rng.choice(
                ["the", f"x{rng.random()}"]
            )
        return mutated

    texts = [mutate_tokens(words(150, seed=2), rng.randrange(6)) for _ in range(400)]
    texts += [mutate_tokens(words(40, seed=3), 1) for _ in range(120)]
    texts += [words(400, seed=4)[i : i + 100] for i in range(0, 300, 5)]
    threshold_tokens = words(24, seed=5)
    texts += [
        threshold_tokens,
        threshold_tokens[:21],
        threshold_tokens[4:],
        ["ONE", "Id"],
        ["one"],
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_DOCUMENTS,
        (-5, VERY_LONG_TEXT + " and more"),
    ]
    result_df = find_near_duplicates(documents(spark, rows), SimilarityConfig(85))
    assert collect_sorted_rows(result_df) == all_pairs_components(rows, 85)
