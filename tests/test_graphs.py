"""Test connected components and shortest paths against plain Python, and check pass counts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from bankfolio.operators import distances, graph
from bankfolio.sources.scratch import materialize
from tests.tables import create_df, collect_sorted_rows


def breadth_first_search(memberships: set[tuple], sources: list[str]) -> list[tuple]:
    nodes_by_link = defaultdict(set)
    links_by_node = defaultdict(set)
    for node, link in memberships:
        nodes_by_link[link].add(node)
        links_by_node[node].add(link)
    frontier, visited, hops = {source: source for source in sources}, {}, 0
    while frontier:
        visited |= {node: (hops, source) for node, source in frontier.items()}
        candidates = [
            (source, neighbour)
            for node, source in frontier.items()
            for link in links_by_node[node]
            for neighbour in nodes_by_link[link] - visited.keys()
        ]
        frontier, hops = {
            node: source for source, node in sorted(candidates, reverse=True)
        }, hops + 1
    return sorted((node, *route) for node, route in visited.items())


def test_distances_match_bfs_on_random_ladder_grid_and_star_graphs(spark, tiny_tasks):
    rng = random.Random(3)
    memberships = {
        (f"n{rng.randrange(300)}", f"t{rng.randrange(260)}") for _ in range(700)
    }
    memberships |= {(f"spoke{i}", "office") for i in range(80)} | {("n5", "office")}
    for name, rows, columns in (("ladder", 2, 40), ("grid", 6, 6)):
        for row in range(rows):
            for column in range(columns):
                links = [
                    (row, column),
                    (row + 1, column),
                    (~row, column),
                    (~row, column + 1),
                ]
                memberships |= {
                    (f"{name}{row}-{column}", f"{name}{link}") for link in links
                }
    sources = ["n1", "n2", "n250", "ladder0-0", "grid0-5", "grid5-0", "alone"]
    nearest_df = distances.find_nearest_sources(
        create_df(spark, list(memberships), "node string, tie string"),
        create_df(spark, [(source,) for source in sources], "node string"),
    )
    assert collect_sorted_rows(nearest_df) == breadth_first_search(memberships, sources)


@pytest.fixture
def written(monkeypatch) -> list:
    """Record each DataFrame that the graph operators materialize, in order."""
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    for module in (graph, distances):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return materialized_dfs


def chain(spark, num_links: int):
    nodes = array(col("id"), col("id") + 1).cast("array<string>")
    return spark.range(num_links).select(
        explode(nodes).alias("node"), F.hex("id").alias("tie")
    )


@pytest.mark.parametrize("doublings", [5, 15])
def test_components_pass_count_is_logarithmic_in_chain_length(
    spark, written, doublings
):
    labels = graph.connected_components(
        graph.build_star_edges(chain(spark, 2**doublings))
    )
    assert collect_sorted_rows(labels.groupBy("component").count(), "count") == [
        (2**doublings + 1,)
    ]
    assert len(written) <= 2 * doublings + 2


@pytest.mark.parametrize("doublings", [3, 10])
def test_distances_pass_count_is_logarithmic_in_chain_length(spark, written, doublings):
    length = 2**doublings
    sources = create_df(spark, [("0",), (str(length),)], "node string")
    assert collect_sorted_rows(
        distances.find_nearest_sources(chain(spark, length), sources)
    ) == sorted(
        (str(i), *min((i, "0"), (length - i, str(length)))) for i in range(length + 1)
    )
    # Each pass materializes two DataFrames and removes about a third of the chain.
    assert len(written) <= 4 * (doublings + 2)


def test_sources_and_single_link_nodes_are_excluded_from_passes(spark, written):
    memberships = {
        (f"{link}{i}", link) for link in ("office", "agency") for i in range(200)
    }
    memberships |= {("bridge", "office"), ("bridge", "agency")}
    sources = [f"office{i}" for i in range(200)]
    nearest_df = distances.find_nearest_sources(
        create_df(spark, list(memberships), "node string, tie string"),
        create_df(spark, [(source,) for source in sources * 2], "node string"),
    )
    assert collect_sorted_rows(nearest_df) == breadth_first_search(memberships, sources)
    # Expect two edges stored in both directions, plus the path that starts at the office.
    assert max(df.count() for df in written if "neighbour" in df.columns) == 5
