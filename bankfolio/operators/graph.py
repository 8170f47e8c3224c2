"""Graph algorithms on memberships: distinct (`node`, `tie`) rows, where `node` is a string.

A tie is a hyperedge, such as a shared address. Storing one row per member instead of one per pair
keeps the work linear in the input, regardless of tie size. Iterative algorithms checkpoint their
state to truncate lineage, so losing an executor costs only the work since the last checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from bankfolio.operators.skew import find_hot_keys, with_group_totals
from bankfolio.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 4


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build (`node`, `neighbour`) edges from each member of a tie to its smallest member."""
    edges = with_group_totals(memberships, ["tie"], {"neighbour": F.min("node")})
    return edges.filter(col("node") != col("neighbour")).select("node", "neighbour")


def _choose_leaders(edges: DataFrame) -> DataFrame:
    """Pick each node's `leader` by hopping twice to the lowest hash among self and neighbours."""
    has_lower_hash = xxhash64("node") <= xxhash64("neighbour")
    leader = when(has_lower_hash, col("node")).otherwise(col("neighbour"))
    pointers = materialize(
        edges.select(
            leader.alias("leader"), explode(array("node", "neighbour")).alias("end")
        )
        .groupBy(col("end").alias("node"))
        .agg(min_by("leader", xxhash64("leader")).alias("leader"))
    )
    return (
        pointers.toDF("node", "via")
        .join(pointers.toDF("via", "leader"), "via")
        .drop("via")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace endpoints with their leaders, dropping self-loops and duplicate edges."""
    endpoints = ("node", "neighbour")
    for endpoint in endpoints:
        edges = edges.join(leaders.toDF(endpoint, "leader"), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return (
        edges.filter(col("node") != col("neighbour"))
        .select(
            least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the (`node`, `neighbour`) edges with its `component` representative.

    Nodes are contracted into randomly ranked leaders until no edges remain. Each iteration removes
    a constant fraction of nodes, even on long chains (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Both sides of every join read directly from a shuffle, so
    adaptive query execution can split the skewed partitions of high-degree nodes.
    """
    edges = materialize(edges.select("node", "neighbour"))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(_choose_leaders(edges))
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return materialize(labels)


def diffuse(memberships: DataFrame, iterations: int, base_weight: float) -> DataFrame:
    """Propagate the nodes' `base` scores in `memberships` and return a `score` per `node`.

    Each iteration averages the node scores within each tie, then sets each node's score to
    `base_weight` times its base plus `1 - base_weight` times the mean over its ties.
    """
    hot_ties = find_hot_keys(memberships, ["tie"])
    hot_nodes = find_hot_keys(memberships, ["node"])
    score = base_weight * col("base") + (1 - base_weight) * col("nodeMean")
    scored = memberships.withColumn("score", col("base"))
    for iteration in range(1, iterations + 1):
        means = with_group_totals(scored, ["tie"], {"tieMean": avg("score")}, hot_ties)
        means = with_group_totals(
            means, ["node"], {"nodeMean": avg("tieMean")}, hot_nodes
        )
        scored = means.select(*memberships.columns, score.alias("score"))
        # Hot keys branch the plan, so checkpoint every iteration in that case to limit plan growth.
        if hot_ties or hot_nodes or iteration % _CHECKPOINT_INTERVAL == 0:
            scored = materialize(scored)
    return scored.groupBy("node").agg(F.max("score").alias("score"))
