"""Multi-source shortest paths, using far fewer Spark jobs than one per hop.

Nodes and ties form a bipartite graph in which a node-to-node hop has length 2. Each iteration
combines three operations:

- Relaxation: each vertex sends its best route to its neighbours, quickly covering dense regions.
- Pruning: settled vertices, whose routes can no longer improve, are removed.
- Contraction: an independent set of low-degree vertices is replaced by weighted shortcuts between
  their neighbours. Chains, trees and narrow strips shrink by a constant fraction, so they take
  O(log n) iterations (Miller and Reif, "Parallel tree contraction", 1985).

Routes for contracted vertices are then resolved from their former neighbours, in reverse order.

Sources and single-tie nodes are never intermediate vertices of a shortest path, so both are pruned
up front. Routes start at the sources' ties; single-tie nodes inherit their tie's route at the end.

The graph is a single DataFrame. Rows with a `neighbour` are arcs weighted by `length`, stored in
both directions. Other rows hold the vertex's best known `route` as (distance, source).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    shiftright,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from bankfolio.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    with_group_totals,
)
from bankfolio.sources.scratch import materialize

# Maximum degree of a contracted vertex. Limits the number of shortcuts without affecting results.
_LOW_DEGREE_THRESHOLD = 8
_NODE, _TIE = b"n", b"t"


def _vertex(prefix: bytes, column: str) -> Column:
    return concat(lit(prefix), col(column).cast("binary"))


def _route(distance: Column, source: Column) -> Column:
    return struct(distance.alias("distance"), source.alias("source"))


def _extend_route(route_col: str) -> Column:
    """Add the arc's `length` to the route's distance. A null route stays null."""
    route = col(route_col)
    return when(
        route.isNotNull(), _route(route["distance"] + col("length"), route["source"])
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _reverse_arcs(graph: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return graph.filter(col("neighbour").isNotNull()).select(
        col("neighbour").alias("vertex"),
        col("vertex").alias("neighbour"),
        *extra_columns
    )


def _with_roles(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Flag memberships whose node is a source (`isSource`) or has multiple ties (`otherTies`)."""
    df = _union_all(memberships.select("node", "tie"), sources.select("node"))
    counts = with_group_totals(df, ["node"], {"ties": count("tie"), "rows": count("*")})
    degree = col("ties")
    return counts.select(
        "node",
        "tie",
        (col("rows") > degree).alias("isSource"),
        (degree > 1).alias("otherTies"),
    )


def _build_initial_graph(roles: DataFrame) -> DataFrame:
    node = _vertex(_NODE, "node").alias("vertex")
    tie = _vertex(_TIE, "tie")
    length = lit(1).cast("long")
    is_source = col("isSource")
    internal_nodes = roles.filter(~is_source & col("otherTies"))
    arcs = internal_nodes.select(node, tie.alias("neighbour"), length.alias("length"))
    initial_routes = (
        roles.filter(is_source & col("tie").isNotNull())
        .groupBy(tie.alias("vertex"))
        .agg(_route(length, F.min("node")).alias("route"))
    )
    return _union_all(arcs, _reverse_arcs(arcs, "length"), initial_routes)


def _get_pruned_node_routes(roles: DataFrame, routes: DataFrame) -> DataFrame:
    """Return routes for the sources and leaf nodes excluded from the graph, given its `routes`."""
    node = _vertex(_NODE, "node").alias("vertex")
    is_source = col("isSource")
    self_route = _route(lit(0).cast("long"), col("node")).alias("route")
    sources = (
        roles.filter(col("tie").isNull())
        .select("node")
        .distinct()
        .select(node, self_route)
    )
    leaves = roles.filter(~is_source & ~col("otherTies")).select(
        node, _vertex(_TIE, "tie").alias("via"), lit(1).alias("length")
    )
    reachable_leaves = lookup_join(leaves, routes.toDF("via", "route"), ["via"])
    return sources.union(reachable_leaves.select("vertex", _extend_route("route")))


def _relax_arcs(graph: DataFrame, hot: HotKeys) -> DataFrame:
    """Relax all arcs, adding each vertex's `best` route and its `improved` and `bypassed` flags."""
    vertex_aggs = {"degree": count("neighbour"), "held": F.min("route")}
    rank = struct("degree", xxhash64("vertex").alias("hash"))
    # Hot keys branch the plan, so materialize to avoid recomputing the graph in each branch.
    state = with_group_totals(
        materialize(graph) if hot else graph, ["vertex"], vertex_aggs, hot
    )
    is_arc = col("neighbour").isNotNull()
    messages = state.select(
        coalesce("neighbour", "vertex").alias("vertex"),
        when(is_arc, col("vertex")).alias("neighbour"),
        "length",
        "route",
        when(is_arc, _extend_route("held")).otherwise(col("route")).alias("offer"),
        when(is_arc, rank).alias("rival"),
    )
    if hot:
        messages = materialize(messages)
    message_aggs = {**vertex_aggs, "best": F.min("offer"), "firstRival": F.min("rival")}
    has_lowest_rank = coalesce(rank < col("firstRival"), lit(True))
    return with_group_totals(messages, ["vertex"], message_aggs, hot).select(
        "vertex",
        "neighbour",
        "length",
        "best",
        (col("offer.distance") - col("length")).alias("neighbourDistance"),
        (~col("best").eqNullSafe(col("held"))).alias("improved"),
        (has_lowest_rank & (col("degree") <= _LOW_DEGREE_THRESHOLD)).alias("bypassed"),
    )


def _mark_removable_vertices(step: DataFrame, frontier_distance: int) -> DataFrame:
    """Mark contracted vertices and settled vertices (closer than the frontier) as `leaving`.

    A settled vertex's route cannot improve and has already propagated to its neighbours. An arc
    is marked `spent` if either endpoint is settled.
    """
    settled, to_settled = (
        coalesce(col(distance_col) < frontier_distance, lit(False))
        for distance_col in ("best.distance", "neighbourDistance")
    )
    return step.withColumns(
        {"leaving": col("bypassed") | settled, "spent": settled | to_settled}
    )


def _contract_graph(step: DataFrame) -> DataFrame:
    """Remove the vertices marked `leaving`, preserving the distances of all remaining vertices."""
    arcs = step.filter(~col("spent") & col("neighbour").isNotNull())
    contracted_arcs = arcs.filter("bypassed")
    shortcuts = (
        contracted_arcs.groupBy("vertex")
        .agg(collect_list(struct("neighbour", "length")).alias("arcs"))
        .select(explode("arcs").alias("one"), "arcs")
        .select("one", explode("arcs").alias("other"))
        .filter(col("one.neighbour") != col("other.neighbour"))
        .select(
            "one.neighbour", "other.neighbour", col("one.length") + col("other.length")
        )
        .toDF("vertex", "neighbour", "length")
    )
    messages = _reverse_arcs(
        contracted_arcs, _extend_route("best").alias("route")
    ).drop("neighbour")
    active_routes = step.filter(~col("leaving")).select(
        "vertex", col("best").alias("route")
    )
    active_arcs = arcs.filter(~col("bypassed")).select(*shortcuts.columns)
    tombstones = _reverse_arcs(contracted_arcs, "leaving")
    return (
        _union_all(
            active_arcs, shortcuts, active_routes.union(messages).dropna(), tombstones
        )
        .groupBy("vertex", "neighbour")
        .agg(
            *[F.min(column).alias(column) for column in ("length", "route", "leaving")]
        )
        .filter(col("leaving").isNull())
        .drop("leaving")
    )


def _resolve_removed_routes(step: DataFrame, resolved_routes: DataFrame) -> DataFrame:
    """Resolve routes for the vertices removed in `step`, using routes from later iterations."""
    via = when(~col("spent"), col("neighbour"))
    # To avoid null join keys, rows that need no lookup use their own vertex, which never matches.
    return (
        step.filter("leaving")
        .withColumn("via", coalesce(via, "vertex"))
        .join(resolved_routes.toDF("via", "route"), "via", "left")
        .groupBy("vertex")
        .agg(F.min(least("best", _extend_route("route"))).alias("route"))
        .dropna()
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `source` (smallest if equidistant) and `hops`.

    `memberships` must contain distinct (`node`, `tie`) rows, where `node` is a string.
    """
    roles = materialize(_with_roles(memberships, sources))
    graph = _build_initial_graph(roles)
    steps = []
    while True:
        hot = find_hot_keys(steps[-1] if steps else graph, ["vertex"])
        step = materialize(_relax_arcs(graph, hot))
        (frontier_distance,) = (
            step.filter("improved").agg(F.min("best.distance")).first()
        )
        if frontier_distance is None:
            break
        steps.append(_mark_removable_vertices(step, frontier_distance))
        graph = _contract_graph(steps[-1])

    routes = materialize(
        step.select("vertex", col("best").alias("route")).dropna().distinct()
    )
    for step in reversed(steps):
        routes = routes.union(materialize(_resolve_removed_routes(step, routes)))
    routes = routes.union(_get_pruned_node_routes(roles, routes))
    return routes.filter(substring("vertex", 1, 1) == lit(_NODE)).select(
        substr("vertex", lit(2)).cast("string").alias("node"),
        shiftright("route.distance", 1).cast("int").alias("hops"),
        "route.source",
    )
