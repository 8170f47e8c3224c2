"""Graph analysis of customers linked by shared addresses and joint accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from bankfolio.linkage.ties import to_memberships, build_network_links
from bankfolio.operators.customers import customer_flags, customer_ids, get_flagged_ids
from bankfolio.operators.distances import find_nearest_sources
from bankfolio.operators.graph import connected_components, diffuse, build_star_edges
from bankfolio.operators.skew import find_hot_keys, lookup_join, with_group_totals
from bankfolio.sources.scratch import materialize
from bankfolio.sources.warehouse import Warehouse


def group_customers(warehouse: Warehouse, edges: DataFrame) -> DataFrame:
    """Assign each customer to a connected component; customers without edges form singletons.

    Each group has a `groupId` (its smallest id), a `groupSize` and a `flaggedMembers` count.
    """
    components = connected_components(edges).toDF("customerId", "component")
    members = (
        customer_flags(warehouse.customers, warehouse.addresses)
        .join(components, "customerId", "left")
        .withColumn("component", coalesce("component", "customerId"))
    )
    agg_exprs = {
        "groupId": F.min("customerId"),
        "groupSize": count("*"),
        "flaggedMembers": count_if("linkToBVI"),
    }
    hot_keys = find_hot_keys(components, ["component"])
    return with_group_totals(members, ["component"], agg_exprs, hot_keys).select(
        "customerId", *agg_exprs
    )


def customer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into networks by shared addresses and accounts, and count flagged members.

    A network is a connected component, identified by its smallest customer id.
    """
    warehouse = Warehouse(spark, data_dir)
    memberships = materialize(to_memberships(build_network_links(warehouse)))
    networks = group_customers(warehouse, build_star_edges(memberships))
    return networks.withColumnsRenamed(
        {"groupId": "networkId", "groupSize": "networkSize"}
    )


def _hops_to_nearest_flagged(links: DataFrame, addresses: DataFrame) -> DataFrame:
    sources = get_flagged_ids(addresses).toDF("node")
    nearest = find_nearest_sources(materialize(to_memberships(links)), sources)
    return nearest.toDF("customerId", "hops", "nearestFlaggedId")


def bvi_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's distance to the nearest flagged customer.

    Each shared address or joint account on the path is one hop. `hops` is 0 for flagged customers
    and null if no flagged customer is reachable.
    """
    warehouse = Warehouse(spark, data_dir)
    distances = _hops_to_nearest_flagged(
        build_network_links(warehouse), warehouse.addresses
    )
    return customer_ids(warehouse.customers).join(distances, "customerId", "left")


def bvi_link_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next hop (customer and link) for each customer indirectly linked to a flagged one.

    Following `viaCustomerId` from row to row gives a shortest path to `nearestFlaggedId`.
    """
    warehouse = Warehouse(spark, data_dir)
    links = materialize(build_network_links(warehouse).select("customerId", "tie"))
    reachable = materialize(
        lookup_join(
            links, _hops_to_nearest_flagged(links, warehouse.addresses), ["customerId"]
        )
    )
    agg_exprs = {"closest": F.min(struct("hops", "nearestFlaggedId", "customerId"))}
    return (
        with_group_totals(reachable, ["tie"], agg_exprs)
        .filter(col("hops") > 0)
        .groupBy("customerId", "hops", "nearestFlaggedId")
        .agg(F.min(struct("closest", "tie")).alias("via"))
        .withColumns(
            {"viaCustomerId": col("via.closest.customerId"), "viaTie": col("via.tie")}
        )
        .drop("via")
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, iterations: int = 10, retention: float = 0.5
) -> DataFrame:
    """Propagate BVI risk over shared addresses and joint accounts to get a score from 0 to 1.

    The base score is 1 for flagged customers and 0 otherwise. Each iteration blends a customer's
    base score with the mean score of their links. Customers without links keep their base score.
    """
    warehouse = Warehouse(spark, data_dir)
    base_score = col("linkToBVI").cast("double")
    memberships = materialize(
        to_memberships(build_network_links(warehouse), base_score.alias("base"))
    )
    scores = diffuse(memberships, iterations, retention).toDF("customerId", "score")
    return (
        customer_flags(warehouse.customers, warehouse.addresses)
        .join(scores, "customerId", "left")
        .select("customerId", coalesce("score", base_score).alias("riskScore"))
    )
