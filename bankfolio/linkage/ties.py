"""Find links (the `tie` column): addresses and accounts shared by two or more customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, count, lit, substring, xxhash64

from bankfolio.functions.addresses import address_key
from bankfolio.functions.text import digest
from bankfolio.operators.customers import customer_flags
from bankfolio.operators.skew import find_hot_keys, lookup_join, with_group_totals
from bankfolio.sources.scratch import materialize
from bankfolio.sources.warehouse import Warehouse


def find_shared_links(
    df: DataFrame, link_key: Column, customers: DataFrame
) -> DataFrame:
    """Return one row per customer and `link_key` value shared by at least two of `customers`.

    `customers` must have one row per customer id.
    """
    links = df.select("customerId", link_key.alias("tie")).dropna()
    hashed = links.withColumn("tieHash", xxhash64("tie"))
    hot_keys = find_hot_keys(hashed, ["tieHash"])

    # Most link keys occur once, so dropping them first leaves far fewer rows for the exact steps.
    # Hot keys are kept regardless of count, so their salted partitions use the same pass over `df`.
    partition_cols = ["tieHash", "_salt"] if hot_keys else ["tieHash"]
    partitioned = hot_keys.deal(
        hashed.withColumn("_salt", hot_keys.salt(hashed)) if hot_keys else hashed,
        partition_cols,
    )
    with_counts = partitioned.withColumn(
        "uses", count("*").over(Window.partitionBy(*partition_cols))
    )
    is_repeated = col("uses") > 1
    candidates = materialize(
        with_counts.filter(is_repeated | hot_keys.match).select(*hashed.columns)
    )

    members = lookup_join(candidates, customers, ["customerId"]).distinct()
    # Hot keys branch the plan, so materialize `members` to avoid recomputing it in each branch.
    counted = with_group_totals(
        materialize(members) if hot_keys else members,
        ["tieHash", "tie"],
        {"uses": count("*")},
        hot_keys,
    )
    return counted.filter(is_repeated).drop("uses", "tieHash")


def build_network_links(warehouse: Warehouse) -> DataFrame:
    """Return `customer_flags` rows with each shared `tie`: "account:<id>" or "address:<key>"."""
    account_link = concat(lit("account:"), "accountId").alias("tie")
    address_link = concat(lit("address:"), address_key(col("address")))
    links = warehouse.accounts.select("customerId", account_link).union(
        warehouse.addresses.select("customerId", address_link)
    )
    return find_shared_links(
        links, col("tie"), customer_flags(warehouse.customers, warehouse.addresses)
    )


def to_memberships(links: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert customer links to the (`node`, `tie`) rows that the graph operators expect."""
    # A 16-byte digest prefix still distinguishes links, and sorts and shuffles faster than text.
    short_digest = substring(digest(col("tie")), 1, 16)
    return links.select(
        col("customerId").alias("node"), short_digest.alias("tie"), *extra_cols
    )
