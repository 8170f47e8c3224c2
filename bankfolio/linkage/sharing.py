"""Reports on shared addresses and joint accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, when, xxhash64

from bankfolio.linkage.ties import find_shared_links
from bankfolio.operators.blocks import (
    block_count,
    assign_block,
    explode_blocks,
    join_blocks,
)
from bankfolio.operators.customers import (
    customer_flags,
    with_address_key,
    filter_known_customers,
)
from bankfolio.operators.ordering import most_frequent
from bankfolio.operators.skew import find_hot_keys, lookup_join, with_group_totals
from bankfolio.sources.scratch import materialize
from bankfolio.sources.warehouse import Warehouse


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses used by multiple customers, from households to mass registration offices.

    Matching ignores case, spaces and commas. `usualText` is the most frequent spelling of each
    address.
    """
    warehouse = Warehouse(spark, data_dir)
    addresses = with_address_key(
        filter_known_customers(warehouse.addresses, warehouse.customers)
    )
    key, count = col("addressKey"), col("count")
    by_customer = [key, "customerId"]
    by_text = [key, "address"]
    return (
        addresses.groupingSets([by_customer, by_text], key, "customerId", "address")
        .count()
        .groupBy(key)
        .agg(
            F.count("customerId").alias("customers"),
            F.sum(when(col("address").isNotNull(), count)).alias("addressRows"),
            most_frequent(col("address"), count).alias("usualText"),
        )
        .filter(col("customers") > 1)
    )


def _with_account_set_fingerprint(
    holdings: DataFrame, holder_col: str, output_col: str
) -> DataFrame:
    """Add a fingerprint of each holder's account set as `output_col`.

    Also add `largest`, the holder's account with the most flagged holders.
    """
    hash_exprs = {
        f"half{seed}": bit_xor(xxhash64(lit(seed), "accountId")) for seed in (0, 1)
    }
    agg_exprs = {**hash_exprs, "largest": F.max(struct("flaggedHolders", "accountId"))}
    holder_accounts = holdings.select(holder_col, "accountId", "flaggedHolders")
    with_totals = with_group_totals(holder_accounts, [holder_col], agg_exprs)
    largest = col("largest.accountId").alias("largest")
    return materialize(
        with_totals.select(
            *holder_accounts.columns, struct(*hash_exprs).alias(output_col), largest
        )
    )


def _overlapping_account_sets(
    customer_sets: DataFrame, partner_sets: DataFrame
) -> DataFrame:
    """Block-join account sets that overlap on an account other than the customer set's largest."""
    num_blocks = block_count("flaggedHolders")
    replicated = customer_sets.filter(col("accountId") != col("largest")).select(
        "ourSet", "largest", "accountId", explode_blocks(num_blocks).alias("block")
    )
    blocked = partner_sets.withColumn("block", assign_block("theirSet", num_blocks))
    pairs = join_blocks(replicated, blocked, ["accountId", "block"])
    return pairs.select("ourSet", "largest", "theirSet", "count").distinct()


def _add_hot_account_partners(
    pairs: DataFrame, exposed: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Combine `pairs` with the `partners` counts from hot accounts, without double counting.

    A customer's largest account contributes its flagged holder count directly, so it generates no
    pairs. The other accounts are joined as distinct account sets, each weighted by its number of
    partners, rather than as individual holders.
    """
    customer_accounts = _with_account_set_fingerprint(exposed, "customerId", "ourSet")
    partner_accounts = _with_account_set_fingerprint(flagged, "partnerId", "theirSet")
    customer_sets = customer_accounts.drop("customerId").distinct()
    partner_sets = materialize(
        partner_accounts.groupBy("theirSet", "accountId", "flaggedHolders").count()
    )
    partner_set_accounts = partner_sets.select(
        "theirSet", col("accountId").alias("largest")
    )
    overlaps = materialize(_overlapping_account_sets(customer_sets, partner_sets))
    counts_per_set = (
        lookup_join(
            overlaps, partner_set_accounts, partner_set_accounts.columns, "anti"
        )
        .select("ourSet", "count")
        .union(
            customer_sets.filter("accountId = largest").select(
                "ourSet", "flaggedHolders"
            )
        )
        .groupBy("ourSet")
        .agg(F.sum("count").alias("partners"))
    )
    customer_to_set = customer_accounts.select(
        "customerId", "ourSet", "largest"
    ).distinct()
    partner_to_set = partner_accounts.select("partnerId", "theirSet").distinct()
    hot_counts = lookup_join(customer_to_set, counts_per_set, ["ourSet"]).select(
        "customerId", "partners"
    )

    pairs = materialize(pairs)
    enriched = pairs
    for holder_col, set_lookup in (
        ("customerId", customer_to_set),
        ("partnerId", partner_to_set),
    ):
        enriched = lookup_join(
            enriched,
            set_lookup,
            [holder_col],
            "left",
            find_hot_keys(pairs, [holder_col]),
        )
    uncounted = enriched = materialize(enriched)
    for counted in (overlaps.select("ourSet", "theirSet"), partner_set_accounts):
        hot_keys = find_hot_keys(enriched, counted.columns)
        uncounted = lookup_join(uncounted, counted, counted.columns, "anti", hot_keys)
    return hot_counts.unionByName(uncounted.select(*hot_counts.columns))


def _count_partners(
    exposed: DataFrame, flagged: DataFrame, crowd_size: int
) -> DataFrame:
    """Compute each customer's exact distinct `flaggedPartners` count over all `exposed` accounts.

    Individual pairs are generated only for accounts with at most `crowd_size` flagged holders.
    """
    is_hot = col("flaggedHolders") > crowd_size
    small_account_partners = flagged.filter(~is_hot).select("accountId", "partnerId")
    partner_counts = (
        lookup_join(exposed.filter(~is_hot), small_account_partners, ["accountId"])
        .select("customerId", "partnerId", lit(1).alias("partners"))
        .distinct()
    )
    if not exposed.filter(is_hot).isEmpty():
        partner_counts = _add_hot_account_partners(
            partner_counts, exposed.filter(is_hot), flagged.filter(is_hot)
        )
    return partner_counts.groupBy("customerId").agg(
        F.sum("partners").alias("flaggedPartners")
    )


def joint_account_exposure(
    spark: SparkSession, data_dir: str, crowd_size: int = 32
) -> DataFrame:
    """Return unflagged customers who hold a joint account with a flagged customer.

    `flaggedPartners` counts the distinct flagged customers across all of their `sharedAccounts`.
    """
    warehouse = Warehouse(spark, data_dir)
    flags = customer_flags(warehouse.customers, warehouse.addresses)
    holdings = find_shared_links(warehouse.accounts, col("accountId"), flags).select(
        "customerId",
        col("tie").alias("accountId"),
        when(col("linkToBVI"), col("customerId")).alias("partnerId"),
    )
    agg_exprs = {
        "flaggedHolders": F.count("partnerId"),
        "firstPartnerId": F.min("partnerId"),
    }
    hot_keys = find_hot_keys(warehouse.accounts, ["accountId"])
    linked = materialize(
        with_group_totals(holdings, ["accountId"], agg_exprs, hot_keys).filter(
            col("flaggedHolders") > 0
        )
    )
    exposed = linked.filter(col("partnerId").isNull()).drop("partnerId")
    flagged = linked.filter(col("partnerId").isNotNull())
    return (
        exposed.groupBy("customerId")
        .agg(
            F.count("*").alias("sharedAccounts"),
            F.min("firstPartnerId").alias("firstPartnerId"),
        )
        .join(_count_partners(exposed, flagged, crowd_size), "customerId")
        .select("customerId", "sharedAccounts", "flaggedPartners", "firstPartnerId")
    )
