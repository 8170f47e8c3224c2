"""Approximate aggregations using fixed-size sketches, and deterministic sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from bankfolio.functions.addresses import address_key
from bankfolio.operators.countries import filter_known_country_addresses
from bankfolio.operators.customers import customer_flags, drop_null_customer_ids
from bankfolio.operators.records import with_typed_balance
from bankfolio.operators.skew import find_hot_keys, lookup_join
from bankfolio.sources.files import write_parquet
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse

PERCENTILES = (1, 25, 50, 75, 90, 99)

# 2^16 HyperLogLog buckets give a standard error of 0.4%, in at most 64 KB.
_DISTINCT_SKETCH_BITS = 16
# A KLL sketch of this size has a rank error below 0.02% of the row count. Unlike
# `percentile_approx`, it preserves 64-bit values exactly.
_QUANTILE_SKETCH_SIZE = 16_384
# A frequent-items sketch of this size has a count error below 0.025% of the row count.
_TRACKED_VALUES = 10_000
# Every task emits sketches. Pre-merge them in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def _aggregate_sketches(
    df: DataFrame, group_col: str, sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    """Aggregate in two stages to a row count (`rows`) and a merged `sketch` per `group_col`."""
    return (
        df.withColumn("part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(group_col, "part")
        .agg(count("*").alias("rows"), sketch_agg.alias("sketch"))
        .groupBy(group_col)
        .agg(F.sum("rows").alias("rows"), merge_agg.alias("sketch"))
    )


def country_summaries(addresses: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return the address row count and a mergeable customer ID sketch per canonical country."""
    customer_countries = filter_known_country_addresses(
        drop_null_customer_ids(addresses), spellings
    ).select("country", "customerId")
    sketch_agg = hll_sketch_agg(xxhash64("customerId"), _DISTINCT_SKETCH_BITS)
    return _aggregate_sketches(
        customer_countries, "country", sketch_agg, hll_union_agg("sketch")
    )


def estimate_customers(summaries: DataFrame, risk_countries: DataFrame) -> DataFrame:
    """Estimate distinct customer IDs per country, across high-risk countries and overall.

    Only the sketches are needed. `summaries` may be the union of `country_summaries` results from
    any number of deliveries.
    """
    agg_exprs = (
        coalesce(F.sum("rows"), lit(0)).alias("addressRows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customerIds"),
    )
    estimates = summaries.groupBy(lit("country").alias("scope"), "country").agg(
        *agg_exprs
    )
    high_risk = summaries.join(risk_countries, "country", "semi")
    for scope, scope_summaries in (("high_risk", high_risk), ("all", summaries)):
        scope_estimate = scope_summaries.agg(lit(scope).alias("scope"), *agg_exprs)
        estimates = estimates.unionByName(scope_estimate, allowMissingColumns=True)
    return estimates


def approx_customers_per_country(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a summary per country and estimate distinct customers from the stored summaries."""
    warehouse = Warehouse(spark, data_dir)
    summaries = country_summaries(warehouse.addresses, warehouse.country_spellings)
    stored_summaries = write_parquet(
        summaries, store_path(spark, store_dir, "country_summaries")
    )
    return estimate_customers(stored_summaries, warehouse.risk_countries)


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance percentiles of flagged, unflagged and orphaned accounts.

    The percentiles are used to set review thresholds.
    """
    warehouse = Warehouse(spark, data_dir)
    join_keys = ["customerId"]
    balances = (
        with_typed_balance(warehouse.accounts)
        .select(*join_keys, "balance")
        .dropna(subset="balance")
    )
    flags = customer_flags(warehouse.customers, warehouse.addresses)
    joined_df = lookup_join(
        balances, flags, join_keys, "left", find_hot_keys(warehouse.accounts, join_keys)
    )
    is_linked = col("linkToBVI")
    segment = (
        when(is_linked, "flagged").when(~is_linked, "unflagged").otherwise("orphan")
    )
    summaries = _aggregate_sketches(
        joined_df.withColumn("segment", segment),
        "segment",
        kll_sketch_agg_bigint("balance", _QUANTILE_SKETCH_SIZE),
        kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE),
    )
    ranks = lit([percentile / 100 for percentile in PERCENTILES])
    quantiles = arrays_zip(
        lit(list(PERCENTILES)).alias("percentile"),
        kll_sketch_get_quantile_bigint("sketch", ranks).alias("balance"),
    )
    return summaries.select("segment", "rows", inline(quantiles)).select(
        "segment", "percentile", col("rows").alias("accountRows"), "balance"
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Find heavy hitters among account holders and addresses in a single pass.

    A key is a heavy hitter if its estimated fraction of the rows is at least `share`.
    """
    warehouse = Warehouse(spark, data_dir)
    holder_keys = warehouse.accounts.select(
        lit("holder").alias("kind"), col("customerId").alias("key")
    )
    address_keys = warehouse.addresses.select(
        lit("address"), address_key(col("address"))
    )
    max_items_tracked = lit(_TRACKED_VALUES)
    summaries = _aggregate_sketches(
        holder_keys.union(address_keys).dropna(),
        "kind",
        call_function("approx_top_k_accumulate", col("key"), max_items_tracked),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_items_tracked)
    return (
        summaries.select(
            "kind", "rows", inline(top_k).alias("heavyKey", "estimatedRows")
        )
        .filter(col("estimatedRows") >= share * col("rows"))
        .drop("rows")
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    flagged_weight: int = 2,
    unflagged_weight: int = 20,
) -> DataFrame:
    """Sample one in `weight` customers for manual review, oversampling flagged customers.

    Sampling hashes the seed and customer ID, so it is independent of row order and partitioning.
    """
    warehouse = Warehouse(spark, data_dir)
    weight = when(col("linkToBVI"), flagged_weight).otherwise(unflagged_weight)
    return (
        customer_flags(warehouse.customers, warehouse.addresses)
        .withColumn("weight", weight)
        .filter(pmod(xxhash64(lit(seed), "customerId"), col("weight")) == 0)
    )
