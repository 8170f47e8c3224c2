"""Reports on customer geography, risk and balance exposure by country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from bankfolio.functions.balances import to_bigint_checked, wide_sum
from bankfolio.functions.text import folded
from bankfolio.operators.countries import (
    collect_customer_countries,
    filter_known_country_addresses,
)
from bankfolio.operators.customers import (
    aggregate_accounts,
    customer_ids,
    with_account_totals,
)
from bankfolio.operators.records import with_parsed_address
from bankfolio.sources.warehouse import Warehouse


def _customer_countries(warehouse: Warehouse) -> DataFrame:
    return collect_customer_countries(
        warehouse.customers, warehouse.addresses, warehouse.country_spellings
    )


def country_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, account count, total balance and risk weight for each country.

    A customer with addresses in several countries is counted in full in each.
    """
    warehouse = Warehouse(spark, data_dir)
    return (
        _customer_countries(warehouse)
        .join(aggregate_accounts(warehouse.accounts), "customerId", "left")
        .withColumn("country", explode("countries"))
        .groupBy("country")
        .agg(
            count("*").alias("customers"),
            F.sum("accountRows").alias("accountRows"),
            to_bigint_checked(wide_sum(col("wideTotal"))).alias("totalBalance"),
        )
        .join(warehouse.risk_countries, "country", "left")
        .fillna(0, ["weight", "accountRows"])
        .select("country", "weight", "customers", "accountRows", "totalBalance")
    )


def customer_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by the highest risk weight among their address countries.

    `riskCountries` lists their risk list matches by descending weight. With none, the score is 0.
    """
    warehouse = Warehouse(spark, data_dir)
    risk_sort_key = struct(-col("weight").cast("bigint"), "country", "weight")
    # Each customer's collected set is bounded by the size of the risk list.
    risks = (
        filter_known_country_addresses(warehouse.addresses, warehouse.country_spellings)
        .join(warehouse.risk_countries, "country")
        .groupBy("customerId")
        .agg(sort_array(collect_set(risk_sort_key)).alias("risks"))
    )
    return (
        customer_ids(warehouse.customers)
        .join(risks, "customerId", "left")
        .select(
            "customerId",
            coalesce("risks.country", array()).alias("riskCountries"),
            coalesce(array_max("risks.weight"), lit(0)).alias("riskScore"),
        )
    )


def top_customers_per_country(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` customers by total balance in each country.

    Totals include only valid balances. Ties are broken by ascending customer id.
    """
    warehouse = Warehouse(spark, data_dir)
    # Spark applies the limit in each task before the shuffle, avoiding a full sort per country.
    rank_window = Window.partitionBy("country").orderBy(
        desc("totalBalance"), "customerId"
    )
    return (
        with_account_totals(_customer_countries(warehouse), warehouse.accounts)
        .withColumn("country", explode("countries"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("country", "position", "customerId", "totalBalance")
    )


def country_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers shared by each pair of countries and compute the Jaccard similarity.

    Useful, for example, for finding the home countries of customers with an offshore address.
    """
    # Generate pairs per distinct combination of canonical countries rather than per customer.
    combinations = (
        _customer_countries(Warehouse(spark, data_dir)).groupBy("countries").count()
    )
    pairs = (
        combinations.withColumn("countryA", explode("countries"))
        .withColumn("countryB", explode("countries"))
        .filter(col("countryA") <= col("countryB"))
        .groupBy("countryA", "countryB")
        .agg(F.sum("count").alias("customers"))
    )
    # A country's self-pair counts all of its customers, so the window max is the country's total.
    shared_count = col("customers")
    count_a, count_b = (
        F.max(shared_count).over(Window.partitionBy(column))
        for column in ("countryA", "countryB")
    )
    overlaps = pairs.withColumn(
        "overlap", shared_count / (count_a + count_b - shared_count)
    )
    return overlaps.filter(col("countryA") != col("countryB"))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up address and distinct customer counts by road, city and country, with a grand total.

    Location names are trimmed and uppercased, and columns more granular than `level` are null. Row
    counts are additive across levels, but distinct customer counts may not be.
    """
    geo_columns = ("country", "city", "road")
    addresses = (
        with_parsed_address(Warehouse(spark, data_dir).addresses)
        .filter(col("number").isNotNull())
        .select(
            "customerId", *[folded(col(column)).alias(column) for column in geo_columns]
        )
    )
    level = (
        when(grouping("road") == 0, "road")
        .when(grouping("city") == 0, "city")
        .when(grouping("country") == 0, "country")
        .otherwise("all")
    )
    counts = addresses.rollup(*geo_columns).agg(
        level.alias("level"),
        count("*").alias("addressRows"),
        count_distinct("customerId").alias("customerIds"),
    )
    if addresses.isEmpty():
        # On empty input, rollup() omits the grand total, but a global aggregate returns one row.
        zero_count = count("*")
        grand_total = addresses.agg(
            zero_count.alias("addressRows"), zero_count.alias("customerIds")
        )
        counts = counts.unionByName(grand_total.withColumn("level", lit("all")), True)
    return counts.select("level", *geo_columns, "addressRows", "customerIds")
