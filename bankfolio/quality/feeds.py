"""Key integrity, completeness and balance reconciliation checks across the three feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    struct,
    trim,
    when,
)

from bankfolio.functions.balances import to_bigint_checked, wide_sum
from bankfolio.functions.text import folded
from bankfolio.operators.customers import (
    aggregate_accounts,
    aggregate_addresses,
    customer_ids,
    with_account_totals,
    with_address_counts,
)
from bankfolio.operators.nesting import count_duplicates
from bankfolio.operators.ordering import most_frequent
from bankfolio.operators.skew import with_group_totals
from bankfolio.schemas import FEEDS, Feed
from bankfolio.sources.warehouse import Warehouse


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orphaned accounts and addresses by customer id, with their balances and BVI links.

    `repairedId` is the customer id that would match after trimming and uppercasing.
    """
    warehouse = Warehouse(spark, data_dir)
    # Union and aggregate instead of joining, so null ids from both feeds are grouped together.
    totals_by_id = (
        aggregate_accounts(warehouse.accounts)
        .unionByName(aggregate_addresses(warehouse.addresses), allowMissingColumns=True)
        .groupBy("customerId")
        .agg(
            coalesce(F.sum("accountRows"), lit(0)).alias("accountRows"),
            wide_sum(col("wideTotal")).alias("wideTotal"),
            coalesce(F.sum("addressRows"), lit(0)).alias("addressRows"),
            coalesce(bool_or("linkToBVI"), lit(False)).alias("linkToBVI"),
        )
    )
    known_ids = customer_ids(warehouse.customers)
    matches_normalized_id = folded(col("customerId")) == col("repairedId")
    return (
        totals_by_id.join(known_ids, "customerId", "anti")
        .join(known_ids.toDF("repairedId"), matches_normalized_id, "left")
        .select(
            "customerId",
            "accountRows",
            to_bigint_checked(col("wideTotal")).alias("totalBalance"),
            "addressRows",
            "linkToBVI",
            "repairedId",
        )
    )


def incomplete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with no account or no parseable address to score."""
    warehouse = Warehouse(spark, data_dir)
    customers = with_account_totals(
        customer_ids(warehouse.customers), warehouse.accounts
    )
    return (
        with_address_counts(customers, warehouse.addresses)
        .filter((col("accountRows") == 0) | (col("parsedAddresses") == 0))
        .select("customerId", "accountRows", "addressRows", "parsedAddresses")
    )


def _find_duplicate_ids(df: DataFrame, feed: Feed) -> DataFrame:
    records = df.dropna(subset=feed.id_column)
    # Drop unique ids in a sort-based pass first, to keep them out of the hash aggregation.
    with_id_counts = with_group_totals(
        records, [feed.id_column], {"uses": F.count("*")}
    )
    return (
        count_duplicates(with_id_counts.filter(col("uses") > 1).drop("uses"))
        .groupBy(col(feed.id_column).alias("recordId"))
        .agg(
            F.sum("copies").alias("rowCount"),
            F.count("*").alias("versions"),
            count_distinct("customerId").alias("holders"),
        )
        .select(lit(feed.name).alias("feed"), "*")
    )


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in each feed, distinguishing exact duplicates from conflicting records.

    `versions` counts distinct rows per id, so 1 means exact duplicates. A `holders` count above 1
    indicates a joint account or a reused address id.
    """
    warehouse = Warehouse(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [_find_duplicate_ids(warehouse.feed(feed), feed) for feed in FEEDS],
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column: nulls, blanks, cardinality, max length and most frequent value."""
    warehouse = Warehouse(spark, data_dir)
    group_keys = ["feed", "columnName"]
    value = col("value")
    count = col("count")
    unpivoted_feeds = [
        warehouse.feed(feed)
        .withColumn("feed", lit(feed.name))
        .unpivot("feed", None, "columnName", "value")
        for feed in FEEDS
    ]
    profiles = (
        reduce(DataFrame.unionByName, unpivoted_feeds)
        .groupBy(*group_keys, value)
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("rowCount"),
            F.sum(when(value.isNull(), count)).alias("nullCount"),
            F.sum(when(trim(value) == "", count)).alias("blankCount"),
            F.count(value).alias("distinctCount"),
            F.max(length(value)).alias("maxLength"),
            most_frequent(value, count).alias("topValue"),
            F.max(when(value.isNotNull(), count)).alias("topCount"),
        )
    )
    # An empty feed unpivots to no rows, so join from the full column list to include its columns.
    feed_columns = [
        struct(lit(feed.name), lit(name)) for feed in FEEDS for name in feed.columns
    ]
    return (
        spark.tvf.inline(array(*feed_columns))
        .toDF(*group_keys)
        .join(profiles, group_keys, "left")
        .fillna(0, ["rowCount", "nullCount", "blankCount", "distinctCount", "topCount"])
        .withColumn("columnName", lower("columnName"))
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the total balance in the account feed with the total in the rollup.

    feed = null_holder + unknown_holder + matched, and rollup = matched + multiplied, where
    "multiplied" is the join fan-out caused by duplicate customer ids.
    """
    warehouse = Warehouse(spark, data_dir)
    customer_row_count = coalesce("count", lit(0))
    has_id = col("customerId").isNotNull()
    multipliers = {
        "feed": lit(1),
        "null_holder": (~has_id).cast("int"),
        "unknown_holder": (has_id & (customer_row_count == 0)).cast("int"),
        "matched": least(customer_row_count, lit(1)),
        "multiplied": greatest(customer_row_count - 1, lit(0)),
        "rollup": customer_row_count,
    }
    measures = {
        "accountRows": "accountRows",
        "invalidRows": "invalidRows",
        "totalBalance": "wideTotal",
    }
    line_items = [
        struct(
            lit(item).alias("item"),
            *[
                to_bigint_checked(wide_sum(col(column) * multiplier)).alias(name)
                for name, column in measures.items()
            ],
        )
        for item, multiplier in multipliers.items()
    ]
    return (
        aggregate_accounts(warehouse.accounts)
        .join(warehouse.customers.groupBy("customerId").count(), "customerId", "left")
        .agg(array(*line_items).alias("items"))
        .select(inline("items"))
    )
