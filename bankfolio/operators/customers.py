"""Per-customer attributes and aggregates, computed from the flat feeds without building documents.

Accounts and addresses are pre-aggregated by customer before the shuffle, so even a customer that
owns a third of the rows causes no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from bankfolio.functions.addresses import address_key, is_in_country, is_well_formed
from bankfolio.functions.balances import average_balance, to_bigint_checked, wide_sum
from bankfolio.operators.nesting import count_duplicates
from bankfolio.operators.records import with_typed_balance
from bankfolio.operators.skew import HotKeys, find_hot_keys, lookup_join, semi_join


def drop_null_customer_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null `customerId`."""
    return df.filter(col("customerId").isNotNull())


def customer_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null `customerId` values."""
    return drop_null_customer_ids(df).select("customerId").distinct()


def filter_known_customers(
    df: DataFrame, customers: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Keep rows whose `customerId` exists in `customers`, using a skew-tolerant semi join."""
    return semi_join(df, customers, ["customerId"], hot)


def get_most_frequent_names(
    customers: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return each ID's most frequent name. Break ties by ascending forename, surname, nulls last."""
    forename = col("forename")
    surname = col("surname")
    sort_key = struct(
        -col("copies"), forename.isNull(), forename, surname.isNull(), surname
    )
    valid_df = drop_null_customer_ids(customers)
    return (
        count_duplicates(
            valid_df, find_hot_keys(valid_df, ["customerId"]) if hot is None else hot
        )
        .groupBy("customerId")
        .agg(F.min(sort_key).alias("name"))
        .select("customerId", "name.forename", "name.surname")
    )


def get_flagged_ids(addresses: DataFrame) -> DataFrame:
    """The ids, of customers or not, that have an address in the British Virgin Islands."""
    return customer_ids(addresses.filter(is_in_country(col("address"))))


def with_address_key(addresses: DataFrame) -> DataFrame:
    """Add `addressKey` and drop rows where it is null."""
    keyed = addresses.withColumn("addressKey", address_key(col("address")))
    return keyed.filter(col("addressKey").isNotNull())


def aggregate_accounts(accounts: DataFrame) -> DataFrame:
    """Count total and invalid rows and sum valid balances per `customerId` in the raw feed."""
    return (
        with_typed_balance(accounts)
        .groupBy("customerId")
        .agg(
            count("*").alias("accountRows"),
            count_if(col("balance").isNull()).alias("invalidRows"),
            wide_sum(col("balance")).alias("wideTotal"),
        )
    )


def aggregate_addresses(addresses: DataFrame) -> DataFrame:
    """Count total and well-formed addresses and compute `linkToBVI` per `customerId`."""
    return addresses.groupBy("customerId").agg(
        count("*").alias("addressRows"),
        count_if(is_well_formed(col("address"))).alias("parsedAddresses"),
        bool_or(is_in_country(col("address"))).alias("linkToBVI"),
    )


def with_bvi_flag(ids: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add `linkToBVI` to rows with distinct IDs."""
    flagged = get_flagged_ids(addresses).withColumn("linkToBVI", lit(True))
    return ids.join(flagged, "customerId", "left").fillna({"linkToBVI": False})


def customer_flags(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return distinct IDs with `linkToBVI`. Spark prunes the address scan if the flag is unused."""
    return with_bvi_flag(customer_ids(customers), addresses)


def with_account_totals(ids: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `accountRows` and `totalBalance`, the sum of valid balances, to distinct IDs."""
    return ids.join(aggregate_accounts(accounts), "customerId", "left").select(
        *ids.columns,
        coalesce("accountRows", lit(0)).alias("accountRows"),
        coalesce(to_bigint_checked(col("wideTotal")), lit(0)).alias("totalBalance"),
    )


def with_address_counts(ids: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add `addressRows` and `parsedAddresses` to rows with distinct IDs."""
    counts = aggregate_addresses(addresses).drop("linkToBVI")
    return ids.join(counts, "customerId", "left").fillna(
        0, ["addressRows", "parsedAddresses"]
    )


def build_document_summaries(
    customers: DataFrame, accounts: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Compute each document's account statistics, address count and BVI flag without building it.

    Spark prunes the scan of any feed that the selected output columns do not depend on.
    """
    key = ["customerId"]
    hot = find_hot_keys(customers, key)
    joined = count_duplicates(customers, hot)
    for totals in (aggregate_accounts(accounts), aggregate_addresses(addresses)):
        joined = lookup_join(joined, totals, key, "left", hot)
    num_accounts = coalesce(col("accountRows") * col("copies"), lit(0))
    total_balance = when(col("invalidRows") > 0, None).otherwise(
        coalesce(to_bigint_checked(col("wideTotal") * col("copies")), lit(0))
    )
    return joined.select(
        *customers.columns,
        num_accounts.alias("numberAccounts"),
        total_balance.alias("totalBalance"),
        average_balance(total_balance, num_accounts).alias("averageBalance"),
        coalesce("addressRows", lit(0)).alias("numberAddresses"),
        coalesce("linkToBVI", lit(False)).alias("linkToBVI"),
    )
