"""Streaming aggregations over the change feeds: balances, flags and daily counts.

Balances and flags are initialized from the full raw feed, which is too large for a state store.
Their state is persisted as `RunningTotals` instead, and each micro-batch applies the difference
between the old and new values of the changed records. Replaying a batch is a no-op.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from bankfolio.functions.addresses import is_in_country
from bankfolio.functions.balances import average_balance, to_bigint_checked
from bankfolio.history.feed_table import FeedTable
from bankfolio.history.running_totals import RunningTotals
from bankfolio.operators.countries import with_standard_country
from bankfolio.operators.records import with_typed_balance
from bankfolio.schemas import ACCOUNT, ACCOUNTS, ADDRESSES, RAW_ADDRESS
from bankfolio.sources.keyed_table import KeyedTable
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse
from bankfolio.streaming.running import (
    FILES_PER_BATCH,
    run_available_now,
    for_each_batch,
)

LATE_AFTER = timedelta(hours=1)


def _balance_totals(spark: SparkSession, base_path: str) -> RunningTotals:
    feed_table = FeedTable(spark, f"{base_path}/accounts", ACCOUNT, ACCOUNTS.key)
    measures = {
        "accounts": lit(1),
        "unknown": isnull("balance"),
        "money": col("balance"),
    }
    return RunningTotals(spark, f"{base_path}/totals", feed_table, measures)


def read_holder_balances(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the balances written by `holder_balance_writer` for holders with at least one change."""
    changed_df = _balance_totals(spark, base_path).read().dropna(subset="lastChangedAt")
    account_count = col("accounts").cast("bigint")
    total_balance = when(col("unknown") == 0, to_bigint_checked(col("money")))
    return changed_df.select(
        "customerId",
        account_count.alias("numberAccounts"),
        total_balance.alias("totalBalance"),
        average_balance(total_balance, account_count).alias("averageBalance"),
    )


def holder_balance_writer(
    accounts_df: DataFrame, changes_df: DataFrame, base_path: str
) -> DataStreamWriter:
    """Initialize totals from `accounts_df` and return a writer that upserts each changed holder."""
    totals = _balance_totals(accounts_df.sparkSession, base_path)
    totals.initialize(with_typed_balance(accounts_df))
    return for_each_batch(
        with_typed_balance(changes_df),
        base_path,
        lambda batch_df, _: totals.merge(batch_df),
    )


def stream_holder_balances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each holder's account count, total balance and average balance.

    The result has one row per holder referenced by an account change, including non-customers.
    """
    warehouse = Warehouse(spark, data_dir)
    base_path = store_path(spark, store_dir, "holder_balances")
    changes_df = warehouse.change_stream(ACCOUNTS, files_per_batch)
    run_available_now(holder_balance_writer(warehouse.accounts, changes_df, base_path))
    return read_holder_balances(spark, base_path)


def _address_totals(spark: SparkSession, base_path: str) -> RunningTotals:
    feed_table = FeedTable(spark, f"{base_path}/addresses", RAW_ADDRESS, ADDRESSES.key)
    measures = {"addresses": lit(1), "flagging": is_in_country(col("address"))}
    return RunningTotals(
        spark, f"{base_path}/totals", feed_table, measures, listed_only=True
    )


def read_customer_flags(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the flags maintained by `customer_flag_writer`."""
    totals_df = _address_totals(spark, base_path).read()
    return totals_df.select(
        "customerId",
        col("addresses").cast("bigint").alias("numberAddresses"),
        (col("flagging") > 0).alias("linkToBVI"),
        "lastChangedAt",
    )


def customer_flag_writer(
    customers_df: DataFrame,
    addresses_df: DataFrame,
    changes_df: DataFrame,
    base_path: str,
) -> DataStreamWriter:
    """Return a writer that upserts the address counts used to derive each customer's flag.

    The counts are initialized from `addresses_df`.
    """
    totals = _address_totals(customers_df.sparkSession, base_path)
    totals.initialize(addresses_df, customers_df)
    return for_each_batch(
        changes_df, base_path, lambda batch_df, _: totals.merge(batch_df)
    )


def stream_customer_flags(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each customer's BVI flag from address inserts, updates and deletes."""
    warehouse = Warehouse(spark, data_dir)
    base_path = store_path(spark, store_dir, "customer_flags")
    changes_df = warehouse.change_stream(ADDRESSES, files_per_batch)
    run_available_now(
        customer_flag_writer(
            warehouse.customers, warehouse.addresses, changes_df, base_path
        )
    )
    return read_customer_flags(spark, base_path)


def _daily_table(spark: SparkSession, base_path: str) -> KeyedTable:
    # Wrap day and country in a struct so that key comparison is null-safe for the country.
    schema_ddl = (
        "cell struct<day: date, country: string>, changes bigint, lateChanges bigint"
    )
    return KeyedTable(
        spark, f"{base_path}/counts", StructType.fromDDL(schema_ddl), ["cell"]
    )


def read_daily_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the counts written by `daily_count_writer`."""
    return (
        _daily_table(spark, base_path).read().select("cell.*", "changes", "lateChanges")
    )


def daily_count_writer(
    changes_df: DataFrame, spellings_df: DataFrame, base_path: str
) -> DataStreamWriter:
    """Return a writer that upserts counts of reported addresses by day and standardized country.

    A change counts toward its event date however late it arrives, so there is no watermark to
    expire the deduplication state.
    """
    table = _daily_table(changes_df.sparkSession, base_path)
    if not table.exists():
        table.create()
    is_late = col("loggedAt") > col("changedAt") + lit(LATE_AFTER)
    group_key = struct(col("changedAt").cast("date").alias("day"), "country")
    counts_df = (
        with_standard_country(changes_df.filter(~col("deleted")), spellings_df)
        .select("changeId", group_key.alias("cell"), is_late.alias("late"))
        .dropDuplicates(["changeId"])
        .groupBy("cell")
        .agg(count("*").alias("changes"), count_if("late").alias("lateChanges"))
    )
    return for_each_batch(
        counts_df, base_path, lambda batch_df, _: table.upsert(batch_df)
    ).outputMode("update")


def stream_daily_country_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally count reported addresses and late arrivals by country and day."""
    warehouse = Warehouse(spark, data_dir)
    base_path = store_path(spark, store_dir, "daily_country_counts")
    changes_df = warehouse.change_stream(ADDRESSES, files_per_batch)
    run_available_now(
        daily_count_writer(changes_df, warehouse.country_spellings, base_path)
    )
    return read_daily_counts(spark, base_path)
