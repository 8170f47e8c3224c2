"""Account rollup job: one row per customer with nested accounts, count, total and average."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bankfolio.functions.balances import parse_balance
from bankfolio.operators.customers import (
    drop_null_customer_ids,
    filter_known_customers,
    get_most_frequent_names,
)
from bankfolio.operators.nesting import nest_matched_children, nest_by_record
from bankfolio.operators.ordering import paginate
from bankfolio.operators.records import with_account_stats, with_typed_balance
from bankfolio.plans.options import DEFAULT_OPTIONS, JobOptions, stage_feed
from bankfolio.plans.strict import find_rollup_violations, raise_on_violations
from bankfolio.schemas import ACCOUNT, ACCOUNTS, CUSTOMERS, ROLLUP
from bankfolio.sources.files import write_parquet
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse


def nest_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Nest typed `accounts` under each distinct customer row, once per occurrence of the row."""
    return nest_by_record(customers, accounts, "customerId", "accounts")


def build_rollup(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the rollup from customers and typed accounts, using the output schema."""
    rollup = with_account_stats(nest_accounts(customers, accounts))
    decimal_count = col("numberAccounts").cast(ROLLUP["numberAccounts"].dataType)
    return rollup.withColumn("numberAccounts", decimal_count)


def with_bigint_account_count(rollup: DataFrame) -> DataFrame:
    """Cast `numberAccounts` from its stored decimal type to bigint."""
    return rollup.withColumn("numberAccounts", col("numberAccounts").cast("bigint"))


def run_rollup(
    spark: SparkSession,
    customer_path: str,
    account_path: str,
    rollup_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    *,
    observe: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build and write the rollup from the customer and account files, overwriting existing output.

    `observe` can attach metrics to the DataFrame before it is written.
    """
    customers = stage_feed(spark, customer_path, CUSTOMERS, options)
    accounts = stage_feed(spark, account_path, ACCOUNTS, options)
    if options.strict:
        raise_on_violations(
            find_rollup_violations(customers, accounts), options.quarantine_path
        )
    rollup = build_rollup(customers, with_typed_balance(accounts))
    return write_parquet(observe(rollup), rollup_path, single_file=options.single_file)


def customer_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write one row per customer with nested accounts and their count, total and average.

    A customer row that occurs k times contains each account k times. An id with two names produces
    two rows, each with all of its accounts. An invalid balance makes the total and average null.
    """
    warehouse = Warehouse(spark, data_dir)
    path = store_path(spark, store_dir, "rollup")
    rollup = run_rollup(
        spark, warehouse.path(CUSTOMERS.table), warehouse.path(ACCOUNTS.table), path
    )
    return with_bigint_account_count(rollup)


def clean_customer_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the rollup after deduplicating by id, so duplicates do not inflate the aggregates.

    Keeps the most frequent name per customer and the largest balance per account. Account rows
    with a null id or an invalid balance are written to a quarantine table.
    """
    warehouse = Warehouse(spark, data_dir)
    is_valid = col("accountId").isNotNull() & parse_balance(col("balance")).isNotNull()
    write_parquet(
        warehouse.accounts.filter(~is_valid),
        store_path(spark, store_dir, "accounts_set_aside"),
    )

    accounts = (
        filter_known_customers(
            with_typed_balance(warehouse.accounts), warehouse.customers
        )
        .dropna()
        .groupBy(*ACCOUNTS.key)
        .agg(F.max("balance").alias("balance"))
    )
    nested = nest_matched_children(
        get_most_frequent_names(warehouse.customers),
        accounts,
        "customerId",
        "accounts",
        ACCOUNT.names,
    )
    return write_parquet(
        with_account_stats(nested), store_path(spark, store_dir, "clean_rollup")
    )


def account_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Write each holder's accounts in pages to bound the row size for the largest holders.

    Includes holders missing from the customer feed. Pages are numbered from 1 and, concatenated in
    order, contain all of a holder's rows sorted by account id and balance.
    """
    accounts = with_typed_balance(
        drop_null_customer_ids(Warehouse(spark, data_dir).accounts)
    )
    pages = paginate(
        accounts, "customerId", ["accountId", "balance"], "accounts", page_size
    )
    return write_parquet(pages, store_path(spark, store_dir, "account_pages"))
