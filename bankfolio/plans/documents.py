"""Customer documents that combine names and accounts from the rollup with parsed addresses."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bankfolio.operators.nesting import nest, nest_by_record
from bankfolio.operators.records import with_parsed_address, with_typed_balance
from bankfolio.operators.skew import (
    HotKeys,
    find_hot_keys,
    isolate_hot_keys,
    combine_row_estimates,
)
from bankfolio.plans.options import DEFAULT_OPTIONS, JobOptions, stage_feed
from bankfolio.plans.strict import find_document_violations, raise_on_violations
from bankfolio.schemas import ADDRESSES, CUSTOMER, ROLLUP
from bankfolio.sources.files import read_parquet, write_parquet
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse


def build_documents(rollup: DataFrame, addresses: DataFrame) -> DataFrame:
    """Nest parsed addresses into the rollup and drop its statistics columns."""
    return nest(
        rollup.select(*CUSTOMER.names, "accounts"), addresses, "customerId", "address"
    )


def documents_from_feeds(
    customers: DataFrame,
    accounts: DataFrame,
    addresses: DataFrame,
    hot_keys: Sequence[HotKeys] | None = None,
) -> DataFrame:
    """Build documents from the three raw feeds in one query plan, without persisting a rollup.

    `hot_keys` supplies the hot customer IDs of each feed, if already known.
    """
    key = "customerId"
    feeds = (customers, accounts, addresses)
    hot_keys = hot_keys or [find_hot_keys(feed, [key]) for feed in feeds]
    customer_hot_keys, account_hot_keys, address_hot_keys = combine_row_estimates(
        *hot_keys
    )

    def build(
        hot: HotKeys,
        customer_df: DataFrame,
        account_df: DataFrame,
        address_df: DataFrame,
    ) -> DataFrame:
        rollup = nest_by_record(
            customer_df,
            with_typed_balance(account_df),
            key,
            "accounts",
            hot,
            account_hot_keys,
        )
        return nest(
            rollup,
            address_df,
            key,
            "address",
            customer_df,
            hot,
            address_hot_keys,
            prepare=with_parsed_address,
        )

    return isolate_hot_keys(build, customer_hot_keys, *feeds)


def run_documents(
    spark: SparkSession,
    rollup_path: str,
    address_path: str,
    document_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
    *,
    observe: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build documents from the persisted rollup and the address file, overwriting existing output.

    `observe` can attach metrics to the DataFrame before it is written.
    """
    rollup = read_parquet(spark, rollup_path, ROLLUP)
    addresses = stage_feed(spark, address_path, ADDRESSES, options)
    if options.strict:
        raise_on_violations(
            find_document_violations(addresses), options.quarantine_path
        )
    documents = build_documents(rollup, with_parsed_address(addresses))
    return write_parquet(
        observe(documents), document_path, single_file=options.single_file
    )


def store_documents(warehouse: Warehouse, document_path: str) -> DataFrame:
    """Build documents from the warehouse tables and write them to Parquet."""
    documents = documents_from_feeds(
        warehouse.customers, warehouse.accounts, warehouse.addresses
    )
    return write_parquet(documents, document_path)


def customer_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write one document per customer, with nested accounts and parsed addresses.

    Both arrays are sorted by ID and are empty if no records match. Malformed addresses are kept
    with null parsed fields.
    """
    return store_documents(
        Warehouse(spark, data_dir), store_path(spark, store_dir, "documents")
    )
