"""Intermediate steps of the document pipeline, each exposed as a DataFrame.

Use these to debug a document by inspecting the output of reading, casting, parsing, joining,
nesting and flagging. They use the same operators as the jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit

from bankfolio.functions.addresses import (
    BVI,
    TOKEN_POSITIONS,
    address_tokens,
    parse_house_number,
)
from bankfolio.functions.text import equals_ignore_case
from bankfolio.operators.customers import build_document_summaries
from bankfolio.operators.nesting import nest, left_join_as_structs
from bankfolio.operators.ordering import take_top_n
from bankfolio.operators.records import (
    with_account_stats,
    with_parsed_address,
    with_parsed_address_array,
    with_typed_balance,
)
from bankfolio.plans import name_model
from bankfolio.plans.feeds import customer_account_pairs
from bankfolio.plans.rollup import nest_accounts
from bankfolio.plans.scoring import score_documents
from bankfolio.schemas import ADDRESS_FIELDS, ADDRESSES, CUSTOMER, DOCUMENT, RAW_ADDRESS
from bankfolio.sources.files import conform_to_schema, write_parquet
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse


def branch_documents_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested Parquet documents after schema validation and field renaming."""
    return Warehouse(spark, data_dir).branch_documents


def bound_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the address feed and conform it to the raw address schema by column name."""
    path = Warehouse(spark, data_dir).path(ADDRESSES.table)
    return conform_to_schema(spark.read.parquet(path), RAW_ADDRESS, path)


def account_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account feed with numeric balances, as used by the rollup."""
    return with_typed_balance(Warehouse(spark, data_dir).accounts)


def stored_account_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the typed account feed, overwriting existing output, and read it back."""
    path = store_path(spark, store_dir, "account_records")
    return write_parquet(account_records(spark, data_dir), path)


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name model without writing it."""
    return name_model.with_full_name(Warehouse(spark, data_dir).customers)


def full_name_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows shown in the name model preview."""
    return take_top_n(
        full_names(spark, data_dir), CUSTOMER.names, name_model.PREVIEW_ROWS
    )


def unparsed_address_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address feed in the parsed address schema, with the four parsed fields null."""
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in ADDRESS_FIELDS
    }
    return Warehouse(spark, data_dir).addresses.withColumns(null_columns)


def tokenized_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address with the tokens used by the parser."""
    addresses = Warehouse(spark, data_dir).addresses
    return addresses.withColumn("tokens", address_tokens(col("address")))


def address_tokens_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each field's token by position, including for addresses the parser rejects."""
    token_columns = {
        f"{field}Token": get("tokens", index)
        for field, index in TOKEN_POSITIONS.items()
    }
    return (
        tokenized_addresses(spark, data_dir).withColumns(token_columns).drop("tokens")
    )


def house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's first token and the house number parsed from it, if any."""
    return address_tokens_by_field(spark, data_dir).select(
        "addressId",
        "numberToken",
        parse_house_number(col("numberToken")).alias("number"),
    )


def country_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's parsed country and whether it counts as the British Virgin Islands."""
    return with_parsed_address(Warehouse(spark, data_dir).addresses).select(
        "addressId", "country", equals_ignore_case(col("country"), BVI).alias("inBVI")
    )


def customers_joined_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join customers to their accounts and flatten the result."""
    pairs = customer_account_pairs(spark, data_dir)
    return pairs.select("customer.*", "account.accountId", "account.balance")


def customer_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join customers to parsed addresses as structs, with a null address if unmatched."""
    warehouse = Warehouse(spark, data_dir)
    addresses = with_parsed_address(warehouse.addresses)
    return left_join_as_structs(
        warehouse.customers, addresses, "customerId", "customer", "address"
    )


def nested_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct customer row with its array of accounts."""
    warehouse = Warehouse(spark, data_dir)
    return nest_accounts(warehouse.customers, with_typed_balance(warehouse.accounts))


def nested_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct customer row with its array of parsed addresses."""
    warehouse = Warehouse(spark, data_dir)
    addresses = with_parsed_address(warehouse.addresses)
    return nest(warehouse.customers.distinct(), addresses, "customerId", "address")


def rollup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account rollup without writing it."""
    return with_account_stats(nested_accounts(spark, data_dir))


def rollup_joined_to_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join rollup statistics to each customer's parsed addresses and flatten the result."""
    addresses = with_parsed_address(Warehouse(spark, data_dir).addresses)
    rollup = _select_document_summary(
        spark, data_dir, "numberAccounts", "totalBalance", "averageBalance"
    )
    pairs = left_join_as_structs(rollup, addresses, "customerId", "rollup", "parsed")
    address_columns = [
        f"parsed.{column}" for column in addresses.columns if column != "customerId"
    ]
    return pairs.select("rollup.*", *address_columns)


def rollup_with_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full rollup rows with nested addresses, before the statistics are dropped."""
    warehouse = Warehouse(spark, data_dir)
    rollup = rollup_rows(spark, data_dir)
    addresses = with_parsed_address(warehouse.addresses)
    return nest(
        rollup, addresses, "customerId", "address", parent_keys=warehouse.customers
    )


def document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the documents without writing them."""
    return rollup_with_addresses(spark, data_dir).select(*DOCUMENT.names)


def scored_document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and score all documents in a single query plan, without writing them."""
    return score_documents(document_rows(spark, data_dir))


def flagged_document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full documents of flagged customers."""
    return scored_document_rows(spark, data_dir).filter("linkToBVI")


def _select_document_summary(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    summaries = build_document_summaries(
        warehouse.customers, warehouse.accounts, warehouse.addresses
    )
    return summaries.select(*CUSTOMER.names, *columns)


def account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account count for each rollup row."""
    return _select_document_summary(spark, data_dir, "numberAccounts")


def balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total balance for each rollup row."""
    return _select_document_summary(spark, data_dir, "totalBalance")


def balance_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average balance for each rollup row."""
    return _select_document_summary(spark, data_dir, "averageBalance")


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that the pipeline would produce."""
    return (
        Warehouse(spark, data_dir)
        .customers.distinct()
        .agg(count("*").alias("documents"))
    )


def stored_flag_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the flagged and unflagged document counts to a single file and read it back."""
    flags = _select_document_summary(spark, data_dir, "linkToBVI")
    summary = flags.groupBy("linkToBVI").agg(count("*").alias("documents"))
    return write_parquet(
        summary, store_path(spark, store_dir, "flag_summary"), single_file=True
    )


def parsed_branch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full branch documents with the four parsed fields added to each nested address."""
    return with_parsed_address_array(Warehouse(spark, data_dir).branch_documents)


def branch_document_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the array of balances used to compute each branch document's total."""
    documents = Warehouse(spark, data_dir).branch_documents
    return documents.select("documentId", col("accounts.balance").alias("balances"))


def branch_document_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch document's parsed countries and the resulting BVI flag."""
    scored = score_documents(parsed_branch_documents(spark, data_dir))
    return scored.select(
        "documentId", col("address.country").alias("countries"), "linkToBVI"
    )
