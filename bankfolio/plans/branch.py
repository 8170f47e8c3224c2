"""Jobs that process nested branch system documents, whose addresses arrive unparsed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    exists,
    lit,
    posexplode,
    struct,
    when,
)

from bankfolio.functions.addresses import is_in_country
from bankfolio.operators.customers import drop_null_customer_ids, filter_known_customers
from bankfolio.operators.nesting import nest_matched_children
from bankfolio.operators.records import (
    with_account_stats,
    with_parsed_address_array,
    with_typed_balance,
)
from bankfolio.operators.skew import drop_unmatched_hot_keys, find_hot_keys
from bankfolio.schemas import ACCOUNTS, ADDRESSES, CUSTOMER
from bankfolio.sources.files import write_csv, write_parquet
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse

_DOCUMENT_IDS = ("documentId", "customerId")
_ACCOUNT_FIELDS = ("accountId", "balance")
_ADDRESS_FIELDS = ("addressId", "address")


def _explode_elements(
    documents: DataFrame, array_col: str, fields: Sequence[str]
) -> DataFrame:
    """Explode non-null elements into rows with their `position` and the parent document's IDs."""
    return (
        documents.select(
            *_DOCUMENT_IDS, posexplode(array_col).alias("position", "element")
        )
        .filter(col("element").isNotNull())
        .select(*_DOCUMENT_IDS, "position", *[f"element.{field}" for field in fields])
    )


def parse_address_array(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the addresses in each branch document, preserving array length and order."""
    documents = Warehouse(spark, data_dir).branch_documents.select(
        *_DOCUMENT_IDS, "address"
    )
    return with_parsed_address_array(documents, strict=strict)


def has_address_in_country(
    spark: SparkSession, data_dir: str, country: str = "Pellamy Isles"
) -> DataFrame:
    """Flag whether each branch document has a well-formed address in `country`."""
    is_linked = exists(
        "address.address", lambda address: is_in_country(address, country)
    )
    return Warehouse(spark, data_dir).branch_documents.select(
        *_DOCUMENT_IDS, coalesce(is_linked, lit(False)).alias("linked")
    )


def document_account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute count, total and average balance from each branch document's account array.

    Null elements are skipped and a null array is treated as empty.
    """
    accounts = coalesce(array_compact("accounts"), array()).alias("accounts")
    documents = Warehouse(spark, data_dir).branch_documents.select(
        *_DOCUMENT_IDS, accounts
    )
    return with_account_stats(documents).drop("accounts")


def flatten_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten branch documents into account and address CSV feeds and return their records.

    Each record takes its parent document's `customerId`, ignoring its own. `position` is its
    zero-based array index.
    """
    documents = Warehouse(spark, data_dir).branch_documents
    accounts = _explode_elements(documents, "accounts", _ACCOUNT_FIELDS)
    addresses = _explode_elements(documents, "address", _ADDRESS_FIELDS)
    for feed, records in ((ACCOUNTS, accounts), (ADDRESSES, addresses)):
        write_csv(
            records.select(*feed.columns),
            store_path(spark, store_dir, f"{feed.name}_csv"),
        )
    return (
        accounts.withColumn("kind", lit("account"))
        .unionByName(
            addresses.withColumn("kind", lit("address")), allowMissingColumns=True
        )
        .withColumn("recordId", coalesce("accountId", "addressId"))
        .select(
            "documentId",
            "kind",
            "position",
            "customerId",
            "recordId",
            "balance",
            "address",
        )
    )


def _deduplicate_records(records: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Keep the value with the highest `documentId` per customer and record ID.

    Main feed rows have a null `documentId`, so they have the lowest precedence.
    """
    return (
        records.dropna(subset=id_col)
        .groupBy("customerId", id_col)
        .agg(F.max(struct("documentId", value_col))[value_col].alias(value_col))
    )


def _resolve_names(customers: DataFrame) -> DataFrame:
    in_branch = col("documentId").isNotNull()
    source = (
        when(bool_and(in_branch), "branch")
        .when(bool_or(in_branch), "both")
        .otherwise("main")
    )
    latest_name = F.max(struct("documentId", "forename", "surname"))
    return (
        drop_null_customer_ids(customers)
        .groupBy("customerId")
        .agg(latest_name.alias("name"), source.alias("source"))
        .select("customerId", "name.forename", "name.surname", "source")
    )


def merge_documents(
    customers: DataFrame,
    accounts: DataFrame,
    addresses: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Merge the raw feeds and branch documents into one document per customer.

    The latest document takes precedence for each name, balance and address string. Conflicts are
    resolved with `max`, so the merge is idempotent.
    """
    branch_customers = documents.select("documentId", *CUSTOMER.names)
    all_customers = customers.unionByName(branch_customers, allowMissingColumns=True)
    merged = _resolve_names(all_customers)
    for array_col, main_df, fields in (
        ("accounts", with_typed_balance(accounts), _ACCOUNT_FIELDS),
        ("address", addresses, _ADDRESS_FIELDS),
    ):
        records = main_df.unionByName(
            _explode_elements(documents, array_col, fields), allowMissingColumns=True
        )
        # Reuse one sample for both steps; sampling the deduplicated rows would compute them twice.
        hot = find_hot_keys(records, ["customerId"])
        records, hot = drop_unmatched_hot_keys(records, all_customers, hot)
        deduped = _deduplicate_records(
            filter_known_customers(records, all_customers, hot), *fields
        )
        merged = nest_matched_children(
            merged, deduped, "customerId", array_col, fields, hot
        )
    return merged


def merge_branch_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the branch documents with the main feeds and write one document per customer.

    `source` indicates where the customer appears: "main", "branch" or "both". Records with a null
    ID are dropped.
    """
    warehouse = Warehouse(spark, data_dir)
    merged = merge_documents(
        warehouse.customers,
        warehouse.accounts,
        warehouse.addresses,
        warehouse.branch_documents,
    )
    return write_parquet(merged, store_path(spark, store_dir, "merged_documents"))
