"""Size and integrity checks for nested documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    greatest,
    lit,
    size,
)

from bankfolio.operators.customers import build_document_summaries
from bankfolio.operators.skew import with_group_totals
from bankfolio.sources.warehouse import Warehouse


def document_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by account and address array size, without building the documents."""
    warehouse = Warehouse(spark, data_dir)
    return (
        build_document_summaries(
            warehouse.customers, warehouse.accounts, warehouse.addresses
        )
        .groupBy("numberAccounts", "numberAddresses")
        .agg(F.count("*").alias("documents"))
    )


def _count_array_violations(array_column: str, id_field: str) -> dict[str, Column]:
    elements = coalesce(array_column, array())
    ids = array_compact(elements[id_field])

    def has_customer_mismatch(element: Column) -> Column:
        return element.isNotNull() & ~element["customerId"].eqNullSafe(
            col("customerId")
        )

    return {
        "nullElements": size(F.filter(elements, lambda element: element.isNull())),
        "foreignElements": size(F.filter(elements, has_customer_mismatch)),
        "repeatedIds": size(ids) - size(array_distinct(ids)),
    }


def document_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch documents with a null or duplicate customer id, or invalid array elements.

    An element is invalid if it is null, has a duplicate id, or has a different customer id than its
    document (`foreignElements`). Run this before scoring or merging documents.
    """
    documents = Warehouse(spark, data_dir).branch_documents
    account_violations = _count_array_violations("accounts", "accountId")
    address_violations = _count_array_violations("address", "addressId")
    violation_counts = {
        name: (count + address_violations[name]).cast("bigint")
        for name, count in account_violations.items()
    }
    check_results = documents.withColumns(violation_counts).select(
        "documentId", "customerId", *violation_counts
    )
    count_columns = [*violation_counts, "otherDocuments"]
    return (
        with_group_totals(
            check_results, ["customerId"], {"sameId": F.count("customerId")}
        )
        .withColumn("otherDocuments", greatest(col("sameId") - 1, lit(0)))
        .filter(col("customerId").isNull() | (greatest(*count_columns) > 0))
        .select("documentId", "customerId", *count_columns)
    )
