"""Scoring job: flag customers who have an address in a high-risk country."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count_if,
    row_number,
    sort_array,
    when,
)

from bankfolio.functions.addresses import BVI, is_in_country
from bankfolio.functions.text import any_equals_ignore_case
from bankfolio.operators.customers import (
    build_document_summaries,
    filter_known_customers,
)
from bankfolio.operators.ordering import take_top_n
from bankfolio.operators.skew import lookup_join
from bankfolio.plans.documents import store_documents
from bankfolio.schemas import CUSTOMER, DOCUMENT
from bankfolio.sources.files import read_parquet, write_parquet
from bankfolio.sources.scratch import materialize, store_path
from bankfolio.sources.warehouse import Warehouse

PREVIEW_ROWS = 1000

_log = logging.getLogger(__name__)


def score_documents(documents: DataFrame, country: str = BVI) -> DataFrame:
    """Add `linkToBVI`, indicating whether any parsed address in the document is in `country`."""
    # Referencing only this nested field lets a count prune all other Parquet columns.
    is_linked = any_equals_ignore_case(col("address.country"), country)
    return documents.withColumn("linkToBVI", is_linked)


def run_scoring(
    spark: SparkSession, document_path: str, country: str = BVI
) -> DataFrame:
    """Read and score the stored documents."""
    return score_documents(read_parquet(spark, document_path, DOCUMENT), country)


def count_flagged(scored: DataFrame) -> DataFrame:
    """Return a single row with the `flaggedCustomers` count."""
    return scored.agg(count_if("linkToBVI").alias("flaggedCustomers"))


def _format_count_line(count_df: DataFrame, country: str) -> str:
    return f"Customers with an address in {country}: {count_df.first()[0]}"


def format_count_report(scored: DataFrame, country: str = BVI) -> str:
    """Format the flagged customer count as a one-line report."""
    return _format_count_line(count_flagged(scored), country)


def _get_first_page(customers: DataFrame, rows: int) -> DataFrame:
    """Return the first distinct ids and names, with a broadcast hint as `rows` bounds the size."""
    distinct_customers = customers.select(*CUSTOMER.names).distinct()
    return broadcast(materialize(take_top_n(distinct_customers, CUSTOMER.names, rows)))


def _filter_to_page(customers: DataFrame, page: DataFrame) -> DataFrame:
    join_conditions = [
        customers[column].eqNullSafe(page[column]) for column in CUSTOMER.names
    ]
    return customers.join(page, join_conditions, "semi")


def show_preview(documents: DataFrame, rows: int = PREVIEW_ROWS) -> None:
    """Print the first documents, ordered by id and name, without truncating values."""
    preview = _filter_to_page(documents, _get_first_page(documents, rows))
    take_top_n(preview, CUSTOMER.names, rows).show(rows, truncate=False)


def scored_customers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the documents, and flag each that has an address in the British Virgin Islands."""
    document_path = store_path(spark, store_dir, "documents")
    store_documents(Warehouse(spark, data_dir), document_path)
    return run_scoring(spark, document_path)


def flagged_customer_count(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report how many stored documents are linked to the British Virgin Islands.

    A document counts once however many of its addresses lie there. The count is also logged as one
    line of text.
    """
    count_df = materialize(count_flagged(scored_customers(spark, data_dir, store_dir)))
    _log.info(_format_count_line(count_df, BVI))
    return count_df


def preview_scored_customers(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic first page of scored customers, with array sizes instead of arrays."""
    warehouse = Warehouse(spark, data_dir)
    page = _get_first_page(warehouse.customers, rows)
    summaries = build_document_summaries(
        _filter_to_page(warehouse.customers, page),
        warehouse.accounts.join(page, "customerId", "semi"),
        warehouse.addresses.join(page, "customerId", "semi"),
    )
    window = Window.orderBy(*[asc_nulls_last(column) for column in CUSTOMER.names])
    position = row_number().over(window).alias("position")
    size_columns = ("numberAccounts", "numberAddresses")
    return summaries.select(position, *CUSTOMER.names, *size_columns, "linkToBVI")


def flagged_customer_extract(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export flagged customers and their matching addresses to a single file for analysts.

    `bviAddresses` lists the distinct matches; `otherAddresses` counts the other address rows.
    """
    warehouse = Warehouse(spark, data_dir)
    in_bvi = is_in_country(col("address"))
    flagged = materialize(
        filter_known_customers(
            warehouse.customers, warehouse.addresses.filter(in_bvi)
        ).distinct()
    )
    addresses = (
        filter_known_customers(warehouse.addresses, flagged)
        .groupBy("customerId")
        .agg(
            sort_array(collect_set(when(in_bvi, col("address")))).alias("bviAddresses"),
            count_if(~in_bvi).alias("otherAddresses"),
        )
    )
    extract = lookup_join(flagged, addresses, ["customerId"])
    return write_parquet(
        extract, store_path(spark, store_dir, "extract"), single_file=True
    )
