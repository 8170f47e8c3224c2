"""Batch jobs over the table of delivered files: audit, quarantine, load and score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from bankfolio.deliveries.parsing import (
    parse_feed_records,
    rejected_files,
    rejected_lines,
    with_line_counts,
)
from bankfolio.functions.text import digest
from bankfolio.operators.records import with_account_stats
from bankfolio.operators.skew import with_group_totals
from bankfolio.plans.documents import build_documents
from bankfolio.plans.rollup import build_rollup
from bankfolio.plans.scoring import score_documents
from bankfolio.schemas import ACCOUNTS, ADDRESSES, CUSTOMER, CUSTOMERS, FEEDS, Feed
from bankfolio.sources.files import write_parquet
from bankfolio.sources.scratch import materialize, store_path
from bankfolio.sources.warehouse import Warehouse


def quarantine(files: DataFrame, output_dir: str) -> None:
    """Overwrite the `rejected_files` and `rejected_lines` tables in `output_dir`."""
    write_parquet(rejected_files(files), f"{output_dir}/rejected_files")
    write_parquet(rejected_lines(files), f"{output_dir}/rejected_lines")


def load_feed(files: DataFrame, feed: Feed, store_dir: str | None) -> DataFrame:
    """Overwrite a feed's table with its parsed records, and quarantine rejected files and lines."""
    output_dir = store_path(files.sparkSession, store_dir, f"delivered_{feed.name}")
    quarantine(files.filter(col("feed") == feed.name), output_dir)
    return write_parquet(parse_feed_records(files, feed), f"{output_dir}/records")


def load_customer_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the delivered customer files into one table, regardless of column order."""
    return load_feed(Warehouse(spark, data_dir).delivered_files, CUSTOMERS, store_dir)


def load_account_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the delivered account files into one table, with numeric balances."""
    return load_feed(Warehouse(spark, data_dir).delivered_files, ACCOUNTS, store_dir)


def load_address_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the delivered address files into one table of parsed addresses."""
    return load_feed(Warehouse(spark, data_dir).delivered_files, ADDRESSES, store_dir)


def feed_line_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected line for repair, with its location and rejection reason.

    `lineNumber` is 1-based and counts all lines in the file. Each data line is either loaded or
    quarantined.
    """
    lines = rejected_lines(Warehouse(spark, data_dir).delivered_files)
    return write_parquet(lines, store_path(spark, store_dir, "rejected_lines"))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and lines, and link duplicate files to the first copy.

    A broken line has malformed quoting. A ragged line has more or fewer fields than the header, but
    still loads. `firstCopyId` is the lowest id among files with the same feed and content.
    """
    columns = ["fileId", "feed", "status", "dataLines", "brokenLines", "raggedLines"]
    file_stats = with_line_counts(Warehouse(spark, data_dir).delivered_files)
    # Materialize so the contents are scanned once; later steps read a few dozen bytes per file.
    audits = materialize(
        file_stats.select(*columns, digest(col("content")).alias("digest"))
    )
    first_copy_agg = {"firstCopyId": F.min("fileId")}
    return with_group_totals(audits, ["digest", "feed"], first_copy_agg).drop("digest")


def score_delivered_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build and store documents from the delivered files, and return their statistics and flags.

    Records are joined across files. Files are not deduplicated, so one sent twice counts twice.
    """
    files = Warehouse(spark, data_dir).delivered_files
    output_dir = store_path(spark, store_dir, "delivered_run")
    quarantine(files, output_dir)
    customers, accounts, addresses = (
        materialize(parse_feed_records(files, feed).drop("fileId")) for feed in FEEDS
    )
    rollup = write_parquet(build_rollup(customers, accounts), f"{output_dir}/rollup")
    documents = write_parquet(
        build_documents(rollup, addresses), f"{output_dir}/documents"
    )
    return with_account_stats(score_documents(documents)).select(
        *CUSTOMER.names,
        "numberAccounts",
        "totalBalance",
        size("address.country").cast("bigint").alias("numberAddresses"),
        "linkToBVI",
    )
