"""Exactly-once streaming ingestion of delivered files, deduplicated by content.

Each micro-batch writes a `batch=<id>` partition to every output table, and a replay overwrites that
same partition. A ledger with one row per file is used to detect previously seen content.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from bankfolio.deliveries.parsing import (
    STATUS_OK,
    parse_feed_records,
    rejected_files,
    rejected_lines,
    with_line_counts,
)
from bankfolio.functions.text import digest
from bankfolio.schemas import DELIVERED_FILE, FEEDS
from bankfolio.sources.files import write_parquet
from bankfolio.sources.keyed_table import KeyedTable
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse
from bankfolio.streaming.running import (
    FILES_PER_BATCH,
    run_available_now,
    for_each_batch,
)

_CONTENT_KEY = ["feed", "digest"]


def ledger_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ledger of each file's status and whether it is the `firstCopy` of its content."""
    schema_ddl = (
        "fileId bigint, feed string, digest binary, batch bigint, firstCopy boolean, "
        "status string, dataLines bigint, brokenLines bigint"
    )
    return KeyedTable(
        spark, f"{output_dir}/ledger", StructType.fromDDL(schema_ddl), ["fileId"]
    )


def _with_first_copy(files: DataFrame, ledger: KeyedTable, batch_id: int) -> DataFrame:
    """Set `firstCopy` on the lowest `fileId` for each content key not seen in an earlier batch."""
    content_keys = files.groupBy(*_CONTENT_KEY).agg(F.min("fileId").alias("fileId"))
    is_prior_copy = col("firstCopy") & (col("batch") < batch_id)
    seen_files = ledger.read(
        lambda df: df.filter(is_prior_copy).join(content_keys, _CONTENT_KEY, "semi")
    )
    new_files = content_keys.join(seen_files, _CONTENT_KEY, "anti")
    first_copy_flags = new_files.select("fileId", lit(True).alias("firstCopy"))
    return files.join(first_copy_flags, "fileId", "left").fillna({"firstCopy": False})


def file_ingest_writer(files: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that appends new files' records to per-feed tables and quarantines rejects."""
    ledger = ledger_table(files.sparkSession, output_dir)
    if not ledger.exists():
        ledger.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_files = _with_first_copy(batch_df, ledger, batch_id).persist()
        try:
            new_files = flagged_files.filter("firstCopy")
            tables = {feed.name: parse_feed_records(new_files, feed) for feed in FEEDS}
            tables |= {
                "rejected_files": rejected_files(new_files),
                "rejected_lines": rejected_lines(new_files),
            }
            for table, df in tables.items():
                write_parquet(df, f"{output_dir}/{table}/batch={batch_id}")
            ledger.upsert(
                with_line_counts(flagged_files).withColumn("batch", lit(batch_id))
            )
        finally:
            flagged_files.unpersist()

    return for_each_batch(
        files.withColumn("digest", digest(col("content"))), output_dir, process_batch
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest delivered files, deduplicated by content, and return ingestion counts per feed."""
    output_dir = store_path(spark, store_dir, "file_ingest")
    files = Warehouse(spark, data_dir).stream(
        "feed_files", DELIVERED_FILE, files_per_batch
    )
    run_available_now(file_ingest_writer(files, output_dir))

    is_loaded = col("firstCopy") & (col("status") == STATUS_OK)

    def sum_loaded_lines(line_count: Column) -> Column:
        return F.sum(when(is_loaded, line_count).otherwise(0))

    return (
        ledger_table(spark, output_dir)
        .read()
        .groupBy("feed")
        .agg(
            count("*").alias("filesSeen"),
            count_if(is_loaded).alias("filesLoaded"),
            count_if(col("firstCopy") & ~is_loaded).alias("filesRejected"),
            sum_loaded_lines(col("dataLines") - col("brokenLines")).alias("rowsLoaded"),
            sum_loaded_lines(col("brokenLines")).alias("linesBroken"),
        )
    )
