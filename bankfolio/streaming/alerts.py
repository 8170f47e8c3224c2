"""Streaming alerts for BVI address changes and subsequent account changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_micros,
)

from bankfolio.functions.addresses import is_in_country
from bankfolio.functions.numbers import floor_div
from bankfolio.operators.customers import customer_flags
from bankfolio.schemas import ACCOUNTS, ADDRESSES
from bankfolio.sources.scratch import materialize, store_path
from bankfolio.sources.warehouse import Warehouse
from bankfolio.streaming.running import FILES_PER_BATCH, append_to, run_available_now

FOLLOW_UP_PERIOD = timedelta(hours=72)
# Changes may be logged up to 30 days late. Rows exactly at the watermark are dropped, hence 31.
_WATERMARK_DELAY = "31 days"
# The salt is part of the state store key, so this must not change for an existing checkpoint.
_SALTS = 8


def _filter_bvi_changes(address_changes: DataFrame) -> DataFrame:
    return address_changes.filter(~col("deleted") & is_in_country(col("address")))


def _append_and_read(df: DataFrame, output_dir: str, table: str) -> DataFrame:
    run_available_now(append_to(df, output_dir, table))
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{table}")


def bvi_alerts(address_changes: DataFrame, flags: DataFrame) -> DataFrame:
    """Emit one alert per BVI address change for customers in `flags` (`customerId`, `linkToBVI`).

    There is no watermark because arbitrarily late changes must still alert. Deduplicating last
    limits state to one ID per alert and lets Spark broadcast a small micro-batch in the join.
    """
    return (
        _filter_bvi_changes(address_changes)
        .join(flags.withColumnRenamed("linkToBVI", "alreadyLinked"), "customerId")
        .dropDuplicates(["changeId"])
        .select(
            "changeId",
            "customerId",
            "addressId",
            "address",
            "changedAt",
            "alreadyLinked",
        )
    )


def stream_bvi_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write one alert each time a known customer reports a BVI address.

    `alreadyLinked` is true if the customer was flagged in the raw feed. Alerts are never retracted.
    """
    warehouse = Warehouse(spark, data_dir)
    flags = materialize(customer_flags(warehouse.customers, warehouse.addresses))
    alerts = bvi_alerts(warehouse.change_stream(ADDRESSES, files_per_batch), flags)
    return _append_and_read(
        alerts, store_path(spark, store_dir, "bvi_alerts"), "alerts"
    )


def _epoch_seconds(column: str) -> Column:
    # Watermarks need an instant. Subtracting the epoch avoids depending on the session time zone.
    return (col(column) - lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(20,6)")


def _arrival_watermark_stream(changes: DataFrame) -> DataFrame:
    """Return an empty stream whose watermark tracks `loggedAt`.

    A query's global watermark is the minimum across its streams. This stream prevents a
    future-dated change from advancing it past on-time changes that have yet to arrive.
    """
    arrivals = changes.select(
        timestamp_seconds(_epoch_seconds("loggedAt")).alias("arrived")
    )
    # The arrival time is never null, and Spark does not push this filter below the watermark.
    return arrivals.withWatermark("arrived", _WATERMARK_DELAY).filter(isnull("arrived"))


def _deduplicate_events(changes: DataFrame) -> DataFrame:
    """Deduplicate changes, adding a watermarked event `time` and its time bucket (`period`)."""
    seconds = _epoch_seconds("changedAt")
    period = floor(seconds / int(FOLLOW_UP_PERIOD.total_seconds())).cast("bigint")
    return (
        changes.withColumns({"time": timestamp_seconds(seconds), "period": period})
        .withWatermark("time", _WATERMARK_DELAY)
        .dropDuplicates(["changeId", "time"])
    )


def changes_after_bvi_address(
    address_changes: DataFrame, account_changes: DataFrame
) -> DataFrame:
    """Join each BVI address change to the customer's account changes in the follow-up period.

    The join key adds a time bucket and a salt to the customer ID. This spreads hot keys across
    tasks and compares an address change only with account changes in its own bucket and the next.

    Every change, even a future-dated one, stays in state until no on-time match can still arrive.
    """
    address_events = (
        _deduplicate_events(_filter_bvi_changes(address_changes))
        .select(
            "customerId",
            explode(array("period", col("period") + 1)).alias("period"),
            col("changeId").alias("addressChangeId"),
            col("time").alias("reportedAt"),
        )
        .withColumn("salt", explode(sequence(lit(0), lit(_SALTS - 1))))
    )
    account_events = _deduplicate_events(account_changes).select(
        "customerId",
        "period",
        pmod(F.hash("changeId"), lit(_SALTS)).alias("salt"),
        col("changeId").alias("accountChangeId"),
        "accountId",
        col("deleted").alias("accountDeleted"),
        col("time").alias("movedAt"),
    )
    address_ts = col("reportedAt")
    account_ts = col("movedAt")
    gap_seconds = floor_div(
        unix_micros(account_ts) - unix_micros(address_ts), 1_000_000
    )
    matches = (
        address_events.join(account_events, ["customerId", "period", "salt"])
        .filter(
            (account_ts >= address_ts)
            & (account_ts <= address_ts + lit(FOLLOW_UP_PERIOD))
        )
        .select(
            "addressChangeId",
            "accountChangeId",
            "customerId",
            "accountId",
            "accountDeleted",
            gap_seconds.alias("gapSeconds"),
        )
    )
    for changes in (address_changes, account_changes):
        matches = matches.union(
            _arrival_watermark_stream(changes).to(matches.schema.toNullable())
        )
    return matches


def stream_changes_after_bvi_address(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Write the account changes made within 72 hours after a customer reports a BVI address.

    Change log files must have been written in arrival order, as in a live log. For an out-of-order
    backlog, pass `files_per_batch=None` to process all available files in one micro-batch.
    """
    warehouse = Warehouse(spark, data_dir)
    matches = changes_after_bvi_address(
        warehouse.change_stream(ADDRESSES, files_per_batch),
        warehouse.change_stream(ACCOUNTS, files_per_batch),
    )
    return _append_and_read(
        matches, store_path(spark, store_dir, "follow_ups"), "matches"
    )
