"""Point-in-time history of the BVI flag.

A customer is flagged while they have at least one BVI address. Each such address emits a +1 event
when it becomes valid and a -1 event when it expires, so the flag at any timestamp can be derived
from a running sum without a range join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, trunc, when

from bankfolio.functions.addresses import is_in_country
from bankfolio.history.addresses import (
    versions_from_changes,
    initial_versions,
    with_valid_to,
)
from bankfolio.operators.customers import customer_ids, drop_null_customer_ids
from bankfolio.operators.ordering import with_next_start, with_running_sums
from bankfolio.operators.skew import find_hot_keys, semi_join
from bankfolio.schemas import ACCOUNTS, ADDRESSES
from bankfolio.sources.scratch import materialize
from bankfolio.sources.warehouse import Warehouse


def link_events(addresses: DataFrame, changes: DataFrame) -> DataFrame:
    """Return (`customerId`, `changedAt`, `links`): +1 when a BVI address starts, -1 when it ends.

    Addresses from the raw feed have a null start time, which sorts first. A duplicate change
    starts and ends at the same timestamp, so its events cancel out.
    """
    in_bvi = is_in_country(col("address")) & ~col("deleted")
    initial = initial_versions(drop_null_customer_ids(addresses)).filter(in_bvi)
    versions = initial.unionByName(versions_from_changes(changes)).withColumn(
        "inBVI", in_bvi
    )
    start, end = (
        struct(col(time_col).alias("changedAt"), lit(delta).alias("links"))
        for time_col, delta in (("validFrom", 1), ("validTo", -1))
    )
    events = when(col("validTo").isNull(), array(start)).otherwise(array(start, end))
    periods = with_valid_to(versions.drop("address")).filter("inBVI")
    return periods.select("customerId", inline(events))


def account_changes_flag_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account change with the holder's BVI flag as of the time of the change.

    Address changes apply from their effective time, even if they arrived late.
    """
    warehouse = Warehouse(spark, data_dir)
    columns = ("changeId", "customerId", "accountId", "changedAt")
    changes = (
        warehouse.changes(ACCOUNTS)
        .select(*columns)
        .distinct()
        .withColumn("links", lit(0))
    )
    events = link_events(warehouse.addresses, warehouse.changes(ADDRESSES))
    timeline = materialize(changes.unionByName(events, allowMissingColumns=True))
    # Link events have a null `changeId`, so they sort before account changes with the same time.
    return (
        with_running_sums(
            timeline, ["customerId"], ["changedAt", "changeId"], ["links"]
        )
        .filter(col("changeId").isNotNull())
        .select(*columns, (col("linksBefore") > 0).alias("linkToBVI"))
    )


def flagged_count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged customers at each month end, along with how many gained or lost the flag.

    Months without an address change are omitted. Only month ends are compared; use `flag_periods`
    for changes within a month.
    """
    warehouse = Warehouse(spark, data_dir)
    changes = warehouse.changes(ADDRESSES)
    month = trunc(col("changedAt").cast("date"), "month").alias("month")
    monthly_deltas = (
        link_events(warehouse.addresses, changes)
        .groupBy("customerId", month)
        .agg(F.sum("links").alias("links"))
        .join(customer_ids(warehouse.customers), "customerId")
    )
    # Both windows hold one row per calendar month, preceded by a null month for the raw feed.
    links_at_end = F.sum("links").over(
        Window.partitionBy("customerId").orderBy("month")
    )
    transitions = monthly_deltas.select(
        "month",
        (links_at_end - col("links") > 0).alias("before"),
        (links_at_end > 0).alias("after"),
    )
    flagged_count = F.sum(col("gained") - col("lost")).over(Window.orderBy("month"))
    return (
        transitions.unionByName(changes.select(month), allowMissingColumns=True)
        .groupBy("month")
        .agg(
            count_if(col("after") & ~col("before")).alias("gained"),
            count_if(col("before") & ~col("after")).alias("lost"),
        )
        .select("month", flagged_count.alias("flaggedCustomers"), "gained", "lost")
        .filter(col("month").isNotNull())
    )


def flag_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every continuous period in which a customer was flagged, regardless of length.

    This includes links that started and ended between two scoring runs. `flaggedFrom` is null for
    a link from the raw feed. `flaggedTo` is exclusive, and is null while the link is still active.
    """
    warehouse = Warehouse(spark, data_dir)
    key = ["customerId"]
    deltas = materialize(
        link_events(warehouse.addresses, warehouse.changes(ADDRESSES))
        .groupBy(*key, "changedAt")
        .agg(F.sum("links").alias("links"))
    )
    running_sums = with_running_sums(deltas, key, ["changedAt"], ["links"])
    is_flagged = col("linksBefore") + col("links") > 0
    transitions = materialize(
        running_sums.filter(is_flagged != (col("linksBefore") > 0))
    )
    periods = (
        with_next_start(transitions, key, "changedAt", "flaggedTo")
        .filter(is_flagged)
        .select(*key, col("changedAt").alias("flaggedFrom"), "flaggedTo")
    )
    return semi_join(periods, warehouse.customers, key, find_hot_keys(transitions, key))
