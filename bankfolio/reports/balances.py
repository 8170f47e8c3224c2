"""Exact order statistics on balances, computed without sorting a large group in a single task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from bankfolio.functions.balances import (
    average_balance,
    to_bigint_checked,
    wide_sum,
    to_wide_decimal,
)
from bankfolio.functions.numbers import ceil_div, floor_div
from bankfolio.operators.customers import (
    customer_ids,
    drop_null_customer_ids,
    with_account_totals,
    with_bvi_flag,
)
from bankfolio.operators.ordering import with_positions, with_running_sums
from bankfolio.operators.records import with_typed_balance
from bankfolio.sources.warehouse import Warehouse


def _flags_and_totals(warehouse: Warehouse) -> DataFrame:
    totals = with_account_totals(customer_ids(warehouse.customers), warehouse.accounts)
    return with_bvi_flag(totals, warehouse.addresses).select(
        "customerId", "totalBalance", "linkToBVI"
    )


def flagged_balance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sum, mean, median and max of total balances for flagged and unflagged customers.

    A customer's total is the sum of their valid balances, or 0 if there are none. For an even
    number of customers, the median is the lower of the two middle values.
    """
    total = col("totalBalance")
    count = col("count")
    frequencies = (
        _flags_and_totals(Warehouse(spark, data_dir))
        .groupBy("linkToBVI", total)
        .count()
    )
    cumulative = with_running_sums(
        frequencies, ["linkToBVI"], [total], ["count"], few_groups=True
    )
    starts_in_lower_half = col("countBefore") < ceil_div(col("countTotal"), 2)
    group_total = to_bigint_checked(wide_sum(to_wide_decimal(total) * count))
    return cumulative.groupBy("linkToBVI").agg(
        F.sum(count).alias("customers"),
        group_total.alias("totalBalance"),
        average_balance(group_total, F.sum(count)).alias("meanTotal"),
        F.max(when(starts_in_lower_half, total)).alias("medianTotal"),
        F.max(total).alias("maxTotal"),
    )


def flag_rate_by_balance_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flagged customers per total balance decile, with decile 1 the lowest.

    Shows whether BVI links are more common at higher balances. Ties are broken by customer id.
    """
    customers = _flags_and_totals(Warehouse(spark, data_dir))
    decile = floor_div(10 * col("position"), col("groupSize")) + 1
    return (
        with_positions(customers, [], ["totalBalance", "customerId"])
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.count("*").alias("customers"),
            F.min("totalBalance").alias("minTotal"),
            F.max("totalBalance").alias("maxTotal"),
            count_if("linkToBVI").alias("flaggedCustomers"),
        )
        .withColumn("flagRate", col("flaggedCustomers") / col("customers"))
    )


def holder_balance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account holder's median balance, maximum balance and balance concentration.

    Uses only valid balances and the lower median. `accountsForHalf` is the minimum number of
    accounts covering half the sum of the holder's positive balances, or 0 if there are none.
    """
    balance = col("balance")
    accounts = (
        with_typed_balance(drop_null_customer_ids(Warehouse(spark, data_dir).accounts))
        .filter(balance.isNotNull())
        .select("customerId", balance)
        .withColumns(
            {"row": lit(1), "credit": to_wide_decimal(greatest(balance, lit(0)))}
        )
    )
    cumulative = with_running_sums(
        accounts, ["customerId"], [balance.desc()], ["row", "credit"]
    )
    is_median = col("rowBefore") == floor_div(col("rowTotal"), 2)
    half_not_reached = 2 * col("creditBefore") < col("creditTotal")
    return cumulative.groupBy("customerId").agg(
        F.count("*").alias("validAccounts"),
        F.max(when(is_median, balance)).alias("medianBalance"),
        F.max(balance).alias("maxBalance"),
        count_if(half_not_reached).alias("accountsForHalf"),
    )
