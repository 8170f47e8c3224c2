"""Backtest of the scoring rule against analyst review labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, lower, translate, try_divide

from bankfolio.functions.addresses import is_well_formed, extract_token
from bankfolio.operators.customers import customer_flags
from bankfolio.sources.scratch import materialize
from bankfolio.sources.warehouse import Warehouse


def _case_insensitive_key(country: Column) -> Column:
    """Build a join key consistent with the scoring rule's case-insensitive comparison."""
    return lower(translate(country, "İıſ", "iis")).alias("caseless")


def backtest_country_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for flagging each country, over the reviewed customers.

    `addedCatches` counts the true positives that the BVI rule misses.
    Precision and recall are null when their denominator is 0.
    """
    warehouse = Warehouse(spark, data_dir)
    flags = customer_flags(warehouse.customers, warehouse.addresses)
    reviewed = materialize(warehouse.review_labels.join(flags, "customerId"))
    is_suspicious = col("suspicious")
    positives, negatives = reviewed.agg(
        count_if(is_suspicious), count_if(~is_suspicious)
    ).first()

    address = col("address")
    flagged_counts = (
        warehouse.addresses.filter(is_well_formed(address))
        .select("customerId", _case_insensitive_key(extract_token(address, "country")))
        .distinct()
        .join(reviewed, "customerId")
        .groupBy("caseless")
        .agg(
            count_if(is_suspicious).alias("truePositives"),
            count_if(~is_suspicious).alias("falsePositives"),
            count_if(is_suspicious & ~col("linkToBVI")).alias("addedCatches"),
        )
    )
    true_positives = col("truePositives")
    false_positives = col("falsePositives")
    countries = warehouse.country_spellings.select(
        "country", _case_insensitive_key(col("country"))
    ).distinct()
    return (
        countries.join(flagged_counts, "caseless", "left")
        .fillna(0)
        .select(
            "country",
            true_positives,
            false_positives,
            (positives - true_positives).alias("falseNegatives"),
            (negatives - false_positives).alias("trueNegatives"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "flagPrecision"
            ),
            try_divide(true_positives, lit(positives)).alias("flagRecall"),
            "addedCatches",
        )
    )
