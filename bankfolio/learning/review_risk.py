"""A risk model trained on analysts' review labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    log1p,
    size,
    xxhash64,
)

from bankfolio.functions.numbers import signed_log
from bankfolio.learning.scorecard import Scorecard
from bankfolio.operators.countries import with_standard_country
from bankfolio.operators.customers import (
    aggregate_accounts,
    customer_ids,
    with_address_key,
)
from bankfolio.operators.skew import with_group_totals
from bankfolio.sources.scratch import materialize, store_path
from bankfolio.sources.warehouse import Warehouse

# An address with more rows than this is treated as an agent's office rather than a household.
_MAX_HOUSEHOLD_ROWS = 8


def _aggregate_country_features(warehouse: Warehouse) -> DataFrame:
    return (
        with_standard_country(warehouse.addresses, warehouse.country_spellings)
        .join(warehouse.risk_countries, "country", "left")
        .groupBy("customerId")
        .agg(
            count("*").alias("addressRows"),
            size(collect_set("country")).alias("countries"),
            F.max("weight").alias("weight"),
        )
    )


def _office_address_customers(addresses: DataFrame) -> DataFrame:
    address_hash = xxhash64("addressKey").alias("place")
    hashed_addresses = with_address_key(addresses).select("customerId", address_hash)
    return (
        with_group_totals(hashed_addresses, ["place"], {"uses": count("*")})
        .filter(col("uses") > _MAX_HOUSEHOLD_ROWS)
        .select("customerId", lit(True).alias("usesOffice"))
        .distinct()
    )


def _feature_columns() -> dict[str, Column]:
    log_balance = signed_log(col("wideTotal"))
    weight = col("weight") / 100
    return {
        "logAccounts": log1p("accountRows"),
        "hasAccounts": col("accountRows").isNotNull(),
        "logCredit": greatest(log_balance, lit(0)),
        "logDebt": greatest(-log_balance, lit(0)),
        "logAddresses": log1p("addressRows"),
        "logCountries": log1p("countries"),
        "inSeveralCountries": col("countries") > 1,
        "countryRisk": weight,
        "squaredCountryRisk": weight * weight,
        "usesOffice": col("usesOffice"),
    }


def risk_features(warehouse: Warehouse) -> DataFrame:
    """Return one row of numeric features per customer, filling missing values with 0."""
    feature_cols = [
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in _feature_columns().items()
    ]
    return (
        customer_ids(warehouse.customers)
        .join(aggregate_accounts(warehouse.accounts), "customerId", "left")
        .join(_aggregate_country_features(warehouse), "customerId", "left")
        .join(_office_address_customers(warehouse.addresses), "customerId", "left")
        .select("customerId", *feature_cols)
    )


def fit_risk_model(features: DataFrame, labels: DataFrame) -> Scorecard:
    """Fit a scorecard on the review labels, excluding the holdout set."""
    examples = features.join(labels.filter(~col("heldOut")), "customerId")
    return Scorecard.fit(examples, list(_feature_columns()), "suspicious")


def learn_review_risk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, refit: bool = True
) -> DataFrame:
    """Predict the probability that a review would find each customer suspicious.

    The features cover balances, countries and use of agents' offices, giving a finer ranking than
    the binary flag. Held-out labels are never used for training.
    """
    warehouse = Warehouse(spark, data_dir)
    features = materialize(risk_features(warehouse))
    path = store_path(spark, store_dir, "review_risk_model.json")
    if refit:
        fit_risk_model(features, warehouse.review_labels).save(spark, path)
    probability = Scorecard.load(spark, path).probability()
    return features.select("customerId", probability.alias("probability"))
