"""Normalize country spellings to standard country names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, when

from bankfolio.functions.addresses import is_well_formed, extract_token
from bankfolio.functions.text import folded
from bankfolio.operators.customers import customer_ids


def _join_spellings(addresses: DataFrame, spellings: DataFrame, how: str) -> DataFrame:
    """Join the spelling lookup, which Spark broadcasts or shuffles depending on its file size."""
    # Join on the unvalidated token so Spark does not repeat the parse in the join key's null check.
    keyed = addresses.withColumn(
        "spelling", folded(extract_token(col("address"), "country"))
    )
    return keyed.join(spellings, "spelling", how).drop("spelling")


def with_standard_country(addresses: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add the standard `country`, or null for a malformed address or an unknown spelling."""
    country = when(is_well_formed(col("address")), col("country"))
    return _join_spellings(addresses, spellings, "left").withColumn("country", country)


def filter_known_country_addresses(
    addresses: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Keep well-formed addresses with a known country spelling and add the standard `country`."""
    return _join_spellings(
        addresses.filter(is_well_formed(col("address"))), spellings, "inner"
    )


def collect_customer_countries(
    customers: DataFrame, addresses: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Collect a sorted `countries` array for each customer with an address in a known country.

    The array size is bounded by the number of standard names, regardless of the address count.
    """
    countries = (
        filter_known_country_addresses(addresses, spellings)
        .groupBy("customerId")
        .agg(sort_array(collect_set("country")).alias("countries"))
    )
    return countries.join(customer_ids(customers), "customerId", "semi")
