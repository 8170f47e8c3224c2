"""Data quality checks for malformed addresses and incorrect or obfuscated countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    first,
    levenshtein,
    sequence,
    split,
    struct,
)

from bankfolio.functions.addresses import (
    BVI,
    address_tokens,
    is_well_formed,
    parse_outcome,
    extract_token,
)
from bankfolio.functions.text import folded
from bankfolio.operators.countries import filter_known_country_addresses
from bankfolio.operators.customers import customer_ids, get_flagged_ids
from bankfolio.sources.warehouse import Warehouse


def malformed_address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses by parse outcome, showing why the basic parser rejects or misparses them.

    `exampleId` is the smallest address id with that outcome, as a starting point for debugging.
    """
    outcomes = (
        Warehouse(spark, data_dir)
        .addresses.withColumn("tokens", address_tokens(col("address")))
        .groupBy(parse_outcome(col("tokens")).alias("outcome"))
        .agg(count("*").alias("addressRows"), F.min("addressId").alias("exampleId"))
    )
    # An unpartitioned window is safe here: there is one row per outcome, six at most.
    share = col("addressRows") / F.sum("addressRows").over(Window.partitionBy())
    return outcomes.select("outcome", "addressRows", share.alias("share"), "exampleId")


def missed_bvi_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged customers whose BVI address is abbreviated, padded, misaligned or malformed.

    An address mentions the BVI if any comma-separated token matches a known spelling.
    `mentions` is the number of distinct matching address strings per customer.
    """
    warehouse = Warehouse(spark, data_dir)
    bvi_spellings = warehouse.country_spellings.filter(col("country") == BVI)
    mentions = (
        warehouse.addresses.withColumn("token", explode(split("address", ",")))
        .join(bvi_spellings, folded(col("token")) == col("spelling"), "semi")
        .groupBy("customerId")
        .agg(
            count_distinct("address").alias("mentions"),
            F.min("address").alias("exampleAddress"),
        )
    )
    unflagged = mentions.join(
        get_flagged_ids(warehouse.addresses), "customerId", "anti"
    )
    return unflagged.join(customer_ids(warehouse.customers), "customerId", "semi")


def unknown_country_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each unrecognized country string to the closest known spelling.

    Matches are ranked by Levenshtein distance, with ties broken lexicographically. Strings with no
    match within `max_distance` are returned with null suggestions.
    """
    warehouse = Warehouse(spark, data_dir)
    country_text = col("countryText")
    unknown_countries = (
        warehouse.addresses.filter(is_well_formed(col("address")))
        .groupBy(folded(extract_token(col("address"), "country")).alias("countryText"))
        .agg(count("*").alias("addressRows"))
        .filter(country_text != "")
        .join(warehouse.country_spellings, country_text == col("spelling"), "anti")
    )
    # Matching strings differ in length by at most `max_distance`, so length can be a join key.
    length = F.length("spelling")
    spellings_by_length = warehouse.country_spellings.withColumn(
        "textLength", explode(sequence(length - max_distance, length + max_distance))
    )
    distance = levenshtein(country_text, "spelling")
    is_fuzzy_match = (F.length(country_text) == col("textLength")) & (
        distance <= max_distance
    )
    return (
        unknown_countries.join(spellings_by_length, is_fuzzy_match, "left")
        .groupBy("countryText", "addressRows")
        .agg(
            F.min(struct(distance.alias("distance"), "spelling", "country")).alias(
                "best"
            )
        )
        .select(
            "countryText",
            "addressRows",
            "best.spelling",
            "best.country",
            "best.distance",
        )
    )


def city_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that appear with a country other than their most frequent one.

    This suggests an incorrect or obfuscated country. Returns one row per city and minority country.
    """
    warehouse = Warehouse(spark, data_dir)
    # After aggregation, each city partition has at most one row per canonical country.
    city_window = Window.partitionBy("city").orderBy(desc("addressRows"), "country")
    return (
        filter_known_country_addresses(warehouse.addresses, warehouse.country_spellings)
        .groupBy(folded(extract_token(col("address"), "city")).alias("city"), "country")
        .agg(count("*").alias("addressRows"))
        .withColumns(
            {
                "usualCountry": first("country").over(city_window),
                "usualRows": first("addressRows").over(city_window),
            }
        )
        .filter((col("city") != "") & (col("country") != col("usualCountry")))
    )
