"""A model that infers an address's country from its second and third tokens.

These are normally the road and city, but in a malformed address either may be the road, city or
country. The model therefore pools all three fields and counts the addresses containing each token
(`clue`) by country. The number of roads grows with the data, so the model is a lookup table that
is applied with a join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from bankfolio.functions.addresses import SEPARATOR, extract_token
from bankfolio.functions.text import folded
from bankfolio.operators.countries import with_standard_country
from bankfolio.operators.ordering import most_frequent
from bankfolio.operators.skew import lookup_join
from bankfolio.schemas import RAW_ADDRESS
from bankfolio.sources.files import read_parquet, write_parquet
from bankfolio.sources.scratch import materialize, store_path
from bankfolio.sources.warehouse import Warehouse

# Pseudocount added to each token's total, so that a road seen once cannot outweigh a city.
_SMOOTHING = 2
# Votes are scaled to integers so that their sum does not depend on summation order.
_VOTE_SCALE = 10**9
_MODEL_SCHEMA = "clue string, country string, count bigint, vote bigint"


def fit_country_model(labelled_addresses: DataFrame) -> DataFrame:
    """Compute `count` and `vote` per (`clue`, `country`) from addresses with a known country."""
    tokens = [
        folded(extract_token(col("address"), field))
        for field in ("road", "city", "country")
    ]
    token, count = col("clue"), col("count")
    # Each token's window partition has at most one row per standard country.
    share = count / (F.sum(count).over(Window.partitionBy(token)) + _SMOOTHING)
    return (
        labelled_addresses.select(explode(array(*tokens)).alias("clue"), "country")
        .filter(token != "")
        .groupBy(token, "country")
        .count()
        .withColumn("vote", ceil(share * _VOTE_SCALE))
    )


def with_predicted_country(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predictedCountry` by weighted token vote, falling back to the most frequent country."""
    top_country = most_frequent(col("country"), col("votes"))
    fallback = (
        model.groupBy("country")
        .agg(F.sum("count").alias("votes"))
        .agg(top_country)
        .first()[0]
    )
    tokens = F.slice(split("address", SEPARATOR), 2, 2)
    tokenized = addresses.withColumn("clues", transform(tokens, folded))
    exploded_tokens = (
        tokenized.select("clues").distinct().withColumn("clue", explode("clues"))
    )
    predictions = (
        lookup_join(exploded_tokens, model, ["clue"])
        .groupBy("clues", "country")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("clues")
        .agg(top_country.alias("voted"))
    )
    country = coalesce("voted", lit(fallback)).alias("predictedCountry")
    return lookup_join(tokenized, predictions, ["clues"], "left").select(
        *addresses.columns, country
    )


def learn_address_country(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, refit: bool = True
) -> DataFrame:
    """Predict the country of addresses that lack a recognised one.

    Addresses whose id ends in 0 are held out from training and also scored, to measure accuracy.
    """
    warehouse = Warehouse(spark, data_dir)
    addresses = with_standard_country(warehouse.addresses, warehouse.country_spellings)
    has_country = col("country").isNotNull()
    held_out = coalesce(col("addressId").endswith("0"), lit(False))
    path = store_path(spark, store_dir, "address_country_model")
    if refit:
        write_parquet(
            fit_country_model(addresses.filter(has_country & ~held_out)), path
        )
    model = read_parquet(spark, path, StructType.fromDDL(_MODEL_SCHEMA))

    has_enough_tokens = array_size(split("address", SEPARATOR)) >= 3
    to_predict = (
        addresses.filter(when(has_country, held_out).otherwise(has_enough_tokens))
        .select(*RAW_ADDRESS.names, col("country").alias("statedCountry"))
        .distinct()
    )
    return with_predicted_country(materialize(to_predict), model)
