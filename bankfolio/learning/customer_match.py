"""A model trained on manual labels that predicts whether two customer ids are the same person.

Each pair is scored on the best match among all their names and on whether any of their addresses
match. Every feature is symmetric in the two customers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    upper,
    when,
    xxhash64,
)

from bankfolio.functions.text import folded, null_if_empty, similarity
from bankfolio.learning.scorecard import Scorecard
from bankfolio.operators.blocks import (
    block_count,
    assign_block,
    explode_blocks,
    join_blocks,
)
from bankfolio.operators.customers import filter_known_customers
from bankfolio.operators.records import with_leniently_parsed_address
from bankfolio.operators.skew import with_group_totals
from bankfolio.sources.scratch import materialize, store_path
from bankfolio.sources.warehouse import Warehouse

# Fields compared by each address match rule. Some rules still match if one field has a typo.
_ADDRESS_MATCH_FIELDS = {
    "sameHouse": ("number", "road"),
    "sameNumberAndCity": ("number", "city"),
    "sameCity": ("city",),
}
_PAIR_ID_COLUMNS = ["customerIdA", "customerIdB"]


def _assign_blocks(df: DataFrame, value: Column) -> DataFrame:
    """Return each customer's distinct values with a `block` id and the block count (`blocks`)."""
    values = df.select("customerId", value.alias("value")).distinct()
    with_counts = with_group_totals(values, ["customerId"], {"count": count("*")})
    num_blocks = block_count("count")
    block = assign_block("value", num_blocks).alias("block")
    return materialize(
        with_counts.select("customerId", "value", block, num_blocks.alias("blocks"))
    )


def _blocked_names(customers: DataFrame) -> DataFrame:
    parts = [
        null_if_empty(folded(col(part))).alias(part) for part in ("forename", "surname")
    ]
    return _assign_blocks(customers, struct(*parts))


def _address_match_keys(addresses: DataFrame) -> DataFrame:
    """Hash the address fields of each match rule. The hash is null if any field is missing."""

    def build_key(name: str, fields: tuple[str, ...]) -> Column:
        hashed = when(concat(*fields).isNotNull(), xxhash64(*map(upper, fields)))
        return struct(lit(name).alias("agreement"), hashed.alias("hash"))

    keys = array(
        *[build_key(name, fields) for name, fields in _ADDRESS_MATCH_FIELDS.items()]
    )
    return _assign_blocks(with_leniently_parsed_address(addresses), explode(keys))


def _with_block_counts(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add `blocksA` and `blocksB`, keeping only pairs where both customers have values."""
    counts = materialize(values.select("customerId", "blocks").distinct())
    for side in "AB":
        pairs = pairs.join(
            counts.toDF(f"customerId{side}", f"blocks{side}"), f"customerId{side}"
        )
    return pairs


def _name_features() -> dict[str, Column]:
    """Return the feature expressions that compare names `A` and `B`."""

    def compare(field_a: str, field_b: str) -> Column:
        return coalesce(similarity(col(f"A.{field_a}"), col(f"B.{field_b}")), lit(0.0))

    forename_score = compare("forename", "forename")
    surname_score = compare("surname", "surname")
    name_a = col("A.forename")
    name_b = col("B.forename")
    is_prefix = (name_a != name_b) & (
        name_a.startswith(name_b) | name_b.startswith(name_a)
    )
    return {
        "forenames": forename_score,
        "surnames": surname_score,
        "bothNames": least(forename_score, surname_score),
        "equalNames": least(forename_score, surname_score) == 1,
        "swappedNames": least(
            compare("forename", "surname"), compare("surname", "forename")
        ),
        "shortenedForename": is_prefix,
        "namesKnown": concat(name_a, name_b, "A.surname", "B.surname").isNotNull(),
    }


def _best_name_matches(pairs: DataFrame, names: DataFrame) -> DataFrame:
    name_pairs = _with_block_counts(pairs, names)
    for side in "AB":
        side_names = names.drop("blocks").toDF(f"customerId{side}", side, "block")
        blocked = name_pairs.withColumn("block", explode_blocks(col(f"blocks{side}")))
        name_pairs = join_blocks(blocked, side_names, [f"customerId{side}", "block"])
    features = _name_features()
    score = greatest(col("forenames") + col("surnames"), 2 * col("swappedNames"))
    closest = F.max(struct(score, *features)).alias("closest")
    best_matches = (
        name_pairs.withColumns(features).groupBy(*_PAIR_ID_COLUMNS).agg(closest)
    )
    return best_matches.select(
        *_PAIR_ID_COLUMNS, *[f"closest.{name}" for name in features]
    )


def _address_match_features(pairs: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Compute address features by looking up the smaller side's match keys in the larger side."""
    sides = [struct(f"blocks{side}", f"customerId{side}") for side in "AB"]
    sides = [side.cast("struct<blocks: bigint, id: string>") for side in sides]
    smaller_side = least(*sides)
    larger_side = greatest(*sides)
    probes = _with_block_counts(pairs, match_keys).select(
        *_PAIR_ID_COLUMNS,
        smaller_side["id"].alias("customerId"),
        larger_side["id"].alias("otherId"),
        explode_blocks(smaller_side["blocks"]).alias("block"),
    )
    lookup = match_keys.select("customerId", "value", col("value.hash").isNotNull())
    matches = [
        col("shared") & (col("value.agreement") == name)
        for name in _ADDRESS_MATCH_FIELDS
    ]
    return (
        join_blocks(probes, match_keys, ["customerId", "block"])
        .join(lookup.toDF("otherId", "value", "shared"), ["otherId", "value"], "left")
        .groupBy(*_PAIR_ID_COLUMNS)
        .agg(lit(True), *map(bool_or, matches))
        .toDF(*_PAIR_ID_COLUMNS, "addressesKnown", *_ADDRESS_MATCH_FIELDS)
    )


def _feature_names() -> list[str]:
    return [*_name_features(), "addressesKnown", *_ADDRESS_MATCH_FIELDS]


def pair_features(
    pairs: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Add the model's features to rows with a `customerIdA` and a `customerIdB`."""
    unique_pairs = materialize(pairs.select(*_PAIR_ID_COLUMNS).distinct())
    ids = unique_pairs.select(explode(array(*_PAIR_ID_COLUMNS)).alias("customerId"))
    name_matches = _best_name_matches(
        unique_pairs, _blocked_names(filter_known_customers(customers, ids))
    )
    address_matches = _address_match_features(
        unique_pairs, _address_match_keys(filter_known_customers(addresses, ids))
    )
    feature_cols = [
        coalesce(col(name).cast("double"), lit(0.0)).alias(name)
        for name in _feature_names()
    ]
    joined = pairs.join(name_matches, _PAIR_ID_COLUMNS, "left").join(
        address_matches, _PAIR_ID_COLUMNS, "left"
    )
    return joined.select(*pairs.columns, *feature_cols)


def learn_customer_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, refit: bool = True
) -> DataFrame:
    """Predict whether each held-out pair of customer ids refers to the same person."""
    warehouse = Warehouse(spark, data_dir)
    pairs = materialize(
        pair_features(warehouse.match_labels, warehouse.customers, warehouse.addresses)
    )
    path = store_path(spark, store_dir, "customer_match_model.json")
    if refit:
        examples = pairs.filter(~col("heldOut"))
        Scorecard.fit(examples, _feature_names(), "samePerson").save(spark, path)
    probability = Scorecard.load(spark, path).probability()
    return (
        pairs.filter("heldOut")
        .select(
            "pairId", "customerIdA", "customerIdB", probability.alias("probability")
        )
        .withColumn("samePerson", col("probability") >= 0.5)
    )
