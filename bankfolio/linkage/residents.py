"""Find the customer names at each shared address, as input to duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct

from bankfolio.functions.addresses import address_key
from bankfolio.functions.text import folded, null_if_empty
from bankfolio.linkage.ties import find_shared_links
from bankfolio.operators.customers import customer_ids, filter_known_customers
from bankfolio.operators.similarity import find_one_edit_pairs
from bankfolio.operators.skew import lookup_join
from bankfolio.sources.scratch import materialize


def _distinct_names(customers: DataFrame) -> DataFrame:
    """Return distinct (`customerId`, `name`) pairs, skipping rows missing a forename or surname."""
    forename, surname = (
        null_if_empty(folded(col(part))) for part in ("forename", "surname")
    )
    full_name = concat(forename, lit(" "), surname)
    return customers.select("customerId", full_name.alias("name")).dropna().distinct()


def _high_frequency_ids(df: DataFrame, threshold: int) -> DataFrame:
    return (
        df.groupBy("customerId").count().filter(col("count") > threshold).drop("count")
    )


def _closest_names(owner_names: DataFrame, candidate_names: DataFrame) -> DataFrame:
    """Return the closest (`ownName`, `name`) pair within one edit per (`ownerId`, `customerId`)."""
    join_keys = ["ownerId", "name"]
    all_names = materialize(
        owner_names.union(candidate_names.select(*join_keys)).distinct()
    )
    pairs = materialize(
        find_one_edit_pairs(all_names, text=col("name"), block=col("ownerId"))
    )
    name_matches = (
        owner_names.select("ownerId", col("name").alias("ownName"), "name")
        .union(pairs)
        .union(pairs.select("block", "textB", "textA"))
        .join(owner_names.toDF("ownerId", "ownName"), ["ownerId", "ownName"], "semi")
    )
    best_match = F.min(struct(col("ownName") != col("name"), "ownName", "name"))
    return (
        lookup_join(candidate_names, name_matches, join_keys)
        .groupBy("ownerId", "customerId")
        .agg(best_match.alias("closest"))
        .select("ownerId", "customerId", "closest.ownName", "closest.name")
    )


def _matched_residents(
    addresses: DataFrame, names: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return `owners` and the customers at their addresses with each pair's best-matching names."""
    owner_addresses = filter_known_customers(addresses, owners).withColumnRenamed(
        "customerId", "ownerId"
    )
    co_residents = materialize(
        lookup_join(addresses, owner_addresses, ["addressKey"]).filter(
            col("ownerId") != col("customerId")
        )
    )
    best_matches = _closest_names(
        filter_known_customers(names, owners).toDF("ownerId", "name"),
        materialize(
            co_residents.drop("addressKey").distinct().join(names, "customerId")
        ),
    )
    matched_pair = array(
        struct(col("ownerId").alias("customerId"), col("ownName").alias("name")),
        struct("customerId", "name"),
    )
    return co_residents.join(best_matches, ["ownerId", "customerId"]).select(
        "addressKey", inline(matched_pair)
    )


def find_residents(
    customers: DataFrame, addresses: DataFrame, threshold: int = 32
) -> DataFrame:
    """Return the distinct (`customerId`, `addressKey`, `name`) rows needed to find all matches.

    Each customer gets the cross product of their names and shared addresses. That would explode for
    a placeholder id with more than `threshold` of both, so its names are instead matched against
    all its co-residents' names at once, and it is emitted only at addresses with a match.
    """
    links = find_shared_links(
        addresses, address_key(col("address")), customer_ids(customers)
    )
    shared_addresses = materialize(links.withColumnRenamed("tie", "addressKey"))
    names = _distinct_names(customers)
    high_fanout_ids = _high_frequency_ids(shared_addresses, threshold)
    placeholder_ids = high_fanout_ids.join(
        _high_frequency_ids(names, threshold), "customerId"
    )
    if high_fanout_ids.isEmpty() or placeholder_ids.isEmpty():
        return materialize(lookup_join(shared_addresses, names, ["customerId"]))
    placeholder_ids = materialize(placeholder_ids)
    regular = lookup_join(
        shared_addresses.join(placeholder_ids, "customerId", "anti"),
        names,
        ["customerId"],
    )
    matched = _matched_residents(shared_addresses, materialize(names), placeholder_ids)
    return materialize(regular.unionByName(matched).distinct())
