"""Fuzzy matching to detect duplicate customers and address typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    regexp_replace,
    when,
)

from bankfolio.linkage.networks import group_customers
from bankfolio.linkage.residents import find_residents
from bankfolio.operators.blocks import (
    block_count,
    assign_block,
    explode_blocks,
    join_blocks,
)
from bankfolio.operators.customers import with_address_key
from bankfolio.operators.similarity import find_one_edit_pairs
from bankfolio.operators.skew import with_group_totals
from bankfolio.sources.scratch import materialize
from bankfolio.sources.warehouse import Warehouse

_ADDRESS_NAME_KEY = ["addressKey", "name"]


def _residents_with_name_counts(warehouse: Warehouse) -> DataFrame:
    """Return residents with the count (`bearers`) and min id (`firstId`) per address and name."""
    totals = {"bearers": count("*"), "firstId": F.min("customerId")}
    residents = find_residents(warehouse.customers, warehouse.addresses)
    return materialize(with_group_totals(residents, _ADDRESS_NAME_KEY, totals))


def _deduplicate_residents(residents: DataFrame) -> DataFrame:
    """Keep the canonical resident (smallest customer id) for each address and name."""
    return residents.filter(col("customerId") == col("firstId"))


def _similar_name_pairs(canonical: DataFrame) -> DataFrame:
    """Return (`addressKey`, `nameA`, `nameB`) for names at one address with edit distance 1."""
    pairs = find_one_edit_pairs(canonical, text=col("name"), block=col("addressKey"))
    return pairs.toDF("addressKey", "nameA", "nameB")


def _select_pair_side(residents: DataFrame, side: str, *columns: str) -> DataFrame:
    suffixed_cols = [col(column).alias(column + side) for column in ("name", *columns)]
    return residents.select("addressKey", *suffixed_cols)


def _join_pair_column(
    name_pairs: DataFrame, canonical: DataFrame, column: str
) -> DataFrame:
    """Add `column` from the canonical resident for each name in the pair, suffixed with A or B."""
    for side in "AB":
        side_residents = _select_pair_side(canonical, side, column)
        name_pairs = name_pairs.join(side_residents, ["addressKey", f"name{side}"])
    return name_pairs


def _expand_to_customer_pairs(name_pairs: DataFrame, residents: DataFrame) -> DataFrame:
    """Expand each name pair into its unique resident pairs, adding `customerIdA` and `customerIdB`.

    Residents sharing a name are hashed into blocks, and block pairs are distributed across tasks.
    """
    num_blocks = block_count("bearers")
    residents = residents.withColumns(
        {"blocks": num_blocks, "block": assign_block("customerId", num_blocks)}
    )
    block_a = col("blockA")
    block_b = col("blockB")
    names_differ = col("nameA") != col("nameB")
    # Order each block pair by parity to distribute the pairs evenly across blocks.
    is_ordered = (block_a == block_b) | (
        (block_a < block_b) == ((block_a + block_b) % 2 == 0)
    )
    side_a = (
        _join_pair_column(name_pairs, _deduplicate_residents(residents), "blocks")
        .withColumn("blockA", explode_blocks(col("blocksA")))
        .join(
            _select_pair_side(residents, "A", "block", "customerId"),
            ["addressKey", "nameA", "blockA"],
        )
        .withColumn("blockB", explode_blocks(col("blocksB")))
        .filter(names_differ | is_ordered)
    )
    side_b = _select_pair_side(residents, "B", "block", "customerId")
    id_a = col("customerIdA")
    id_b = col("customerIdB")
    return join_blocks(side_a, side_b, ["addressKey", "nameB", "blockB"]).filter(
        when(names_differ | (block_a != block_b), id_a != id_b).otherwise(id_a < id_b)
    )


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers who share an address and whose names are within edit distance 1.

    These are likely duplicate registrations. Names are trimmed and upper-cased before comparison,
    and `customerIdA` is the smaller id.
    """
    residents = _residents_with_name_counts(Warehouse(spark, data_dir))
    canonical = _deduplicate_residents(residents)
    exact_matches = canonical.filter(col("bearers") > 1).select(
        *_ADDRESS_NAME_KEY, "name", lit(0)
    )
    name_pairs = (
        _similar_name_pairs(canonical)
        .withColumn("distance", lit(1))
        .union(exact_matches)
    )
    id_cols = ("customerIdA", "customerIdB")
    # A matching customer pair appears at every address the two customers share.
    return (
        _expand_to_customer_pairs(name_pairs, residents)
        .groupBy(
            least(*id_cols).alias(id_cols[0]), greatest(*id_cols).alias(id_cols[1])
        )
        .agg(
            F.min("distance").alias("distance"),
            count_distinct("addressKey").alias("sharedAddresses"),
        )
    )


def resolve_customer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate registrations into entities and propagate the BVI flag across their ids.

    Each resident is linked to the canonical resident for their address and name, and only canonical
    residents are linked across similar names. This gives the same connected components as linking
    every matching pair, with far fewer edges.
    """
    warehouse = Warehouse(spark, data_dir)
    residents = _residents_with_name_counts(warehouse)
    canonical = _deduplicate_residents(residents)
    exact_matches = residents.select("customerId", "firstId").filter(
        "customerId != firstId"
    )
    fuzzy_matches = _join_pair_column(
        _similar_name_pairs(canonical), canonical, "customerId"
    )
    edges = exact_matches.union(fuzzy_matches.select("customerIdA", "customerIdB"))
    return group_customers(warehouse, edges.toDF("node", "neighbour")).select(
        "customerId",
        col("groupId").alias("entityId"),
        col("groupSize").alias("entitySize"),
        (col("flaggedMembers") > 0).alias("entityLinkToBVI"),
    )


def address_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of address keys with edit distance 1 and identical digits.

    These are likely the same address with a typo. Neighbouring house numbers never match.
    """
    addresses = with_address_key(Warehouse(spark, data_dir).addresses)
    key_counts = materialize(addresses.groupBy("addressKey").count())
    digits = regexp_replace("addressKey", "[^0-9]+", "")
    pairs = find_one_edit_pairs(key_counts, text=col("addressKey"), block=digits)
    return (
        pairs.toDF("digits", "keyA", "keyB")
        .join(key_counts.toDF("keyA", "rowsA"), "keyA")
        .join(key_counts.toDF("keyB", "rowsB"), "keyB")
        .select("keyA", "keyB", "rowsA", "rowsB")
    )
