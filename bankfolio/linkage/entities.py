"""Build one document per resolved entity by merging duplicate customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, get

from bankfolio.functions.balances import array_total
from bankfolio.linkage.duplicates import resolve_customer_entities
from bankfolio.operators.customers import (
    drop_null_customer_ids,
    get_most_frequent_names,
)
from bankfolio.operators.nesting import nest_matched_children, nest
from bankfolio.operators.records import with_parsed_address, with_typed_balance
from bankfolio.operators.sieve import split_by_bloom_filter
from bankfolio.operators.skew import (
    HotKeys,
    find_hot_keys,
    lookup_join,
    combine_row_estimates,
)
from bankfolio.schemas import ADDRESS_FIELDS
from bankfolio.sources.files import write_parquet
from bankfolio.sources.scratch import materialize, store_path
from bankfolio.sources.warehouse import Warehouse


def _remap_to_entity_ids(rows: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace customer ids found in `id_mapping` with their entity ids.

    A Bloom filter keeps most unmatched rows out of the shuffle.
    """
    candidates, unmatched = split_by_bloom_filter(
        drop_null_customer_ids(rows), id_mapping, ["customerId"]
    )
    joined = lookup_join(candidates, id_mapping, ["customerId"], "left")
    remapped = joined.withColumn("customerId", coalesce("entityId", "customerId"))
    return unmatched.union(materialize(remapped.select(*rows.columns)))


def _max_balance_per_account(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("customerId", "accountId").agg(
        F.max("balance").alias("balance")
    )


def _distinct_addresses(texts: DataFrame) -> DataFrame:
    return with_parsed_address(texts.distinct())


def entity_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write one scored document per entity, merged from all of its duplicate customer records.

    Each document uses the entity's most frequent name. Accounts are deduplicated by id, keeping the
    largest valid balance, and addresses by text. Null balances are excluded from `totalBalance`.
    """
    warehouse = Warehouse(spark, data_dir)
    members = materialize(resolve_customer_entities(spark, data_dir))

    # The entity id is its first member's customer id, so only the other members need remapping.
    key = "customerId"
    is_canonical = col("customerId") == col("entityId")
    entities = members.filter(is_canonical)
    id_mapping = members.filter(~is_canonical).select(key, "entityId")
    source_dfs = (
        warehouse.customers,
        with_typed_balance(warehouse.accounts).dropna(subset="accountId"),
        warehouse.addresses.drop("addressId").dropna(),
    )
    names, accounts, addresses = (
        _remap_to_entity_ids(df, id_mapping) for df in source_dfs
    )
    entity_members = members.select("entityId", key, "entityLinkToBVI").toDF(
        key, "memberId", "linked"
    )
    hot_names, hot_members, hot_accounts, hot_addresses = combine_row_estimates(
        *[
            find_hot_keys(df, [key])
            for df in (names, entity_members, accounts, addresses)
        ]
    )

    documents = nest_matched_children(
        get_most_frequent_names(names, hot_names),
        entity_members,
        key,
        "members",
        ["memberId", "linked"],
        hot_members,
    )
    no_hot_keys = HotKeys((key,))
    for col_name, children, hot_keys, prepare, fields in (
        (
            "accounts",
            accounts,
            hot_accounts,
            _max_balance_per_account,
            ["accountId", "balance"],
        ),
        (
            "address",
            addresses,
            hot_addresses,
            _distinct_addresses,
            ["address", *ADDRESS_FIELDS.names],
        ),
    ):
        if hot_keys:
            # Deduplicate each hot key's rows before they are shuffled to a single task.
            children = children.filter(~hot_keys.match).union(
                children.filter(hot_keys.match).distinct()
            )
        documents = nest(
            documents,
            children,
            key,
            col_name,
            entities,
            no_hot_keys,
            hot_keys,
            prepare=prepare,
            fields=fields,
        )
    merged = documents.select(
        col(key).alias("entityId"),
        col("members.memberId").alias("customerIds"),
        "forename",
        "surname",
        "accounts",
        array_total(array_compact("accounts.balance")).alias("totalBalance"),
        "address",
        get("members.linked", 0).alias("linkToBVI"),
    )
    return write_parquet(merged, store_path(spark, store_dir, "entity_documents"))
