"""Test record linkage on skewed data, where many customers share a name, address or account."""

import random

from pyspark.sql.functions import spark_partition_id

from bankfolio.linkage import duplicates, sharing
from tests.tables import NON_BVI_ADDRESS, BVI_ADDRESS, collect_sorted_rows, write_tables


def spy_on_joins(monkeypatch, module) -> list:
    joins, join_blocks = [], module.join_blocks

    def record_join(*args):
        joins.append(join_blocks(*args))
        return joins[-1]

    monkeypatch.setattr(module, "join_blocks", record_join)
    return joins


def test_skewed_name_pairs_are_generated_once_and_spread_across_partitions(
    spark, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": 16})
    customer_ids = [f"C{i}" for i in range(1000)]
    joins = spy_on_joins(monkeypatch, duplicates)
    data_dir = write_tables(
        tmp_path,
        raw_customers=[(customer_id, "Ann", "Lee") for customer_id in customer_ids],
        raw_addresses=[
            ("D", customer_id, NON_BVI_ADDRESS) for customer_id in customer_ids
        ],
    )
    assert duplicates.duplicate_customer_pairs(spark, data_dir).count() == 499_500
    partition_sizes = [
        row["count"] for row in joins[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) < 520_000
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_exposure_skips_pair_generation_for_hot_account(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    joins = spy_on_joins(monkeypatch, sharing)
    other_accounts = [f"crowd{i}" for i in range(8)] * 12 + [
        f"few{i}" for i in range(80)
    ]
    holdings = {
        f"C{i:03}": {"giant", *rng.choices(other_accounts, k=3)} for i in range(300)
    }
    holdings |= {f"D{i:03}": set(rng.choices(other_accounts, k=3)) for i in range(100)}
    flagged_ids = sorted(holdings)[::2]
    data_dir = write_tables(
        tmp_path,
        raw_customers=[(customer_id, "Ann", "Lee") for customer_id in holdings],
        raw_accounts=[
            (customer_id, account, "1")
            for customer_id in holdings
            for account in holdings[customer_id]
        ],
        raw_addresses=[("D", customer_id, BVI_ADDRESS) for customer_id in flagged_ids],
    )
    partners = {
        customer_id: [p for p in flagged_ids if holdings[p] & holdings[customer_id]]
        for customer_id in sorted(holdings)[1::2]
    }
    exposure_df = sharing.joint_account_exposure(spark, data_dir, crowd_size=8)
    assert collect_sorted_rows(exposure_df.drop("sharedAccounts")) == [
        (customer_id, len(partner_ids), partner_ids[0])
        for customer_id, partner_ids in partners.items()
        if partner_ids
    ]
    join_keys = collect_sorted_rows(joins[0].select("accountId").distinct())
    assert ("crowd0",) in join_keys and ("giant",) not in join_keys
