"""Test persisted tables with late, replayed and interrupted changes. All records are synthetic."""

import pytest
from pyspark.sql.functions import col, month

from bankfolio.history.addresses import AddressHistory
from bankfolio.history.documents import DocumentStore, refresh_documents
from bankfolio.history.feed_table import FeedTable
from bankfolio.history.flags import account_changes_flag_as_of, flagged_count_by_month
from bankfolio.schemas import ACCOUNTS, ADDRESSES, FEEDS
from bankfolio.sources.keyed_table import KeyedTable
from bankfolio.sources.warehouse import Warehouse
from bankfolio.sql_specs import sql_for
from tests.comparison import assert_matches_sql
from tests.tables import (
    NON_BVI_ADDRESS,
    BVI_ADDRESS,
    make_change,
    day,
    create_df,
    collect_sorted_rows,
    write_tables,
)


def test_late_change_does_not_overwrite_newer_update_or_delete(spark, tmp_path):
    table = FeedTable(spark, str(tmp_path), ACCOUNTS.schema, ACCOUNTS.key)
    initial_rows = [
        ("C1", "A1", "1"),
        ("C1", "A1", "2"),
        ("C1", "A2", "3"),
        ("C1", None, "4"),
    ]
    table.initialize(create_df(spark, initial_rows, ACCOUNTS.schema))
    on_time = [
        make_change(1, 5, "C1", "A1", "50"),
        make_change(2, 5, "C1", "A2", None, deleted=True),
    ]
    late = [
        make_change(i + 3, 2, "C1", account, "20")
        for i, account in enumerate(["A1", "A2", "A3"])
    ]
    for batch in (on_time, late, on_time):
        table.merge(create_df(spark, batch, ACCOUNTS.change_schema))
    expected = [(None, "4", None), ("A1", "50", 1), ("A3", "20", 5)]
    assert (
        collect_sorted_rows(table.current(), "accountId", "balance", "changeId")
        == expected
    )


def test_single_customer_batch_reads_and_writes_one_bucket(spark, tmp_path):
    table = FeedTable(spark, str(tmp_path), ACCOUNTS.schema, ACCOUNTS.key)
    table.initialize(
        create_df(spark, [(f"C{i}", "A1", "1") for i in range(200)], ACCOUNTS.schema)
    )
    batch_df = create_df(
        spark, [make_change(1, 5, "C7", "A2", "50")], ACCOUNTS.change_schema
    )
    (target,) = table.replaced_by(batch_df).inputFiles()
    other_files = [
        file for file in tmp_path.rglob("*.parquet") if not target.endswith(str(file))
    ]
    assert len(other_files) == 7
    for file in other_files:
        file.write_text("made unreadable for the test")
    table.merge(batch_df)
    merged_df = table.read(around=batch_df).filter("customerId = 'C7'")
    assert collect_sorted_rows(merged_df, "accountId", "balance") == [
        ("A1", "1"),
        ("A2", "50"),
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 9


def test_late_change_corrects_stored_validity_periods(spark, tmp_path):
    history = AddressHistory(spark, str(tmp_path))
    history.initialize(create_df(spark, [("D1", "C1", "first")], ADDRESSES.schema))

    def merge_and_get_periods(*changes: tuple) -> list[tuple]:
        history.merge(create_df(spark, list(changes), ADDRESSES.change_schema))
        return collect_sorted_rows(history.read(), "validFrom", "validTo", "address")

    deletion = make_change(1, 9, "D1", "C1", None, deleted=True)
    late = make_change(2, 4, "D1", "C1", "second", logged=20)
    assert merge_and_get_periods(deletion) == [(None, day(9), "first")]
    corrected = [(None, day(4), "first"), (day(4), day(9), "second")]
    assert (
        merge_and_get_periods(late)
        == merge_and_get_periods(deletion, late)
        == corrected
    )


def test_refresh_rebuilds_only_changed_customers_and_recovers_from_interruption(
    spark, odd_bank, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, odd_bank)
    feeds = {feed: warehouse.feed(feed) for feed in FEEDS}
    change_logs = {feed: warehouse.changes(feed) for feed in FEEDS}
    is_delayed = (col("customerId") == "C2") & (col("changeId") % 2 == 0)
    store = DocumentStore(spark, str(tmp_path))
    store.initialize(feeds)
    assert (
        store.refresh(
            {feed: log.filter(~is_delayed) for feed, log in change_logs.items()}
        )
        > 1
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        store.refresh(change_logs)
    assert [store.refresh(change_logs) for _ in range(2)] == [1, 0]
    assert_matches_sql(store.read(), sql_for(refresh_documents), odd_bank)


@pytest.mark.parametrize(
    ("copies", "opened", "reopen"), [(2, 1, False), (2, 40, True), (40, 1, False)]
)
def test_refresh_handles_hot_null_and_duplicate_keys(
    spark, tiny_tasks, tmp_path, copies, opened, reopen
):
    """C1 has `copies` rows, C2 has `opened` new accounts, and new C3 matches a hot orphan key."""
    data_dir = write_tables(
        tmp_path / "bank",
        raw_customers=[("C1", "Ann", None)] * copies
        + [(None, "", "")] * 40
        + [("C2", "Bo", "")],
        raw_accounts=[
            (customer_id, account_id, "5")
            for customer_id, repeats in (
                ("C1", 2),
                ("C3", 40),
                ("nobody", 40),
                (None, 40),
            )
            for account_id in ["A1", "A2", None] * repeats
        ],
        raw_addresses=[
            ("D1", "C1", None),
            ("D2", "C3", BVI_ADDRESS),
            *[("D3", None, NON_BVI_ADDRESS)] * 40,
        ],
        customer_updates=[make_change(1, 1, "C3", "Cy", "Ray")] * 2,
        account_updates=[
            make_change(0, 1, "C3", "A1", None),
            *[make_change(i + 1, 1, "C2", f"A{i}", "7") for i in range(opened)],
        ],
        address_updates=[make_change(1, 1, "D4", "C1", "")],
    )
    warehouse = Warehouse(spark, data_dir)
    store_dir = str(tmp_path / "store")
    store = DocumentStore(spark, store_dir)
    store.initialize({feed: warehouse.feed(feed) for feed in FEEDS})
    if reopen:
        store = DocumentStore(spark, store_dir)
    assert store.refresh({feed: warehouse.changes(feed) for feed in FEEDS}) == 3
    assert_matches_sql(store.read(), sql_for(refresh_documents), data_dir)


def test_point_in_time_flag_handles_overlapping_address_periods(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_customers=[("C1", "Ann", "Lee")],
        raw_addresses=[("D1", "C1", BVI_ADDRESS)],
        address_updates=[
            make_change(1, 10, "D2", "C1", BVI_ADDRESS),
            make_change(2, 20, "D1", "C1", NON_BVI_ADDRESS),
            make_change(3, 40, "D2", "C1", None, deleted=True),
            make_change(4, 100, "D1", "C1", BVI_ADDRESS),
        ],
        account_updates=[
            make_change(i, i, "C1", "A1", "5") for i in (0, 30, 40, 99, 100)
        ],
    )
    flags = collect_sorted_rows(
        account_changes_flag_as_of(spark, data_dir), "changeId", "linkToBVI"
    )
    assert flags == [(0, True), (30, True), (40, False), (99, False), (100, True)]
    months = collect_sorted_rows(
        flagged_count_by_month(spark, data_dir).withColumn("month", month("month"))
    )
    assert months == [(1, 1, 0, 0), (2, 0, 0, 1), (4, 1, 1, 0)]
