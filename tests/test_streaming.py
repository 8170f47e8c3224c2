"""Test the streaming jobs across multiple micro-batches, including checkpoint recovery."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bankfolio.deliveries.loading import load_address_files
from bankfolio.schemas import ACCOUNTS, ADDRESSES
from bankfolio.sources.warehouse import Warehouse
from bankfolio.sql_specs import sql_for
from bankfolio.streaming import alerts, ingest, summaries
from bankfolio.streaming.running import append_to
from tests.comparison import assert_matches_sql
from tests.tables import (
    BVI_ADDRESS,
    append_rows,
    make_change,
    day,
    collect_sorted_rows,
    write_tables,
)

STREAMED_TABLES = {
    ingest.stream_file_ingest: ["feed_files"],
    alerts.stream_bvi_alerts: ["address_updates"],
    alerts.stream_changes_after_bvi_address: ["address_updates", "account_updates"],
    summaries.stream_holder_balances: ["account_updates"],
    summaries.stream_customer_flags: ["address_updates"],
    summaries.stream_daily_country_counts: ["address_updates"],
}


def deliveries(data_dir: str, table: str) -> list[list[tuple]]:
    """Split a table into three batches in arrival order; consecutive change log batches overlap."""
    is_change_log = table.endswith("_updates")
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    sorted_records = arrow_table.sort_by(
        "logged_at" if is_change_log else "received_at"
    ).to_pylist()
    rows = [tuple(row.values()) for row in sorted_records]
    batch_size = len(rows) // 3
    overlap = 25 if is_change_log else 0
    return [
        rows[:batch_size],
        rows[batch_size - overlap : 2 * batch_size],
        rows[2 * batch_size - overlap :],
    ]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a failure just after the batch was written."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_restart_with_replayed_batch_does_not_lose_or_duplicate_rows(
    spark, odd_bank, tmp_path, job
):
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "store"
    batches = {table: deliveries(odd_bank, table) for table in STREAMED_TABLES[job]}
    shutil.copytree(
        odd_bank,
        data_dir,
        ignore=shutil.ignore_patterns(*[f"{name}.*" for name in batches]),
    )

    for table, (first_batch, *_) in batches.items():
        append_rows(data_dir, table, first_batch)
    job(spark, data_dir, str(output_dir), files_per_batch=1)
    delete_last_commit(output_dir)

    for table, (_, *remaining_batches) in batches.items():
        for rows in remaining_batches:
            append_rows(data_dir, table, rows)
    assert_matches_sql(
        job(spark, data_dir, str(output_dir), files_per_batch=1), sql_for(job), odd_bank
    )


def test_stream_join_accepts_either_side_30_days_late_then_evicts_state(
    spark, tmp_path
):
    batches = [
        (
            [make_change(1, 10, "D1", "C1", BVI_ADDRESS)],
            [make_change(1, 13, "C2", "A2", "5")],
        ),
        (
            [make_change(2, 40, "D9", "C8", BVI_ADDRESS)],
            [make_change(2, 40, "C9", "A9", "5")],
        ),
        (
            [make_change(3, 40, "D9", "C8", BVI_ADDRESS)],
            [make_change(3, 40, "C9", "A9", "5")],
        ),
        (
            [make_change(4, 10, "D2", "C2", BVI_ADDRESS, logged=40)],
            [make_change(4, 10, "C1", "A1", "5", logged=40)],
        ),
        (
            [make_change(5, 200, "D9", "C8", BVI_ADDRESS)],
            [make_change(5, 200, "C9", "A9", "5")],
        ),
    ]
    for address_changes, account_changes in batches:
        append_rows(tmp_path, ADDRESSES.change_table, address_changes)
        append_rows(tmp_path, ACCOUNTS.change_table, account_changes)
    warehouse = Warehouse(spark, str(tmp_path))
    matches_df = alerts.changes_after_bvi_address(
        warehouse.change_stream(ADDRESSES, 1), warehouse.change_stream(ACCOUNTS, 1)
    )
    query = (
        append_to(matches_df, str(tmp_path), "matches")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    output_df = spark.read.parquet(str(tmp_path / "matches"))
    assert collect_sorted_rows(output_df, "customerId", "gapSeconds") == [
        ("C1", 0),
        ("C2", 72 * 3600),
    ]
    state_sizes = [
        [op.numRowsTotal for op in progress.stateOperators]
        for progress in query.recentProgress
    ]
    assert state_sizes[-1] == state_sizes[0] < state_sizes[3]


@pytest.mark.parametrize("resumed", [True, False])
def test_future_dated_changes_join_without_dropping_other_matches(
    spark, tmp_path, resumed
):
    batches = [
        (
            make_change(1, 60, "D1", "C1", BVI_ADDRESS, logged=1),
            make_change(1, 60, "C9", "A9", "5", logged=1),
        ),
        (
            make_change(2, 2, "D2", "C2", BVI_ADDRESS),
            make_change(2, 3, "C2", "A2", "5"),
        ),
        (
            make_change(3, 50, "D3", "C3", BVI_ADDRESS),
            make_change(3, 50, "C8", "A8", "5"),
        ),
        (
            make_change(4, 59, "D4", "C9", BVI_ADDRESS),
            make_change(4, 62, "C1", "A1", "5"),
        ),
    ]
    for batch in batches:
        for feed, row in zip((ADDRESSES, ACCOUNTS), batch):
            append_rows(tmp_path, feed.change_table, [row])
        if resumed or batch == batches[-1]:
            matches_df = alerts.stream_changes_after_bvi_address(
                spark, str(tmp_path), str(tmp_path)
            )
    assert collect_sorted_rows(matches_df, "addressChangeId", "accountChangeId") == [
        (1, 4),
        (2, 2),
        (4, 1),
    ]


def test_stream_ingest_deduplicates_by_content_but_batch_load_does_not(spark, tmp_path):
    # Synthetic files: one has a line truncated inside a quoted field, one has an invalid header.
    loadable_csv = f'address,customerId,addressId\n"{BVI_ADDRESS}",C1,D1\n"1, Cut'
    contents = [loadable_csv, loadable_csv, "address\nlost"]
    files = [
        (i, "addresses", f"{i}.csv", day(i), text) for i, text in enumerate(contents)
    ]
    data_dir = write_tables(tmp_path, feed_files=files)

    def read_output(table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / table)), "fileId", *columns
        )

    ingest.stream_file_ingest(spark, data_dir, str(tmp_path))
    assert read_output("file_ingest/addresses", "addressId", "number") == [(0, "D1", 1)]
    assert read_output("file_ingest/rejected_files", "content") == [
        (2, "address\nlost")
    ]
    assert read_output("file_ingest/rejected_lines", "lineText") == [
        (0, '"1, Cut'),
        (2, "lost"),
    ]

    assert collect_sorted_rows(
        load_address_files(spark, data_dir, str(tmp_path)), "fileId"
    ) == [(0,), (1,)]
    assert read_output("delivered_addresses/rejected_files", "status") == [
        (2, "bad_header")
    ]
    assert read_output("delivered_addresses/rejected_lines", "lineNumber") == [
        (0, 3),
        (1, 3),
        (2, 2),
    ]
