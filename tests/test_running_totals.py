"""Test incrementally updated totals against manually calculated sums."""

import pytest
from pyspark.sql.functions import col, lit

from bankfolio.history.feed_table import FeedTable
from bankfolio.history.running_totals import RunningTotals
from bankfolio.schemas import ACCOUNT, ACCOUNTS, CHANGE, record
from tests.tables import make_change, day, create_df, collect_sorted_rows


def test_retry_after_failure_between_totals_and_record_writes_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    accounts_table = FeedTable(spark, str(tmp_path / "accounts"), ACCOUNT, ACCOUNTS.key)
    measures = {"accounts": lit(1), "money": col("balance")}
    totals = RunningTotals(spark, str(tmp_path / "totals"), accounts_table, measures)
    initial_rows = [
        ("C1", "A1", 10),
        ("C1", "A1", 10),
        ("C1", None, 5),
        ("C2", "A2", 7),
    ]
    totals.initialize(
        create_df(spark, [*initial_rows, ("C4", "A4", 1), (None, "A5", 3)], ACCOUNT)
    )

    def merge_changes(*changes: tuple) -> None:
        totals.merge(create_df(spark, list(changes), record(CHANGE, ACCOUNT)))

    def fail_write(_changes) -> None:
        raise InterruptedError

    batch = [
        make_change(1, 5, "C1", "A1", 100),
        make_change(2, 5, "C2", "A2", None, deleted=True),
        make_change(3, 6, "C3", "A3", 2**63 - 1),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(accounts_table, "store", fail_write)
        merge_changes(*batch)
    merge_changes(*batch)
    merge_changes(
        batch[0],
        make_change(4, 1, "C2", "A2", 50),
        make_change(5, 7, "C3", "A3", -(2**63)),
    )
    assert collect_sorted_rows(totals.read()) == [
        ("C1", 2, 105, day(5)),
        ("C2", 0, 0, day(5)),
        ("C3", 1, -(2**63), day(7)),
        ("C4", 1, 1, None),
    ]
