"""Test shuffle volume, scans and task size on tables that are large for the configured limits.

All records are synthetic.
"""

import random

import pytest
from pyspark.sql.functions import col, when

from bankfolio.history.documents import DocumentStore, refresh_documents
from bankfolio.linkage import entities
from bankfolio.linkage.ties import find_shared_links
from bankfolio.operators import sieve
from bankfolio.plans import rollup
from bankfolio.plans.branch import merge_branch_documents
from bankfolio.plans.full_run import RunPaths, run_stages, build_stage_report
from bankfolio.plans.options import JobOptions
from bankfolio.quality.feeds import duplicate_id_report
from bankfolio.reports.balances import holder_balance_concentration
from bankfolio.schemas import ADDRESSES, FEEDS
from bankfolio.session import GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from bankfolio.sources.files import write_csv
from bankfolio.sources.scratch import materialize
from bankfolio.sources.warehouse import Warehouse
from bankfolio.sql_specs import sql_for
from bankfolio.streaming import summaries
from tests.comparison import assert_matches_sql
from tests.tables import BVI_ADDRESS, make_change, collect_sorted_rows, write_tables
from tests.work import Stage, recorded_stages, rows_per_task

CUSTOMERS = 4000
FEED_ROWS = 3 * CUSTOMERS + 1500
TASK_ROWS = 500
ROAD_BYTES = 1000


@pytest.fixture(autouse=True)
def two_partitions(settings):
    settings(
        {
            # A lower limit would make the hot-key detection sample a large table itself.
            GROUP_ROWS_SETTING: 1000,
            TASK_ROWS_SETTING: TASK_ROWS,
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="module")
def bank(tmp_path_factory) -> str:
    """Write tables whose long, random road names dominate shuffle size. C0 is a hot key."""
    rng, indices = random.Random(4), range(CUSTOMERS)
    roads = [rng.randbytes(ROAD_BYTES // 2).hex() for _ in indices]
    return write_tables(
        tmp_path_factory.mktemp("large_bank"),
        raw_customers=[(f"C{i}", "Ann", f"Lee{i}") for i in indices],
        raw_accounts=[
            *[(f"C{i}", f"A{i}", str(i)) for i in indices],
            *[("C0", f"A{i}", str(i % 7)) for i in range(1500)],
        ],
        raw_addresses=[
            (f"D{i}", f"C{i}", f"1, {roads[i]}, Leeds, England") for i in indices
        ],
        customer_updates=[make_change(1, 1, "C1", None, None, deleted=True)],
        account_updates=[
            make_change(1, 1, "C2", "A2", "9"),
            make_change(2, 1, "unknown", "A3", "9"),
        ],
        address_updates=[make_change(1, 1, "D3", "C3", BVI_ADDRESS)],
    )


def run_and_verify(job, spark, data_dir: str) -> list[Stage]:
    """Run a job, assert that its result matches its SQL spec, and return its stage metrics."""
    with recorded_stages(spark) as stages:
        result_df = materialize(job(spark, data_dir))
    assert_matches_sql(result_df, sql_for(job), data_dir)
    return stages


def test_building_and_refreshing_documents_shuffles_unchanged_addresses_once(
    spark, bank
):
    stages = run_and_verify(refresh_documents, spark, bank)
    assert sum(stage.bytes_sent for stage in stages) < 1.5 * CUSTOMERS * ROAD_BYTES
    assert rows_per_task(stages) < 2 * TASK_ROWS


def test_refresh_does_not_resample_feeds(spark, bank, tmp_path, settings):
    # With a single bucket, each pass of the refresh scans an entire feed.
    settings({"spark.sql.shuffle.partitions": 1})
    warehouse = Warehouse(spark, bank)
    store = DocumentStore(spark, str(tmp_path))
    store.initialize({feed: warehouse.feed(feed) for feed in FEEDS})
    with recorded_stages(spark) as stages:
        store.refresh({feed: warehouse.changes(feed) for feed in FEEDS})
    assert_matches_sql(store.read(), sql_for(refresh_documents), bank)
    assert sum(stage.rows_scanned for stage in stages) < 1.1 * FEED_ROWS


def test_refresh_is_correct_despite_filter_false_positives(
    spark, odd_bank, monkeypatch
):
    monkeypatch.setattr(sieve, "_FILTER_WORDS", 1)
    run_and_verify(refresh_documents, spark, odd_bank)


def test_merging_branch_documents_runs_no_extra_join_for_sampling(
    spark, bank, settings
):
    settings({GROUP_ROWS_SETTING: FEED_ROWS})
    stages = run_and_verify(merge_branch_documents, spark, bank)
    # Allow two scans of the feeds and one of the materialized result.
    assert sum(stage.rows_scanned for stage in stages) <= 2 * FEED_ROWS + CUSTOMERS


def test_merging_branch_documents_handles_hot_null_and_duplicate_keys(
    spark, tiny_tasks, tmp_path
):
    holders = [
        (holder, i) for holder in ("C1", "branch", "nobody", None) for i in range(40)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_customers=[("C1", "Ann", None), ("C2", "", ""), (None, "Bo", "Kay")] * 2,
        raw_accounts=[
            (holder, f"A{i}" if i else None, str(i)) for holder, i in holders
        ],
        raw_addresses=[
            ("D1", holder, BVI_ADDRESS if i else None) for holder, i in holders
        ],
        branch_documents=[
            (1, "branch", None, "Ray", [None, ("C1", "A1", None)], None),
            (2, None, "Cy", "Fox", [("C2", "A2", 5)], []),
        ],
    )
    run_and_verify(merge_branch_documents, spark, data_dir)


def test_duplicate_id_report_has_bounded_task_size(spark, bank):
    # A single task may process its partition of each of the three feeds in turn.
    assert (
        rows_per_task(run_and_verify(duplicate_id_report, spark, bank)) <= 3 * TASK_ROWS
    )


def test_flag_aggregation_has_bounded_task_and_shuffle_size(spark, bank, tmp_path):
    warehouse = Warehouse(spark, bank)
    state_dir = str(tmp_path)
    totals = summaries._address_totals(spark, state_dir)
    with recorded_stages(spark) as init_stages:
        totals.initialize(warehouse.addresses, warehouse.customers)
    with recorded_stages(spark) as batch_stages:
        totals.merge(warehouse.changes(ADDRESSES))
        flags_df = materialize(summaries.read_customer_flags(spark, state_dir))
    assert_matches_sql(flags_df, sql_for(summaries.stream_customer_flags), bank)
    assert (
        rows_per_task([max(init_stages, key=lambda stage: stage.rows_received)])
        <= TASK_ROWS
    )
    assert sum(stage.rows_sent for stage in batch_stages) < TASK_ROWS


@pytest.mark.parametrize("holders", [1, 200])
def test_balance_sort_has_bounded_task_size(spark, tmp_path, holders):
    accounts = [(f"C{i % holders}", f"A{i}", str(i % 997 - 100)) for i in range(8000)]
    data_dir = write_tables(tmp_path, raw_accounts=accounts)
    assert (
        rows_per_task(run_and_verify(holder_balance_concentration, spark, data_dir))
        <= TASK_ROWS
    )


def test_rollup_stages_size_bounded_csv_files_as_parquet(
    spark, bank, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, bank)
    original_build_rollup = rollup.build_rollup
    input_files = []

    def build_rollup_spy(*feeds):
        input_files.extend(file for feed in feeds for file in feed.inputFiles())
        return original_build_rollup(*feeds)

    monkeypatch.setattr(rollup, "build_rollup", build_rollup_spy)
    paths = [str(tmp_path / name) for name in ("customers", "accounts", "rollup")]
    write_csv(warehouse.customers, paths[0])
    write_csv(warehouse.accounts, paths[1])
    with recorded_stages(spark) as stages:
        rollup_df = rollup.run_rollup(spark, *paths, JobOptions(verbatim_csv=True))
    assert_matches_sql(
        rollup.with_bigint_account_count(rollup_df),
        sql_for(rollup.customer_accounts),
        bank,
    )
    assert {file.rpartition(".")[2] for file in input_files} == {"parquet"}
    assert len(list(tmp_path.glob("customers/*.csv"))) == CUSTOMERS // TASK_ROWS
    assert rows_per_task(stages) < 2 * TASK_ROWS


def test_full_run_does_not_rescan_outputs_for_row_counts(
    spark, bank, tmp_path, settings
):
    settings({GROUP_ROWS_SETTING: FEED_ROWS})
    feed_paths = [Warehouse(spark, bank).path(feed.table) for feed in FEEDS]
    paths = RunPaths(*feed_paths, str(tmp_path / "rollup"), str(tmp_path / "documents"))
    with recorded_stages(spark) as stages:
        run_stages(spark, paths)
    assert collect_sorted_rows(build_stage_report(spark, paths))[-1] == (
        "scoring",
        CUSTOMERS,
        5500,
        CUSTOMERS,
        0,
    )
    # Allow two scans of the feeds, three of the rollup and one of the documents, plus file listings.
    assert sum(stage.rows_scanned for stage in stages) < 2 * FEED_ROWS + 4.5 * CUSTOMERS


def test_merging_entities_shuffles_each_address_once(spark, bank, monkeypatch):
    members_df = materialize(entities.resolve_customer_entities(spark, bank))
    monkeypatch.setattr(entities, "resolve_customer_entities", lambda *_: members_df)
    stages = run_and_verify(entities.entity_documents, spark, bank)
    assert sum(stage.bytes_sent for stage in stages) < 1.5 * CUSTOMERS * ROAD_BYTES


def test_hot_link_key_requires_no_extra_feed_scan(spark, settings):
    settings({GROUP_ROWS_SETTING: 100})
    customers_df = spark.range(200).select(col("id").cast("string").alias("customerId"))
    link_key = when(col("id") < 150, -1).otherwise(col("id")).alias("place")
    df = spark.range(CUSTOMERS).select(
        col("id").cast("string").alias("customerId"), link_key
    )
    feed_df = materialize(df)
    with recorded_stages(spark) as stages:
        assert find_shared_links(feed_df, col("place"), customers_df).count() == 150
    # One scan draws the sample and another finds the duplicate keys.
    assert sum(stage.rows_scanned for stage in stages) < 3 * CUSTOMERS
