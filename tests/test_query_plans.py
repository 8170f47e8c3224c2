"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame

from bankfolio.deliveries.parsing import parse_feed_records
from bankfolio.operators import similarity
from bankfolio.plans import branch, feeds, scoring, steps
from bankfolio.reports.countries import top_customers_per_country
from bankfolio.schemas import ADDRESSES
from bankfolio.sources.scratch import materialize
from bankfolio.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(settings, capsys):
    """Return a function that captures a physical plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 500,
        }
    )

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_flagged_count_scans_one_nested_column_once(
    spark, small_bank, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        scoring, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    plans.append(plan_of(scoring.flagged_customer_count(spark, small_bank)))
    assert re.findall(r"ReadSchema: (\S+)", "".join(plans)) == [
        "struct<address:array<struct<country:string>>>",
        "struct<flaggedCustomers:bigint>",
    ]


def test_document_build_shuffles_each_feed_once_without_python_udfs(
    spark, small_bank, plan_of
):
    plan = plan_of(steps.scored_document_rows(spark, small_bank))
    # One shuffle per feed, plus one of just the customer IDs to filter out orphan addresses.
    assert (
        plan.count("Exchange hashpartitioning(customerId")
        == plan.count("Exchange")
        == 4
    )
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        feeds.typed_accounts,
        feeds.parse_address_table,
        feeds.parse_address_lenient,
        branch.parse_address_array,
        branch.has_address_in_country,
        branch.document_account_stats,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, small_bank, plan_of, job):
    assert not re.search("Exchange|Python", plan_of(job(spark, small_bank)))


def test_file_load_pushes_down_feed_filter(spark, small_bank, plan_of):
    plan = plan_of(
        parse_feed_records(Warehouse(spark, small_bank).delivered_files, ADDRESSES)
    )
    assert "EqualTo(feed,addresses)" in plan and "Exchange" not in plan


def test_top_customers_apply_group_limit_before_shuffle(spark, small_bank, plan_of):
    plan = plan_of(top_customers_per_country(spark, small_bank))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_one_edit_pairs_apply_group_limit_before_shuffle(
    spark, small_bank, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        similarity, "materialize", lambda df: plans.append(plan_of(df)) or df
    )
    customers_df = Warehouse(spark, small_bank).customers
    similarity.find_one_edit_pairs(
        customers_df, text=customers_df.surname, block=customers_df.forename
    )
    assert re.search(r"WindowGroupLimit .*, Partial", plans[0])


def test_account_counts_scan_only_required_feeds_and_columns(
    spark, small_bank, plan_of
):
    plan = plan_of(steps.account_counts(spark, small_bank))
    assert "raw_addresses" not in plan and "balance" not in plan
