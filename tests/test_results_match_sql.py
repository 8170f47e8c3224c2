"""Test that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bankfolio import catalog
from bankfolio.plans import steps
from bankfolio.sql_specs import sql_for
from tests.comparison import assert_matches_sql
from tests.conftest import TINY_TASKS

EXACT_JOBS = [job for job in catalog.discover_jobs().values() if sql_for(job)]
# Individual steps share operators with the end-to-end jobs, so they only need the edge-case data.
END_TO_END_JOBS = [job for job in EXACT_JOBS if job.__module__ != steps.__name__]
# Jobs that return rows for empty input, or that have data-dependent control flow.
EMPTY_INPUT_JOBS = [
    "flagged_customer_count",
    "feed_column_profile",
    "balance_reconciliation",
    "geography_rollup",
    "flag_rate_by_balance_decile",
    "merge_account_updates",
    "stream_holder_balances",
    "bvi_link_distance",
]
CASES = [
    *[("small_bank", job) for job in END_TO_END_JOBS],
    *[("odd_bank", job) for job in EXACT_JOBS],
    *[("empty_bank", catalog.discover_jobs()[name]) for name in EMPTY_INPUT_JOBS],
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since small Spark jobs spend most of their time waiting.

    `odd_bank` runs with `TINY_TASKS` so that its hot keys trigger the large-scale query plans.
    """
    tiny_tasks_session = spark.newSession()
    for name, value in TINY_TASKS.items():
        tiny_tasks_session.conf.set(name, value)

    def compare_with_sql(bank: str, job, data_dir: str) -> None:
        session = tiny_tasks_session if bank == "odd_bank" else spark
        assert_matches_sql(job(session, data_dir), sql_for(job), data_dir)

    selected_cases = [
        (test.callspec.params["bank"], test.callspec.params["job"])
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (bank, job): pool.submit(
                compare_with_sql, bank, job, request.getfixturevalue(bank)
            )
            for bank, job in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("bank", "job"), CASES)
def test_result_matches_sql(comparisons, bank, job):
    comparisons[bank, job].result()
