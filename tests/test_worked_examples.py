"""Test the reports against manually calculated results for five synthetic customers.

A is flagged. A and B share an address and have similar names. A and D jointly hold account X1, and
B and C jointly hold X3. E has no accounts or addresses. The total balances for A to E are 120, 50,
50, 70 and 0.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bankfolio import catalog
from bankfolio.functions.addresses import BVI
from tests.tables import (
    NON_BVI_ADDRESS,
    BVI_ADDRESS,
    make_change,
    day,
    collect_sorted_rows,
    write_tables,
)

UK = "United Kingdom"
ABBREVIATED_ADDRESS = "5, Dock Lane, Leeds, BVI"
MISTYPED_ADDRESS = "12, Elm Road, Leeds, United Kingdon"
HOME_KEY = "12ELMROADLEEDSUNITEDKINGDOM"
FILES = [
    ("customers", "surname,customerId,forename\nLee,A,Ann\n"),
    ("accounts", "customerId,accountId,balance\nA,X1,5"),
    ("accounts", "customerId,accountId,balance\nA,X1,5"),
    (
        "addresses",
        f'addressId,customerId,address\nR1,A,"{BVI_ADDRESS}"\nR2,A,"cut\nR3,B',
    ),
    ("addresses", "\n"),
    ("addresses", "address\nlost"),
]
TABLES = {
    "raw_customers": [
        *[
            ("A", "Ann", "Lee"),
            ("A", "Ann", "Lee"),
            ("B", "Anne", "Lee"),
            ("C", "Cy", "Kay"),
        ],
        *[("D", "Di", "Roe"), ("E", "Ed", "Fox"), (None, "", "Fox")],
    ],
    "raw_accounts": [
        *[("A", "X1", "100"), ("A", "X2", "20"), ("B", "X3", "50"), ("C", "X3", "50")],
        *[("C", "X4", "bad"), ("D", "X1", "100"), ("D", "X5", "-30")],
        *[(" a", "X6", "7"), (None, "X7", "1")],
    ],
    "raw_addresses": [
        *[
            ("R1", "A", BVI_ADDRESS),
            ("R2", "A", NON_BVI_ADDRESS),
            ("R3", "B", NON_BVI_ADDRESS),
        ],
        *[
            ("R4", "C", ABBREVIATED_ADDRESS),
            ("R5", "D", MISTYPED_ADDRESS),
            ("R5", "Z", "unknown"),
        ],
    ],
    "country_spellings": [(BVI.upper(), BVI), ("BVI", BVI), (UK.upper(), UK)],
    "risk_countries": [(BVI, 90)],
    "review_labels": [
        (customer, customer != "B", customer == "C") for customer in "ABCQ"
    ],
    "branch_documents": [
        (1, "A", "Ann", "Lee", [("A", "X1", 1), None, ("B", "X1", 2)], None),
        (2, "A", "Ann", "Lee", [], []),
        (3, "B", "Anne", "Lee", [("B", "X3", 50)], []),
    ],
    "customer_updates": [
        make_change(1, 1, "F", "Flo", "Day"),
        make_change(2, 1, "E", None, None, deleted=True),
    ],
    "account_updates": [
        make_change(1, 2, "B", "X3", "60"),
        make_change(2, 2, "C", "X3", "50"),
    ],
    "address_updates": [
        make_change(1, 10, "R6", "D", BVI_ADDRESS),
        make_change(2, 20, "R6", "D", None, deleted=True),
        make_change(3, 30, "R1", "A", None, deleted=True),
    ],
    "feed_files": [
        (i, feed, "f.csv", day(i), text) for i, (feed, text) in enumerate(FILES)
    ],
}
PLACES = [
    (BVI.upper(), "ROAD TOWN", "QUAY STREET", 1),
    ("BVI", "LEEDS", "DOCK LANE", 1),
    ("UNITED KINGDOM", "LEEDS", "ELM ROAD", 2),
    ("UNITED KINGDON", "LEEDS", "ELM ROAD", 1),
]
ARGUMENTS = {"risk_propagation": {"iterations": 1}}
EXPECTED = {
    "bvi_link_steps": [
        ("B", 1, "A", "A", f"address:{HOME_KEY}"),
        ("C", 2, "A", "B", "account:X3"),
        ("D", 1, "A", "A", "account:X1"),
    ],
    "flag_periods": [("A", None, day(30)), ("D", day(10), day(20))],
    "bvi_link_distance": [
        *[("A", 0, "A"), ("B", 1, "A"), ("C", 2, "A"), ("D", 1, "A")],
        ("E", None, None),
    ],
    "customer_networks": [
        *[(member, "A", 4, 1) for member in "ABCD"],
        ("E", "E", 1, 0),
    ],
    "resolve_customer_entities": [
        *[(member, "A", 2, True) for member in "AB"],
        *[(singleton, singleton, 1, False) for singleton in "CDE"],
    ],
    "entity_documents": [
        (
            *(
                "A",
                ["A", "B"],
                "Ann",
                "Lee",
                [("X1", 100), ("X2", 20), ("X3", 50)],
                170,
            ),
            [
                (BVI_ADDRESS, 1, "Quay Street", "Road Town", BVI),
                (NON_BVI_ADDRESS, 12, "Elm Road", "Leeds", UK),
            ],
            True,
        ),
        (
            *("C", ["C"], "Cy", "Kay", [("X3", 50), ("X4", None)], 50),
            *([(ABBREVIATED_ADDRESS, 5, "Dock Lane", "Leeds", "BVI")], False),
        ),
        (
            *("D", ["D"], "Di", "Roe", [("X1", 100), ("X5", -30)], 70),
            *([(MISTYPED_ADDRESS, 12, "Elm Road", "Leeds", "United Kingdon")], False),
        ),
        ("E", ["E"], "Ed", "Fox", [], 0, [], False),
    ],
    "duplicate_customer_pairs": [("A", "B", 1, 1)],
    "joint_account_exposure": [("D", 1, 1, "A")],
    "risk_propagation": [
        ("A", 0.75),
        ("B", 0.125),
        ("C", 0.0),
        ("D", 0.25),
        ("E", 0.0),
    ],
    "shared_addresses": [(HOME_KEY, 2, 2, NON_BVI_ADDRESS)],
    "address_typo_pairs": [(HOME_KEY, "12ELMROADLEEDSUNITEDKINGDON", 2, 1)],
    "document_changes": [
        ("A", "changed", False, False, True, True, False),
        ("B", "changed", False, True, False, False, False),
        ("E", "removed", True, False, False, False, None),
        ("F", "added", True, False, False, None, False),
    ],
    "feed_file_audit": [
        (0, "customers", "ok", 1, 0, 0, 0),
        (1, "accounts", "ok", 1, 0, 0, 1),
        (2, "accounts", "ok", 1, 0, 0, 1),
        (3, "addresses", "ok", 3, 1, 1, 3),
        (4, "addresses", "empty", 0, 0, None, 4),
        (5, "addresses", "bad_header", 1, 0, None, 5),
    ],
    "score_delivered_files": [("A", "Ann", "Lee", 2, 10, 1, True)],
    "orphan_records": [
        (None, 1, 1, 0, False, None),
        (" a", 1, 7, 0, False, "A"),
        ("Z", 0, 0, 1, False, None),
    ],
    "incomplete_customers": [("E", 0, 0, 0)],
    "duplicate_id_report": [
        ("accounts", "X1", 2, 2, 2),
        ("accounts", "X3", 2, 2, 2),
        ("addresses", "R5", 2, 2, 2),
        ("customers", "A", 2, 1, 1),
    ],
    "malformed_address_report": [
        ("ok", 5, 5 / 6, "R1"),
        ("too_few_tokens", 1, 1 / 6, "R5"),
    ],
    "balance_reconciliation": [
        ("feed", 9, 1, 298),
        ("matched", 7, 1, 290),
        ("multiplied", 2, 0, 120),
        ("null_holder", 1, 0, 1),
        ("rollup", 9, 1, 410),
        ("unknown_holder", 1, 0, 7),
    ],
    "feed_column_profile": [
        ("accounts", "accountid", 9, 0, 0, 7, 2, "X1", 2),
        ("accounts", "balance", 9, 0, 0, 7, 3, "100", 2),
        ("accounts", "customerid", 9, 1, 0, 5, 2, "A", 2),
        ("addresses", "address", 6, 0, 0, 5, len(BVI_ADDRESS), NON_BVI_ADDRESS, 2),
        ("addresses", "addressid", 6, 0, 0, 5, 2, "R5", 2),
        ("addresses", "customerid", 6, 0, 0, 5, 1, "A", 2),
        ("customers", "customerid", 7, 1, 0, 5, 1, "A", 2),
        ("customers", "forename", 7, 0, 1, 6, 4, "Ann", 2),
        ("customers", "surname", 7, 0, 0, 4, 3, "Lee", 3),
    ],
    "document_size_histogram": [(0, 0, 2), (1, 1, 1), (2, 1, 2), (4, 2, 1)],
    "document_integrity_check": [(1, "A", 1, 1, 1, 1), (2, "A", 0, 0, 0, 1)],
    "missed_bvi_links": [("C", 1, ABBREVIATED_ADDRESS)],
    "unknown_country_suggestions": [("UNITED KINGDON", 1, "UNITED KINGDOM", UK, 1)],
    "city_country_conflicts": [("LEEDS", BVI, 1, UK, 2)],
    "country_exposure": [(BVI, 90, 2, 4, 170), (UK, 0, 2, 3, 170)],
    "customer_risk_scores": [
        (customer, [BVI], 90) if customer in "AC" else (customer, [], 0)
        for customer in "ABCDE"
    ],
    "top_customers_per_country": [
        *[(BVI, 1, "A", 120), (BVI, 2, "C", 50)],
        *[(UK, 1, "A", 120), (UK, 2, "B", 50)],
    ],
    "country_pair_counts": [(BVI, UK, 1, 1 / 3)],
    "geography_rollup": [
        ("all", None, None, None, 5, 4),
        *[
            ("city", country, city, None, count, count)
            for country, city, _, count in PLACES
        ],
        *[
            ("country", country, None, None, count, count)
            for country, _, _, count in PLACES
        ],
        *[("road", *location, count, count) for *location, count in PLACES],
    ],
    "flagged_balance_comparison": [
        (False, 4, 170, 42.5, 50, 70),
        (True, 1, 120, 120.0, 120, 120),
    ],
    "flag_rate_by_balance_decile": [
        (1, 1, 0, 0, 0, 0.0),
        (3, 1, 50, 50, 0, 0.0),
        (5, 1, 50, 50, 0, 0.0),
        (7, 1, 70, 70, 0, 0.0),
        (9, 1, 120, 120, 1, 1.0),
    ],
    "holder_balance_concentration": [
        (" a", 1, 7, 7, 1),
        ("A", 2, 20, 100, 1),
        ("B", 1, 50, 50, 1),
        ("C", 1, 50, 50, 1),
        ("D", 2, -30, 100, 1),
    ],
    "backtest_country_flags": [
        (BVI, 1, 0, 1, 1, 1.0, 0.5, 0),
        (UK, 1, 1, 1, 0, 0.5, 0.5, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since small Spark jobs spend most of their time waiting."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    jobs = catalog.discover_jobs()

    def run_job(name: str) -> list[tuple]:
        return collect_sorted_rows(
            jobs[name](spark, data_dir, **ARGUMENTS.get(name, {}))
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_job, name) for name in EXPECTED}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_result_matches_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name]
