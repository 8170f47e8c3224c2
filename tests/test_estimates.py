"""Test approximate aggregations and sampling against exact results computed in plain Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt
from types import SimpleNamespace

import pytest

from bankfolio.reports import estimates
from bankfolio.sources.warehouse import Warehouse
from tests.tables import collect_sorted_rows, write_tables

BVI = "British Virgin Islands"
COUNTRIES = [BVI, "Canada", "Denmark"]


@pytest.fixture(scope="module")
def bank(tmp_path_factory):
    """Generate synthetic tables with more IDs and balances than the sketches can hold exactly."""
    rng = random.Random(3)
    ids = [f"C{i}" for i in range(30_000)]
    orphan_ids = [None, "", "pool"]

    def random_customer_id() -> str | None:
        hot_keys = [*orphan_ids, ids[int(rng.paretovariate(0.8)) % 500]]
        return rng.choice(hot_keys if rng.random() < 0.4 else ids)

    def random_address() -> str | None:
        number = int(rng.paretovariate(0.3)) % 9999
        valid_address = (
            f"{number}, Elm Row, Town, {rng.choices(COUNTRIES, [1, 6, 3])[0]}"
        )
        return rng.choices([valid_address, None, "unknown"], [90, 5, 5])[0]

    def random_balance() -> str | None:
        return rng.choice(
            [str(2**60 + rng.randrange(10**6))] * 6 + ["0", "-4", "1e5", None]
        )

    tables = {
        "raw_customers": [
            (customer_id, "Ann", "Lee") for customer_id in [*ids, *ids[:99], None]
        ],
        "raw_accounts": [
            (random_customer_id(), "A1", random_balance()) for _ in range(200_000)
        ],
        "raw_addresses": [
            ("D1", random_customer_id(), random_address()) for _ in range(80_000)
        ],
        "country_spellings": [(country.upper(), country) for country in COUNTRIES],
        "risk_countries": [(BVI, 100), ("Denmark", 5)],
    }
    bvi_customer_ids = {
        row[1] for row in tables["raw_addresses"] if (row[2] or "").endswith(BVI)
    }
    flags = {customer_id: customer_id in bvi_customer_ids for customer_id in ids}
    data_dir = write_tables(tmp_path_factory.mktemp("estimates"), **tables)
    return SimpleNamespace(folder=data_dir, flags=flags, **tables)


def test_distinct_customers_per_country(spark, bank, tmp_path):
    scopes = {("country", country): [country] for country in COUNTRIES}
    scopes |= {("high_risk", None): [BVI, "Denmark"], ("all", None): COUNTRIES}
    result = estimates.approx_customers_per_country(
        spark, bank.folder, str(tmp_path)
    ).collect()
    assert Counter((row.scope, row.country) for row in result) == Counter(list(scopes))
    for row in result:
        ids = [
            customer_id
            for _, customer_id, address in bank.raw_addresses
            if customer_id is not None
            and (address or "").endswith(tuple(scopes[row[:2]]))
        ]
        assert row.addressRows == len(ids)
        assert row.customerIds == pytest.approx(len(set(ids)), rel=0.02)

    # Merging the same batch twice doubles the row count but not the distinct customer count.
    sketches_df = spark.read.parquet(str(tmp_path / "country_summaries"))
    risk_countries_df = Warehouse(spark, bank.folder).risk_countries
    merged_df = estimates.estimate_customers(
        sketches_df.union(sketches_df), risk_countries_df
    )
    merged = {row[:2]: row for row in merged_df.collect()}
    for row in result:
        assert merged[row[:2]][2:] == pytest.approx(
            (2 * row.addressRows, row.customerIds), rel=0.02
        )


def test_balance_quantiles_are_input_values_within_rank_tolerance(spark, bank):
    segment_by_flag = {True: "flagged", False: "unflagged", None: "orphan"}
    balances = {name: [] for name in segment_by_flag.values()}
    for customer_id, _, raw_balance in bank.raw_accounts:
        if raw_balance not in (None, "1e5"):
            balances[segment_by_flag[bank.flags.get(customer_id)]].append(
                int(raw_balance)
            )
    result = collect_sorted_rows(estimates.approx_balance_quantiles(spark, bank.folder))
    assert len(result) == len(segment_by_flag) * len(estimates.PERCENTILES)
    for segment, percentile, count, balance in result:
        ordered = sorted(balances[segment])
        min_rank = bisect_left(ordered, balance) + 1
        max_rank = bisect_right(ordered, balance)
        tolerance = 0.001 * count + 1
        assert count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_finds_heavy_keys_above_threshold_within_sketch_error(spark, bank):
    customer_ids = [row[0] for row in bank.raw_accounts if row[0] is not None]
    addresses = [
        row[2] for row in bank.raw_addresses if row[2] not in (None, "unknown")
    ]
    address_keys = [
        address.upper().replace(" ", "").replace(",", "") for address in addresses
    ]
    result = collect_sorted_rows(estimates.approx_heavy_keys(spark, bank.folder))
    for kind, keys in (("holder", customer_ids), ("address", address_keys)):
        counts, threshold, max_error = (
            Counter(keys),
            0.0015 * len(keys),
            0.00025 * len(keys),
        )
        heavy_keys = {
            key: estimate for row_kind, key, estimate in result if row_kind == kind
        }
        assert heavy_keys.keys() >= {
            key for key, count in counts.items() if count >= threshold
        }
        assert min(heavy_keys.values()) >= threshold
        assert all(
            0 <= estimate - counts[key] <= max_error
            for key, estimate in heavy_keys.items()
        )


def test_review_sample_has_expected_rates_and_is_deterministic_per_seed(
    spark, bank, tmp_path
):
    sample = collect_sorted_rows(estimates.review_sample(spark, bank.folder, seed=7))
    assert all(bank.flags[customer_id] == flag for customer_id, flag, _ in sample)
    stratum_counts = Counter(row[1:] for row in sample)
    assert stratum_counts.keys() == {(True, 2), (False, 20)}
    for (flag, weight), count in stratum_counts.items():
        expected = Counter(bank.flags.values())[flag] / weight
        assert abs(count - expected) < 4 * sqrt(expected)

    reordered_dir = write_tables(
        tmp_path,
        raw_customers=bank.raw_customers[::-1] * 2,
        raw_addresses=bank.raw_addresses[::-1],
    )
    assert (
        collect_sorted_rows(estimates.review_sample(spark, reordered_dir, seed=7))
        == sample
    )
    assert (
        collect_sorted_rows(estimates.review_sample(spark, bank.folder, seed=8))
        != sample
    )


def test_estimates_handle_empty_input(spark, empty_bank):
    expected = [("all", None, 0, 0), ("high_risk", None, 0, 0)]
    assert (
        collect_sorted_rows(estimates.approx_customers_per_country(spark, empty_bank))
        == expected
    )
    assert estimates.approx_balance_quantiles(spark, empty_bank).isEmpty()
    assert estimates.approx_heavy_keys(spark, empty_bank).isEmpty()
