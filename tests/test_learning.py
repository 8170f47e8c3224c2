"""Test model accuracy on held-out data, model persistence, and handling of edge-case rows."""

import random
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import crc32

from bankfolio.learning.address_country import learn_address_country
from bankfolio.learning.address_parser import (
    fit_address_parser,
    learn_address_parser,
    with_learned_fields,
)
from bankfolio.learning.customer_match import learn_customer_match, pair_features
from bankfolio.learning.review_risk import learn_review_risk
from bankfolio.learning.segments import MEASURES, customer_segments
from bankfolio.operators.countries import filter_known_country_addresses
from bankfolio.schemas import CUSTOMER, RAW_ADDRESS
from bankfolio.sources.warehouse import Warehouse
from bankfolio.sql_specs import with_definitions
from tests.comparison import assert_matches_sql
from tests.tables import create_df, collect_sorted_rows, write_tables

# Reference SQL for each job's output columns that do not depend on the fitted model.
FIXED_COLUMNS = {
    learn_review_risk: "SELECT customerId FROM customer_ids",
    customer_segments: "SELECT customerId, accountRows, addressRows, totalBalance FROM summaries",
    learn_address_parser: "SELECT addressId, customerId, address FROM addresses",
    learn_customer_match: """
        SELECT pair_id AS pairId, customerid_a AS customerIdA, customerid_b AS customerIdB
        FROM match_labels WHERE held_out""",
    learn_address_country: """
        SELECT DISTINCT addressId, customerId, address, standardCountry AS statedCountry
        FROM addresses LEFT JOIN well_formed ON text = address
        WHERE if(standardCountry IS NULL, len(split(address, ', ')) >= 3, addressId LIKE '%0')""",
}
PREDICTIONS = {"probability", "samePerson", "segment", "predictedCountry"}
PARSED_FIELDS = ("number", "road", "city", "country")


def copy_with_replaced_table(
    data_dir: str, target_dir: Path, table: str, pdf: pd.DataFrame
) -> str:
    """Copy the tables to `target_dir`, replace `table` with `pdf`, and return the new path."""
    shutil.copytree(data_dir, target_dir, ignore=shutil.ignore_patterns(f"{table}.*"))
    target_dir.chmod(0o755)
    pdf.to_parquet(target_dir / f"{table}.parquet", index=False)
    return str(target_dir)


@pytest.mark.parametrize("job", FIXED_COLUMNS)
def test_models_predict_for_all_edge_case_rows(spark, odd_bank, tmp_path, job):
    result_df = job(spark, odd_bank, str(tmp_path))
    fixed_columns_df = result_df.drop(*PREDICTIONS, *PARSED_FIELDS)
    assert_matches_sql(fixed_columns_df, with_definitions(FIXED_COLUMNS[job]), odd_bank)
    rows = collect_sorted_rows(result_df)
    for column in PREDICTIONS.intersection(result_df.columns):
        assert None not in [row[result_df.columns.index(column)] for row in rows]
    assert collect_sorted_rows(job(spark, odd_bank, str(tmp_path), refit=False)) == rows


@pytest.mark.parametrize("job", FIXED_COLUMNS)
def test_models_handle_empty_input(spark, empty_bank, job):
    assert job(spark, empty_bank).collect() == []


def test_review_risk_ranks_held_out_rows_without_label_leakage(
    spark, medium_bank, tmp_path
):
    labels = pd.read_parquet(f"{medium_bank}/review_labels.parquet")
    scores = dict(collect_sorted_rows(learn_review_risk(spark, medium_bank)))
    held_out = (
        labels[labels.held_out].assign(score=labels.customerid.map(scores)).dropna()
    )
    suspicious = held_out.suspicious
    rank_excess = held_out.score.rank()[suspicious].mean() - (suspicious.sum() + 1) / 2
    assert rank_excess / (~suspicious).sum() > 0.8, "area under the ROC curve"
    assert held_out.score.mean() == pytest.approx(suspicious.mean(), abs=0.04)

    flipped = labels.assign(suspicious=labels.suspicious ^ labels.held_out)
    flipped_dir = copy_with_replaced_table(
        medium_bank, tmp_path / "bank", "review_labels", flipped
    )
    assert dict(collect_sorted_rows(learn_review_risk(spark, flipped_dir))) == scores


def test_customer_match_is_accurate_and_symmetric_without_leakage(
    spark, medium_bank, tmp_path
):
    labels = pd.read_parquet(f"{medium_bank}/match_labels.parquet")
    columns = ("pairId", "probability", "samePerson")
    predictions = collect_sorted_rows(
        learn_customer_match(spark, medium_bank), *columns
    )
    ground_truth = dict(zip(labels.pair_id, labels.same_person))
    assert (
        np.mean([ground_truth[pair] == is_match for pair, _, is_match in predictions])
        > 0.9
    )

    swapped = labels.assign(
        customerid_a=labels.customerid_b,
        customerid_b=labels.customerid_a,
        same_person=labels.same_person ^ labels.held_out,
    )
    swapped_dir = copy_with_replaced_table(
        medium_bank, tmp_path / "bank", "match_labels", swapped
    )
    assert (
        collect_sorted_rows(learn_customer_match(spark, swapped_dir), *columns)
        == predictions
    )


def test_pair_features_use_all_customer_names_and_addresses(spark):
    names = [("A", "Ann", "Lee")] * 2 + [("A", f"Other{i}", "Name") for i in range(40)]
    names += [("A", "Zoe", "Kay"), ("B", "Zoe", "Kay"), ("C", "Cy", None)]
    addresses = [
        ("D", key, f"{i}, Road {key}, Town {key}, Land")
        for key in "AB"
        for i in range(60)
    ]
    addresses.append(("D", "C", "59, ROAD A, Elsewhere, Land"))
    pairs = [("A", "B"), ("A", "C"), ("A", "unknown"), ("C", "A")]
    features_df = pair_features(
        create_df(spark, pairs, "customerIdA string, customerIdB string"),
        create_df(spark, names, CUSTOMER),
        create_df(spark, addresses, RAW_ADDRESS),
    )
    columns = (
        "customerIdA",
        "customerIdB",
        "equalNames",
        "sameHouse",
        "sameCity",
        "namesKnown",
    )
    expected = [(1, 0, 0, 1), (0, 1, 0, 0), (0, 0, 0, 0), (0, 1, 0, 0)]
    assert collect_sorted_rows(features_df, *columns) == [
        (*pair, *values) for pair, values in zip(pairs, expected)
    ]


@pytest.mark.parametrize("customers, with_money", [(1, 0), (60, 0), (60, 20)])
def test_one_or_two_distinct_points_each_form_a_segment(
    spark, tmp_path, customers, with_money
):
    data_dir = write_tables(
        tmp_path,
        raw_customers=[(f"C{i:02}", "Ann", "Lee") for i in range(customers)],
        raw_accounts=[(f"C{i:02}", "A", "5") for i in range(with_money)],
    )
    assert collect_sorted_rows(
        customer_segments(spark, data_dir), "customerId", "segment"
    ) == [(f"C{i:02}", int(i < with_money)) for i in range(customers)]


def test_address_country_is_accurate_and_ignores_stated_country(spark, medium_bank):
    result = learn_address_country(spark, medium_bank).toPandas()
    held_out = result.dropna(subset="statedCountry")
    assert len(held_out) > 500
    assert (held_out.predictedCountry == held_out.statedCountry).mean() > 0.95
    road_and_city = result.address.map(lambda address: tuple(address.split(", ")[1:3]))
    assert result.groupby(road_and_city).predictedCountry.nunique().max() == 1


def test_segments_are_compact_and_non_empty(spark, medium_bank):
    result = customer_segments(spark, medium_bank).toPandas()
    features = result[list(MEASURES)]
    log_features = np.sign(features) * np.log1p(features.abs())
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        squared_distances[result.index, result.segment].sum()
        < 0.3 * (points**2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() > 0.98


def test_learned_parser_parses_unseen_addresses_in_any_field_order(spark, medium_bank):
    warehouse = Warehouse(spark, medium_bank)
    is_held_out = crc32("address") % 5 == 0
    test_df = filter_known_country_addresses(
        warehouse.addresses.filter(is_held_out), warehouse.country_spellings
    )
    # Build synthetic inputs from the held-out addresses by shuffling fields and omitting commas.
    rng, expected = random.Random(4), {}
    for (address,) in collect_sorted_rows(test_df, "address"):
        fields = [" ".join(token.split()) for token in address.split(", ")[:4]]
        text = " ".join(rng.sample(fields, 4))
        expected[text] = (abs(int(fields[0])), *[field or None for field in fields[1:]])

    model = fit_address_parser(warehouse.addresses.filter(~is_held_out))
    input_df = create_df(spark, [(text,) for text in expected], "address string")
    parsed = {
        row[0]: row[1:]
        for row in collect_sorted_rows(with_learned_fields(input_df, model))
    }
    assert len(expected) > 1000
    assert np.mean([parsed[text] == fields for text, fields in expected.items()]) > 0.95


def test_learned_parser_matches_manual_labels_on_held_out_addresses(spark, medium_bank):
    warehouse = Warehouse(spark, medium_bank)
    model = fit_address_parser(
        warehouse.addresses, marked=warehouse.address_labels.filter("NOT heldOut")
    )
    test_df = warehouse.address_labels.filter("heldOut").drop("heldOut")
    parsed = set(
        collect_sorted_rows(with_learned_fields(test_df.select("address"), model))
    )
    expected = [
        (address, number, *[field and " ".join(field.split()) for field in text_fields])
        for address, number, *text_fields in collect_sorted_rows(test_df)
    ]
    assert len(expected) > 300
    assert np.mean([row in parsed for row in expected]) > 0.9
