"""Test the quality classifier's text statistics, model fitting and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from bankfolio.llm import jobs, quality
from bankfolio.llm.fitting import Isotonic
from bankfolio.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, sort_rows, prose
from tests.tables import create_df, collect_sorted_rows

LABELS = "doc_id long, quality int"


def test_text_statistics_match_expected_values_regardless_of_batch():
    text = "Go go!\nGo go!\n\n# 12 12 ends."
    single, batched = (
        compute_text_statistics(pa.array(texts))
        for texts in ([text], ["go", "", text, ""])
    )
    assert np.array_equal(single[0], batched[2]) and not batched[1].any()
    expected = {
        "upper_case": 2 / 20,
        "digits": 4 / 20,
        "symbols": 1 / 20,
        "log_words": np.log(9),
        "repeated_words": 3 / 8,
        "echoed_words": 1 / 8,
        "repeated_lines": 1 / 3,
    }
    assert {
        name: single[0, STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    features = quality.FourierFeatures.draw(np.zeros(4), np.full(4, 2.0), 8000, seed=0)(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert (
        np.abs(features @ features.T - 1 - np.exp(-squared_distances / 8)).max() < 0.05
    )


def test_isotonic_regression_pools_violators():
    model = Isotonic.fit([(0.0, 2, 0), (1.0, 1, 1), (2.0, 3, 1), (3.0, 1, 1)])
    assert model(np.array([-5, 0, 1.75, 3, 9])).tolist() == [0, 0, 0.5, 1, 1]


def test_distributed_ridge_matches_closed_form_and_scores_edge_cases(spark):
    # Low-quality examples are synthesized by deliberately corrupting clean text.
    texts = [
        prose(30 + i, i).replace(" ", " " if i % 4 else "$$$ ") for i in range(120)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(120)]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    docs_df = documents(spark, rows)
    stats_df = quality.compute_document_statistics(docs_df)
    edge_case_labels = [(None, 0), (9002, None), labels[0]]
    model = quality.fit_quality(
        stats_df, create_df(spark, labels + edge_case_labels, LABELS), ridge=0.5
    )

    features = model.features(compute_text_statistics(pa.array(texts)))
    gram = features.T @ features + 0.5 * np.eye(features.shape[1])
    assert np.allclose(
        model.weights, np.linalg.solve(gram, features.T @ np.array(labels)[:, 1])
    )
    scores = collect_sorted_rows(quality.score_quality(stats_df, model))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score, _ in scores)
    assert set(labels) <= {(doc_id, predicted) for doc_id, _, predicted in scores}
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _, predicted in scores if predicted
    )


def test_model_fitted_without_labels_accepts_all_documents(spark):
    stats_df = quality.compute_document_statistics(
        documents(spark, [(1, "$$$"), (2, None)])
    )
    model = quality.fit_quality(stats_df, create_df(spark, [], LABELS))
    assert collect_sorted_rows(quality.score_quality(stats_df, model)) == [
        (1, 1.0, 1),
        (2, 1.0, 1),
    ]


def test_held_out_accuracy_on_sample_data(spark, medium_bank):
    held_out_df = jobs.quality_scores(spark, medium_bank).filter("held_out")
    labelled_df = held_out_df.join(
        jobs.read_table(spark, medium_bank, "labels"), "doc_id"
    )
    assert (
        labelled_df.agg(avg((col("predicted") == col("quality")).cast("int"))).first()[
            0
        ]
        > 0.95
    )
    assert (
        jobs.training_labels(spark, medium_bank).join(held_out_df, "doc_id").isEmpty()
    )
