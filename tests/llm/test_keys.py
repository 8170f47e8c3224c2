"""Tests for document joins and anti-joins by key, covering the broadcast and Bloom filter paths."""

import re

import pytest
from pyspark.sql.functions import col, lit

from bankfolio.llm import keys
from bankfolio.llm.keys import (
    document_key,
    split_by_bloom_filter,
    join_documents,
    anti_join_documents,
)
from bankfolio.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, sort_rows
from tests.tables import collect_sorted_rows


@pytest.mark.parametrize("limit, words", [(100, 64), (0, 64), (0, 3), (0, 1)])
def test_all_join_strategies_return_same_rows(spark, monkeypatch, limit, words):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", limit)
    monkeypatch.setattr(keys, "FILTER_WORDS", words)
    rows = [*EDGE_CASE_DOCUMENTS, *[(i, f"text {i}") for i in range(150)]]
    selected_rows = set(rows[::2])
    docs = documents(spark, rows)
    keys_df = materialize(documents(spark, list(selected_rows)).select(document_key()))

    matched_rows = collect_sorted_rows(
        join_documents(keys_df, docs), "row.doc_id", "row.text"
    )
    assert matched_rows == sort_rows(row for row in rows if row in selected_rows)
    unmatched_df = anti_join_documents(docs, keys_df)
    assert unmatched_df.columns == docs.columns
    assert collect_sorted_rows(unmatched_df, "doc_id", "text") == sort_rows(
        row for row in rows if row not in selected_rows
    )


@pytest.mark.parametrize("words, scans", [(64, 2), (1, 1)])
def test_large_key_set_uses_hash_join_with_bounded_partitions_and_no_sort(
    spark, monkeypatch, capsys, words, scans
):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(keys, "FILTER_WORDS", words)
    monkeypatch.setattr(keys, "_KEYS_PER_TASK", 5)
    docs = materialize(documents(spark, [(i, f"text {i}") for i in range(150)]))
    keys_df = materialize(docs.filter("doc_id < 65").select(document_key()))
    for joined_df, expected_scans in (
        (join_documents(keys_df, docs), 1),
        (anti_join_documents(docs, keys_df), scans),
    ):
        joined_df.explain()
        plan = capsys.readouterr().out
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
        assert re.findall(r"hashpartitioning\(key#\d+, (\d+)\)", plan) == ["13", "13"]
        assert plan.count("FileScan parquet [doc_id") == expected_scans


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    # Use the same keys-per-word ratio as ten million keys in the full-size filter.
    monkeypatch.setattr(keys, "FILTER_WORDS", 1024)
    docs = spark.range(100_000).select(col("id").alias("doc_id"), lit("").alias("text"))
    is_member = col("doc_id") < 9766
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs, materialize(docs.filter(is_member).select(document_key()))
    )
    assert unmatched_df.filter(is_member).isEmpty()
    assert candidates_df.filter(~is_member).count() < 0.07 * (100_000 - 9766)
