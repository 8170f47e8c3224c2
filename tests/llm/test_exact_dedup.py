"""Tests for fuse filters, snapshots and exact deduplication."""

import hashlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, struct

from bankfolio.llm import exact_dedup
from bankfolio.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    match_batch,
    write_snapshot,
)
from bankfolio.llm.fuse_filter import FuseFilter
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, sort_rows
from tests.tables import collect_sorted_rows


def expected_verdicts(
    rows: list[tuple], snapshot_rows: list[tuple] = ()
) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in [*rows, *snapshot_rows]
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    return sort_rows(expected)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 100_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size, dtype=np.uint64)
    fuse_filter = FuseFilter.of(np.concatenate([keys, keys]))
    assert fuse_filter.contains(keys).all()
    assert (
        fuse_filter.contains(np.arange(size, size + 50_000, dtype=np.uint64)).mean()
        < 0.006
    )
    assert size < 100_000 or len(fuse_filter.fingerprints) < 1.25 * size


def test_find_duplicates_handles_edge_cases_and_skew(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i % 250}") for i in range(900)]
    rows += [*EDGE_CASE_DOCUMENTS, (-1, "Hot"), (-2, "hot ")]
    assert collect_sorted_rows(
        find_duplicates(documents(spark, rows))
    ) == expected_verdicts(rows)


def test_dedup_keeps_one_full_row_per_text_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("bankfolio.llm.keys.BROADCAST_KEYS", 0)
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = [None, 9002, 9003, 9004, 9005, 9006, 9007, 9007]
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_matches_batch_against_multiple_snapshots_in_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_TASK", 4)
    older_rows, newer_rows, batch_rows = (
        [(first_id + i, f"t{i * step}") for i in range(60)]
        for first_id, step in [(0, 2), (900, 3), (100, 1)]
    )
    snapshots = [
        write_snapshot(documents(spark, rows), str(tmp_path / name))
        for name, rows in (("older", older_rows), ("newer", newer_rows))
    ]
    result_df = match_batch(documents(spark, batch_rows), snapshots)
    assert collect_sorted_rows(result_df) == expected_verdicts(
        batch_rows, older_rows + newer_rows
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_snapshot(documents(spark, batch_rows), str(tmp_path / "older"))


def test_hash_collision_is_not_treated_as_duplicate(spark, tmp_path, monkeypatch):
    colliding_key = struct("doc_id", lit(bytes(32)).alias("digest")).alias("key")
    for module in ("exact_dedup", "keys"):
        monkeypatch.setattr(
            f"bankfolio.llm.{module}.document_key", lambda: colliding_key
        )
    snapshot = write_snapshot(
        documents(spark, [(7, "indexed")]), str(tmp_path / "index")
    )
    for text, keep_id in (("indexed", 7), ("another", 1)):
        result_df = match_batch(documents(spark, [(1, text)]), [snapshot])
        assert collect_sorted_rows(result_df, "keep_id") == [(keep_id,)]
