"""Exact deduplication of a batch of documents against immutable snapshots of earlier ones.

A snapshot indexes its distinct digests in hash buckets, each with a binary fuse filter. A batch is
first grouped by digest and prefiltered. Only the candidates that pass are joined to the snapshot's
index entries, and their texts are then compared byte for byte. Filters are never broadcast: digests
are shuffled and cogrouped with their bucket's filter.

Only identical texts are duplicates, and null is treated as empty. The largest `doc_id` in each
group is kept, with null ids ranked lowest. Rows with the same id and text each count towards the
group size and get the same result. Other columns are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    lower,
    percentile_approx,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from bankfolio.llm.buffers import value_buffer
from bankfolio.llm.frames import text_of, find_skewed_keys
from bankfolio.llm.fuse_filter import FuseFilter
from bankfolio.llm.keys import document_key, filter_kept_documents, join_documents
from bankfolio.operators.skew import lookup_join
from bankfolio.session import get_shuffle_partitions
from bankfolio.sources.filesystem import read_json, write_json
from bankfolio.sources.scratch import materialize, scratch_path

DIGESTS_PER_TASK = 1_000_000
_FILTER_SCHEMA = "bucket long, seed long, segment_length long, fingerprints binary"


@dataclass(frozen=True)
class Snapshot:
    """A digest index over an immutable set of documents. Texts are stored only in `docs`."""

    docs: DataFrame
    entries: DataFrame
    filters: DataFrame
    buckets: int


def _bucket(buckets: int) -> Column:
    return pmod(xxhash64("digest"), lit(buckets))


def _filter_keys(rows: pa.Table) -> np.ndarray:
    """Return the first eight bytes of each SHA-256 digest as a uint64 fuse filter key."""
    data, _ = value_buffer(rows["digest"].combine_chunks())
    return data.view("<u8")[::4]


def _build_filter(entries: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(_filter_keys(entries))
    row = {
        "bucket": entries["bucket"][0].as_py(),
        "seed": fuse_filter.seed,
        "segment_length": fuse_filter.segment_length,
        "fingerprints": fuse_filter.fingerprints.tobytes(),
    }
    return pa.Table.from_pylist([row])


def _apply_filter(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(incoming) or not len(filters):
        return incoming[:0]
    (filter_row,) = filters.to_pylist()
    fingerprints = np.frombuffer(filter_row["fingerprints"], np.uint8)
    fuse_filter = FuseFilter(
        filter_row["seed"], filter_row["segment_length"], fingerprints
    )
    return incoming.filter(fuse_filter.contains(_filter_keys(incoming)))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select(document_key()).select("key.*"))


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )


def _write_index(digests: DataFrame, path: str) -> None:
    spark = digests.sparkSession
    num_buckets = max(
        get_shuffle_partitions(spark), math.ceil(digests.count() / DIGESTS_PER_TASK)
    )
    _group_by_digest(digests).withColumn("bucket", _bucket(num_buckets)).write.parquet(
        f"{path}/entries"
    )
    entries_df = spark.read.parquet(f"{path}/entries").select("bucket", "digest")
    entries_df.groupBy("bucket").applyInArrow(
        _build_filter, _FILTER_SCHEMA
    ).write.parquet(f"{path}/filters")
    write_json(spark, f"{path}/snapshot.json", {"buckets": num_buckets})


def read_snapshot(docs: DataFrame, path: str) -> Snapshot:
    """Load the snapshot that `write_snapshot` wrote for `docs`."""
    spark = docs.sparkSession
    num_buckets = read_json(spark, f"{path}/snapshot.json")["buckets"]
    entries_df, filters_df = (
        spark.read.parquet(f"{path}/{name}") for name in ("entries", "filters")
    )
    return Snapshot(docs, entries_df, filters_df, num_buckets)


def write_snapshot(docs: DataFrame, path: str) -> Snapshot:
    """Write an index of `docs` to the new directory `path`. A snapshot is never overwritten."""
    _write_index(_compute_digests(docs), path)
    return read_snapshot(docs, path)


def prefilter_by_snapshot(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the rows whose `digest` may be in the snapshot, with their `bucket`.

    `groups` should already be materialized.
    """
    # If the batch is much larger than the snapshot, salt the buckets and replicate their filters.
    num_salts = max(
        1, math.ceil(groups.count() / (snapshot.buckets * DIGESTS_PER_TASK))
    )
    salted_df = groups.withColumns(
        {
            "bucket": _bucket(snapshot.buckets),
            "parcel": pmod(F.hash("digest"), lit(num_salts)),
        }
    )
    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    filters_df = snapshot.filters.withColumn("parcel", all_salts)
    cogrouped = salted_df.groupBy("bucket", "parcel").cogroup(
        filters_df.groupBy("bucket", "parcel")
    )
    return cogrouped.applyInArrow(_apply_filter, salted_df.schema)


def _fetch_texts(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return (`digest`, `text`) for rows of `docs` matching `doc_keys` on `doc_id` and `digest`."""
    keys_df = doc_keys.select(struct("doc_id", "digest").alias("key"))
    joined_df = join_documents(keys_df, docs.select("doc_id", "text"))
    return joined_df.select(
        "key.digest", text_of("row.text").cast("binary").alias("text")
    )


def _match_snapshot_groups(
    batch: DataFrame, groups: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return the snapshot groups whose text matches one of the batch's `groups` byte for byte."""
    candidates_df = prefilter_by_snapshot(
        groups.select("digest", col("keep_id").alias("doc_id")), snapshot
    )
    matched_df = materialize(snapshot.entries.join(candidates_df, ["bucket", "digest"]))
    batch_texts_df = _fetch_texts(batch, matched_df)
    snapshot_texts_df = _fetch_texts(
        snapshot.docs, matched_df.withColumn("doc_id", col("keep_id"))
    )
    verified_df = batch_texts_df.join(snapshot_texts_df, ["digest", "text"], "semi")
    return matched_df.join(verified_df, "digest", "semi").select(*groups.columns)


def _mark_duplicates(digests: DataFrame, groups: DataFrame) -> DataFrame:
    return lookup_join(
        digests, groups, ["digest"], hot=find_skewed_keys(digests, "digest")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _merge_groups(*groups: DataFrame) -> DataFrame:
    agg_exprs = F.max("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    return reduce(DataFrame.unionByName, groups).groupBy("digest").agg(*agg_exprs)


def match_batch(batch: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `batch`.

    A group contains all identical texts across the batch and the snapshots.
    """
    digests_df = _compute_digests(batch)
    groups_df = materialize(_group_by_digest(digests_df))
    matched_dfs = [
        _match_snapshot_groups(batch, groups_df, snapshot) for snapshot in snapshots
    ]
    return _mark_duplicates(digests_df, _merge_groups(groups_df, *matched_dfs))


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Return the `match_batch` result for every row of a table that has no snapshot yet.

    The table is split at the approximate median id. The upper half, whose rows take precedence,
    becomes the snapshot, and the rest is the batch.
    """
    digests_df = _compute_digests(docs)
    (median_id,) = digests_df.agg(percentile_approx("doc_id", 0.5)).first()
    in_snapshot = col("doc_id") > lit(median_id)
    in_batch = ~in_snapshot | isnull("doc_id")
    indexed_df = digests_df.filter(in_snapshot)
    incoming_df = digests_df.filter(in_batch)
    path = scratch_path(docs.sparkSession)
    _write_index(indexed_df, path)
    snapshot = read_snapshot(docs.filter(in_snapshot), path)

    groups_df = materialize(_group_by_digest(incoming_df))
    matched_df = materialize(
        _match_snapshot_groups(docs.filter(in_batch), groups_df, snapshot)
    )
    updated_df = _merge_groups(
        snapshot.entries.drop("bucket"), groups_df.join(matched_df, "digest", "semi")
    )
    return _mark_duplicates(incoming_df, _merge_groups(groups_df, matched_df)).union(
        _mark_duplicates(indexed_df, updated_df)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one row per distinct text, preserving all columns."""
    key = struct("doc_id", unhex("text_sha256").alias("digest"))
    return filter_kept_documents(
        docs, find_duplicates(docs).select(key.alias("key"), "kept")
    )
