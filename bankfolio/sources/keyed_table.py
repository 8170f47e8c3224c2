"""Merge-on-read upserts and deletes on plain Parquet; cost scales with change size, not table size.

Rows are hash-bucketed on the first key column and sorted by key. Each bucket consists of a snapshot
plus one delta per change to that bucket, and an anti-join filters out superseded rows on read.
Lookups scan only the relevant buckets, and only buckets with many deltas are compacted.

Each write goes to a new directory and becomes visible only once its marker exists in `commits/`, so
an interrupted writer leaves the last committed version readable. Files are never modified or
deleted. Concurrent writers are not supported.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod
from pyspark.sql.types import BooleanType, IntegerType, StructType

from bankfolio.operators.sieve import split_by_bloom_filter
from bankfolio.schemas import record
from bankfolio.session import get_shuffle_partitions
from bankfolio.sources.filesystem import list_names, read_json, write_json, write_text

RowFilter = Callable[[DataFrame], DataFrame]

# `_hides` marks the one row per key and delta that supersedes the key's older rows.
# `_live` distinguishes data rows from tombstones.
_METADATA_SCHEMA = record(
    _version=IntegerType(), _hides=BooleanType(), _live=BooleanType()
)
_BUCKET = "_bucket"


def _with_metadata_flags(df: DataFrame, *, hides: bool, live: bool) -> DataFrame:
    return df.withColumns({"_hides": lit(hides), "_live": lit(live)})


def _filter_delta_folders(commits: Sequence[str]) -> list[str]:
    return [commit for commit in commits if commit.endswith("-delta")]


class KeyedTable:
    """A table that supports upserts and deletes by key. Keys containing a null are never replaced.

    With `in_place`, rows are written from their current partitions. This avoids a shuffle, at the
    cost of each task writing a file for every bucket it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_deltas: int = 32,
        *,
        in_place: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.max_deltas = max_deltas
        self.in_place = in_place
        self._manifests: dict[str, dict] = {}

    def version(self) -> int:
        """Return the number of committed writes."""
        return len(list_names(self.spark, f"{self.path}/commits"))

    def exists(self) -> bool:
        return self.version() > 0

    def read(
        self, row_filter: RowFilter | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the latest commit; later writes do not affect the result.

        `around` prunes the scan to the buckets matching its values of the first key column.
        `row_filter` is applied before merging deltas, so a lookup does not shuffle unrelated rows.
        """
        num_buckets, bucket_commits = self._layout()
        if around is not None:
            # This collects at most one ID per bucket to the driver.
            selected_buckets = (
                around.select(self._bucket(num_buckets)).distinct().collect()
            )
            bucket_commits = {
                bucket: bucket_commits[bucket] for (bucket,) in selected_buckets
            }
        return self._rows(bucket_commits, row_filter or (lambda df: df))

    def create(self, df: DataFrame | None = None) -> None:
        """Create or overwrite the table from `df` (or empty), one bucket per shuffle partition."""
        df = self.spark.range(0).to(self.schema) if df is None else self._conformed(df)
        num_buckets = get_shuffle_partitions(self.spark)
        self._commit(
            "snapshot",
            _with_metadata_flags(df, hides=False, live=True),
            num_buckets,
            range(num_buckets),
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, replacing all stored rows with matching keys. Its keys must be unique."""
        self._commit_delta(
            _with_metadata_flags(self._conformed(df), hides=True, live=True)
        )

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Replace all stored rows matching `keys` with `df`; keys without new rows are deleted."""
        tombstones = _with_metadata_flags(
            keys.select(*self.key).distinct(), hides=True, live=False
        )
        inserts = _with_metadata_flags(self._conformed(df), hides=False, live=True)
        self._commit_delta(inserts.unionByName(tombstones, allowMissingColumns=True))

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(F.hash(self.key[0]), lit(num_buckets))

    def _rows(
        self, bucket_commits: Mapping[int, Sequence[str]], row_filter: RowFilter
    ) -> DataFrame:
        """Merge snapshots and deltas, shuffling only the rows that a later delta may supersede."""
        bucket_deltas = {
            bucket: deltas
            for bucket, commits in bucket_commits.items()
            if (deltas := _filter_delta_folders(commits))
        }
        df = row_filter(self._scan(bucket_commits).filter("_live"))
        if bucket_deltas:
            latest_version = int(
                max(map(max, bucket_deltas.values())).partition("-")[0]
            )
            is_known_current = reduce(
                or_, map(isnull, self.key), col("_version") >= latest_version
            )
            deltas = self._scan(bucket_deltas).filter("_hides").alias("later")
            candidates_df, current_df = split_by_bloom_filter(
                df, deltas, self.key, among=~is_known_current
            )
            join_conditions = [
                col(f"later.{column}") == col(f"stored.{column}") for column in self.key
            ]
            join_conditions.append(col("later._version") > col("stored._version"))
            df = current_df.union(
                candidates_df.alias("stored").join(deltas, join_conditions, "anti")
            )
        return df.select(*self.schema.names)

    def _commit_delta(self, df: DataFrame) -> None:
        num_buckets, _ = self._layout()
        self._commit("delta", df, num_buckets, replaced=())
        _, bucket_commits = self._layout()
        to_compact = {
            bucket: commits
            for bucket, commits in bucket_commits.items()
            if len(_filter_delta_folders(commits)) > self.max_deltas
        }
        if to_compact:
            compacted_df = _with_metadata_flags(
                self._rows(to_compact, lambda df: df), hides=False, live=True
            )
            self._commit("snapshot", compacted_df, num_buckets, replaced=to_compact)

    def _commit(
        self,
        commit_type: str,
        df: DataFrame,
        num_buckets: int,
        replaced: Collection[int],
    ) -> None:
        # Uncommitted writes keep their version numbers, so their directories are never reused.
        existing_dirs = list_names(self.spark, f"{self.path}/data")
        version = (
            int(existing_dirs[-1].removeprefix("write=").partition("-")[0]) + 1
            if existing_dirs
            else 0
        )
        commit = f"{version:010d}-{commit_type}"
        write_dir = self._folder(commit)
        bucketed_df = df.withColumns(
            {"_version": lit(version), _BUCKET: self._bucket(num_buckets)}
        )
        if not self.in_place:
            # Rebalancing produces one file per bucket, or several for a bucket skewed by a hot key.
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET)
        sorted_df = bucketed_df.sortWithinPartitions(_BUCKET, *self.key)
        sorted_df.write.partitionBy(_BUCKET).parquet(write_dir, compression="zstd")
        name_parts = (name.partition("=") for name in list_names(self.spark, write_dir))
        written_buckets = [
            int(bucket) for column, _, bucket in name_parts if column == _BUCKET
        ]
        manifest = {
            "buckets": num_buckets,
            "replaced": list(replaced),
            "written": written_buckets,
        }
        write_json(self.spark, f"{write_dir}/_manifest.json", manifest)
        write_text(self.spark, f"{self.path}/commits/{commit}", "")

    def _folder(self, commit: str) -> str:
        return f"{self.path}/data/write={commit}"

    def _layout(self) -> tuple[int, dict[int, list[str]]]:
        """Return the number of buckets and the commits that currently make up each bucket."""
        if not (commits := list_names(self.spark, f"{self.path}/commits")):
            raise FileNotFoundError(f"No complete table at {self.path}")
        bucket_commits = defaultdict(list)
        for commit in commits:
            if commit not in self._manifests:
                path = f"{self._folder(commit)}/_manifest.json"
                self._manifests[commit] = read_json(self.spark, path)
            manifest = self._manifests[commit]
            for bucket in manifest["replaced"]:
                bucket_commits[bucket] = []
            for bucket in manifest["written"]:
                bucket_commits[bucket].append(commit)
        num_buckets = manifest["buckets"]
        return num_buckets, {
            bucket: bucket_commits[bucket] for bucket in range(num_buckets)
        }

    def _scan(self, bucket_commits: Mapping[int, Sequence[str]]) -> DataFrame:
        schema = record(self.schema, _METADATA_SCHEMA, **{_BUCKET: IntegerType()})
        paths = [
            f"{self._folder(commit)}/{_BUCKET}={bucket}"
            for bucket, commits in bucket_commits.items()
            for commit in commits
        ]
        if not paths:
            return self.spark.range(0).to(schema)
        return self.spark.read.schema(schema).load(
            paths, "parquet", basePath=f"{self.path}/data"
        )
