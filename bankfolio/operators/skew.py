"""Skew-safe joins and per-key windows that never send a hot key to a single task.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle and nothing downstream needs the same partitioning. It does not help with windows or joins
against a per-key aggregate. These functions cover those cases by sampling for hot keys, and fall
back to the plain Spark plan if there are none.

Each takes an optional `hot` argument for hot keys that are already known or cheaper to detect
upstream of `df`.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from bankfolio.session import get_group_rows, get_shuffle_partitions, get_task_rows
from bankfolio.sources.filesystem import file_size

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_TASK = 8
_SMALL_FILE_BYTES = 32 << 20


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task. Falsy if there are none.

    `salts` maps each hot key's hash to its number of salt buckets. `table_rows` is the estimated
    row count of the whole table, including non-hot keys.
    """

    key: tuple[str, ...]
    salts: Mapping[int, int] = field(default_factory=dict)
    table_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.salts)

    @property
    def match(self) -> Column:
        """Whether a row has a hot key; never null."""
        return xxhash64(*self.key).isin(sorted(self.salts))

    @property
    def salt_count(self) -> Column:
        """The number of salt buckets for a row's key; 1 for a non-hot key."""
        by_count = defaultdict(list)
        for key_hash, count in sorted(self.salts.items()):
            by_count[count].append(key_hash)
        cases = [
            when(xxhash64(*self.key).isin(hashes), n) for n, hashes in by_count.items()
        ]
        return coalesce(*cases, lit(1))

    def salt(self, df: DataFrame) -> Column:
        """Return the salt for each row of `df`; 0 for a non-hot key."""
        # Hashing the input partition ID also spreads duplicate rows, and is stable on task retry.
        salt_bucket = pmod(F.hash(spark_partition_id(), *df.columns), self.salt_count)
        return when(self.match, salt_bucket).otherwise(0)

    def tasks(self, spark: SparkSession) -> int | None:
        """Return the task count needed to stay within `get_task_rows` rows per task.

        Returns None if Spark's default is enough. The count is a multiple of the shuffle
        partition count, so each task gets a single bucket of a keyed table.
        """
        required = self.table_rows / get_task_rows(spark)
        partitions = get_shuffle_partitions(spark)
        if required <= min(partitions, spark.sparkContext.defaultParallelism):
            return None
        return partitions * math.ceil(required / partitions)

    def deal(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition `df` by `key`, scaling the partition count with the table size."""
        num_partitions = self.tasks(df.sparkSession)
        return (
            df.repartition(num_partitions, *key)
            if num_partitions
            else df.repartition(*key)
        )

    def ordinary(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return non-hot rows, repartitioned by `key` if default partitions would be too large."""
        df = df.filter(~self.match) if self else df
        return self.deal(df, key) if self.tasks(df.sparkSession) else df


def find_hot_keys(
    df: DataFrame, key: Sequence[str], limit: int | None = None
) -> HotKeys:
    """Find keys, including null, with about `limit` rows or more (default: `get_group_rows`).

    Detection samples the key columns and affects only the query plan, never the result. Salt counts
    are proportional to each key's row count. At most eight keys per shuffle partition are returned:
    any smaller key has under an eighth of the average task's rows and cannot cause a straggler.
    """
    limit = limit or get_group_rows(df.sparkSession)
    cap = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / limit)
    top_key_counts = dict(
        df.select(*key)
        .sample(fraction, seed=0)
        .select(xxhash64(*key).alias("hash"))
        .rollup("hash")
        .count()
        .filter(col("count") >= limit * fraction)
        .orderBy(desc("count"))
        .take(cap + 1)
    )
    sample_size = top_key_counts.pop(None, 0)
    # Rounding to powers of two limits the distinct salt counts, which keeps the query plan small.
    salts = {
        key_hash: min(
            cap, _SALTS_PER_TASK << math.ceil(math.log2(count / (limit * fraction)))
        )
        for key_hash, count in top_key_counts.items()
    }
    return HotKeys(tuple(key), salts, round(sample_size / fraction))


def combine_row_estimates(*hot: HotKeys) -> list[HotKeys]:
    """Return the hot keys of each co-partitioned table, with the tables' combined row estimate."""
    total_rows = sum(keys.table_rows for keys in hot)
    return [replace(keys, table_rows=total_rows) for keys in hot]


def drop_unmatched_hot_keys(
    df: DataFrame, other: DataFrame, hot: HotKeys
) -> tuple[DataFrame, HotKeys]:
    """Drop rows whose hot key has no match in `other`; return the remaining rows and hot keys.

    The returned hot keys can be reused after a semi join with `other` to avoid resampling.
    """
    if not hot:
        return df, hot
    # Safe to collect: at most one hash per hot key.
    hashes = (
        other.dropna(subset=hot.key)
        .filter(hot.match)
        .select(xxhash64(*hot.key))
        .distinct()
    )
    matched = replace(hot, salts={h: hot.salts[h] for (h,) in hashes.collect()})
    return df.filter(~hot.match | matched.match), matched


def isolate_hot_keys(
    build: Callable[..., DataFrame], hot: HotKeys, *dfs: DataFrame
) -> DataFrame:
    """Run the per-key transform `build` separately on hot keys so only they incur salting costs."""
    if not hot:
        return build(hot, *dfs)
    non_hot_df = build(replace(hot, salts={}), *[df.filter(~hot.match) for df in dfs])
    return non_hot_df.unionByName(build(hot, *[df.filter(hot.match) for df in dfs]))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` table that has few rows per key.

    Hot-key rows are salted across tasks, and their lookup rows are replicated for each salt. `how`
    is "inner", "left" or "anti".
    """
    if how not in ("inner", "left", "anti"):
        raise ValueError(f"Not a kind of lookup join: {how}")
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup, list(key), how)
    salted = df.withColumn("_salt", hot.salt(df))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), hot.salt_count - 1))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def semi_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows of `df` whose key occurs in `other`. Either side may be skewed.

    Hot-key rows are filtered with a broadcast join to avoid shuffling them.
    """
    key = list(key)
    keys_df = other.select(*key).distinct()
    hot = find_hot_keys(df, key) if hot is None else hot
    matched = (df.filter(~hot.match) if hot else df).join(keys_df, key, "semi")
    if hot and not other.filter(hot.match).isEmpty():
        # Safe to broadcast: at most one row per hot key.
        matched = matched.unionByName(
            df.join(broadcast(keys_df.filter(hot.match)), key, "semi")
        )
    return matched.select(*df.columns)


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    aggs: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the aggregates `aggs` to every row, equivalent to a window partitioned by `key`.

    Hot keys are aggregated separately and joined back by broadcast, so their rows are not shuffled.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    window_exprs = {
        name: expr.over(Window.partitionBy(*key)) for name, expr in aggs.items()
    }
    non_hot_df = hot.ordinary(df, key).withColumns(window_exprs)
    if not hot:
        return non_hot_df
    # A struct key makes the join null-safe. At most one row per hot key is broadcast.
    hot_df = df.filter(hot.match).withColumn("_group", struct(*key))
    aggregated = hot_df.groupBy("_group").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    joined = hot_df.join(broadcast(aggregated), "_group").drop("_group")
    return non_hot_df.unionByName(joined)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if 0 < len(files) < cores and all(
        file_size(spark, f) <= _SMALL_FILE_BYTES for f in files
    ):
        return df.repartition(cores)
    return df
