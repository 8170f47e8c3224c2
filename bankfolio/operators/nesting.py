"""Join child tables to parent tables as nested arrays or parent-child struct pairs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    lit,
    octet_length,
    sort_array,
    struct,
)

from bankfolio.operators.skew import (
    HotKeys,
    find_hot_keys,
    isolate_hot_keys,
    lookup_join,
    combine_row_estimates,
)

# Size limit for an array stored in a single row.
MAX_ARRAY_BYTES = 2**31 - 1
_OVERSIZED_MESSAGE = "%s has %s bytes of records, which only pages can hold."


class OversizedParentError(ValueError):
    """Raised when a parent's child records exceed the size limit of a single row."""


def count_duplicates(rows: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as `copies`.

    If `hot` is provided and contains no hot keys, repartition by its key first so that a
    downstream join or aggregation on that key avoids another shuffle.
    """
    if hot is not None and not hot:
        rows = hot.deal(rows, hot.key)
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def _estimate_record_bytes(df: DataFrame, fields: Sequence[str]) -> Column:
    """Estimate a record's size in an array: 8-byte slots plus word-aligned variable-length data."""
    varlen = [
        name
        for name, dtype in df.select(*fields).dtypes
        if dtype in ("string", "binary")
    ]
    word_counts = [
        coalesce(ceil(octet_length(column) / 8), lit(0)) for column in varlen
    ]
    return 8 * sum(word_counts, lit(2 + len(fields)).cast("bigint"))


def _records(children: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Project child rows to (`key`, `record`, `bytes`)."""
    size = _estimate_record_bytes(children, fields).alias("bytes")
    return children.select(key, struct(*fields).alias("record"), size)


def _drop_hot_orphans(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    hot: HotKeys,
    to_records: Callable[[DataFrame], DataFrame],
    per_copy: bool = False,
) -> DataFrame:
    """Drop children that have a hot key with no matching parent.

    Also check array sizes for matched hot keys, so an oversized array fails fast instead of hours
    into the job. If `per_copy` is set, sizes are multiplied by the parent's duplicate count.
    """
    if not hot:
        return children
    copies = F.max("copies" if per_copy else lit(1)).alias("repeats")
    counts = (
        count_duplicates(parents.filter(hot.match).dropna(subset=key))
        .groupBy(key)
        .agg(copies)
    )
    # At most one row per hot key is collected and broadcast.
    matched_keys = [value for (value,) in counts.select(key).collect()]
    if not matched_keys:
        return children.filter(~hot.match)
    has_parent = col(key).isin(matched_keys)
    hot_records = to_records(children.filter(has_parent)).join(broadcast(counts), key)
    sizes = hot_records.groupBy(key).agg(
        F.sum(col("bytes") * col("repeats")).alias("bytes")
    )
    if oversized := sizes.filter(col("bytes") > MAX_ARRAY_BYTES).first():
        raise OversizedParentError(_OVERSIZED_MESSAGE % oversized)
    return children.filter(~hot.match | has_parent)


def _collect_records(
    records: DataFrame, key: str, group_by: Sequence[str], name: str
) -> DataFrame:
    """Collect a sorted array per group. Check sizes first to report any oversized key, hot or not."""
    size = coalesce(F.sum("bytes").over(Window.partitionBy(*group_by)), lit(0))
    message = format_string(_OVERSIZED_MESSAGE, key, "bytes")
    size_check = assert_true(col("bytes") <= MAX_ARRAY_BYTES, message)
    validated = records.withColumn("bytes", size).filter(size_check.isNull())
    return validated.groupBy(*group_by).agg(
        sort_array(collect_list("record")).alias(name)
    )


def _resolve_hot_keys(
    parents: DataFrame, children: DataFrame, key: str, *precomputed: HotKeys | None
) -> Sequence[HotKeys]:
    """Find parent and child hot keys with combined row estimates, unless both are `precomputed`."""
    if None not in precomputed:
        return precomputed
    return combine_row_estimates(
        *[find_hot_keys(df, [key]) for df in (parents, children)]
    )


def nest_matched_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    fields: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Nest child `fields` as in `nest`, assuming unique parent keys and no orphaned children."""
    hot = find_hot_keys(children, [key]) if hot is None else hot
    to_records = partial(_records, key=key, fields=fields)
    filtered = _drop_hot_orphans(children, parents.select(key), key, hot, to_records)
    arrays = _collect_records(to_records(hot.deal(filtered, [key])), key, [key], name)
    return parents.join(arrays, key, "left").withColumn(name, coalesce(name, array()))


def nest(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    parent_keys: DataFrame | None = None,
    hot_parents: HotKeys | None = None,
    hot_children: HotKeys | None = None,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda children: children,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Add a sorted array column `name` containing each parent's child records.

    Parents without children get an empty array, orphaned children are dropped, and null keys never
    match. Children are aggregated before the join, so a parent that already contains a large array
    is not copied once per child.

    Orphans are removed first to avoid building unused arrays. Arrays are never truncated: an
    oversized parent fails the job with an error naming its key, and requires `paginate` instead.
    `parent_keys` optionally provides the parent keys from a table that is cheaper to scan.

    `prepare` transforms each key's children after the shuffle, so the data it adds is not shuffled.
    `fields` selects the prepared columns to include in each record, and defaults to all of them.
    """

    def to_records(rows: DataFrame) -> DataFrame:
        prepared = prepare(rows.select(*children.columns))
        return _records(prepared, key, fields or prepared.columns)

    keys = (parents if parent_keys is None else parent_keys).select(key)
    hot_parents, hot_children = _resolve_hot_keys(
        keys, children, key, hot_parents, hot_children
    )
    filtered = _drop_hot_orphans(children, keys, key, hot_children, to_records)
    distinct_keys = (keys if hot_parents else hot_children.deal(keys, [key])).distinct()
    arrays = _collect_records(
        to_records(hot_children.deal(filtered, [key]).join(distinct_keys, key)),
        key,
        [key],
        name,
    )
    joined = lookup_join(parents, arrays, [key], "left", hot_parents)
    return joined.select(*parents.columns, coalesce(name, array()).alias(name))


def nest_by_record(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    hot_parents: HotKeys | None = None,
    hot_children: HotKeys | None = None,
) -> DataFrame:
    """Nest children under flat parents, merging k identical rows into one with each child k times.

    Flat parents are cheap to copy, so this joins first and shuffles each table only once.
    """
    hot_parents, hot_children = _resolve_hot_keys(
        parents, children, key, hot_parents, hot_children
    )
    to_records = partial(_records, key=key, fields=children.columns)

    def join_and_collect(
        hot: HotKeys, parent_df: DataFrame, child_df: DataFrame
    ) -> DataFrame:
        records = to_records(child_df if hot else hot_children.deal(child_df, [key]))
        # A broadcast join would not help here, because the aggregation needs the same shuffle.
        joined = lookup_join(parent_df, records.hint("merge"), [key], "left", hot)
        return _collect_records(joined, key, parents.columns, name)

    filtered = _drop_hot_orphans(
        children, parents, key, hot_children, to_records, per_copy=True
    )
    return isolate_hot_keys(join_and_collect, hot_parents, parents, filtered)


def left_join_as_structs(
    parents: DataFrame, children: DataFrame, key: str, parent_name: str, child_name: str
) -> DataFrame:
    """Left join with each side packed into a struct. Unmatched parents get a null child struct.

    An outer join cannot split a hot key on the child side, so this unions a salted inner join with
    the unmatched parents.
    """
    left = parents.select(key, struct(*parents.columns).alias(parent_name))
    right = children.select(key, struct(*children.columns).alias(child_name))
    unmatched_parents = lookup_join(
        left, children.select(key).distinct(), [key], "anti"
    )
    pairs = lookup_join(right, left, [key]).unionByName(
        unmatched_parents, allowMissingColumns=True
    )
    return pairs.select(parent_name, child_name)
