"""Skew-safe running aggregates over ordered groups.

A window sorts each group in a single task, so only non-skewed groups use a plain window. Hot
groups are range-partitioned into consecutive slices. Each slice is windowed separately, and a
one-row summary per slice propagates the running aggregate across slices.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from bankfolio.functions.numbers import ceil_div, floor_div
from bankfolio.operators.skew import find_hot_keys
from bankfolio.session import get_shuffle_partitions
from bankfolio.sources.scratch import materialize

Order = Sequence[Column | str]


class _ScanAggregate(NamedTuple):
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    empty: int | None


_SUM = _ScanAggregate(F.sum, operator.add, 0)
_MIN = _ScanAggregate(F.min, least, None)


def _build_window_columns(
    group: Sequence[str], order: Order, columns: Sequence[str], fold: _ScanAggregate
) -> dict[str, Column]:
    window = Window.partitionBy(*group).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exprs = {}
    for column in columns:
        agg_expr = fold.aggregate(column)
        exprs[f"{column}Before"] = coalesce(
            agg_expr.over(preceding_window), lit(fold.empty)
        )
        exprs[f"{column}Total"] = agg_expr.over(full_window)
    return exprs


def _partitioned_scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    columns: Sequence[str],
    fold: _ScanAggregate,
    tasks: int | None = None,
) -> DataFrame:
    # The input partition ID breaks ties so that even identical rows can be split across slices.
    # Range bounds are sampled, so materialize to give both consumers below the same slices.
    slice_key = struct(*group, spark_partition_id().alias("_at"))
    partition_args = [tasks] if tasks else []
    sliced = materialize(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_args, *group, *order, "_origin")
        .select(*rows.columns, slice_key.alias("_slice"))
    )
    summaries = sliced.groupBy(*group, "_slice").agg(
        *[fold.aggregate(column).alias(column) for column in columns]
    )
    cross_slice = _build_window_columns(group, ["_slice._at"], columns, fold)
    offsets = summaries.select(
        "_slice", *[cross_slice[c].alias(f"_{c}") for c in cross_slice]
    )

    exprs = _build_window_columns(["_slice"], order, columns, fold)
    for column in columns:
        before_col = f"{column}Before"
        total_col = f"{column}Total"
        exprs[before_col] = fold.combine(exprs[before_col], col(f"_{before_col}"))
        exprs[total_col] = col(f"_{total_col}")
    # Safe to broadcast: at most one summary row per hot group plus one per task.
    joined = sliced.join(broadcast(offsets), "_slice")
    if tasks:
        joined = joined.repartition(tasks, "_slice")
    return joined.withColumns(exprs).select(*rows.columns, *exprs)


def _scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    columns: Sequence[str],
    fold: _ScanAggregate,
) -> DataFrame:
    hot = find_hot_keys(rows, group)
    non_hot_df = hot.ordinary(rows, group).withColumns(
        _build_window_columns(group, order, columns, fold)
    )
    if not hot:
        return non_hot_df
    hot_df = rows.filter(hot.match)
    tasks = hot.tasks(rows.sparkSession)
    return non_hot_df.unionByName(
        _partitioned_scan(hot_df, group, order, columns, fold, tasks)
    )


def with_running_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    columns: Sequence[str],
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Add an exclusive running sum `xBefore` and a group total `xTotal` for each column `x`.

    Ties in `order` are broken arbitrarily. Set `few_groups` for a low-cardinality grouping key,
    such as a flag, to range-partition every group.
    """
    scan_fn = _partitioned_scan if few_groups or not group else _scan
    return scan_fn(rows, group, order, columns, _SUM)


def with_positions(rows: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `groupSize`."""
    counted = with_running_sums(rows.withColumn("_row", lit(1)), group, order, ["_row"])
    return counted.select(
        *rows.columns,
        col("_rowBefore").alias("position"),
        col("_rowTotal").alias("groupSize"),
    )


def with_next_start(
    rows: DataFrame,
    group: Sequence[str],
    start_col: str,
    output_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add the group's next non-null `start_col` value as `output_col`, or null if there is none.

    Rows with a null start sort first.
    """
    desc_order = [desc_nulls_last(column) for column in (start_col, *tie_breakers)]
    scanned = _scan(rows, group, desc_order, [start_col], _MIN)
    return scanned.select(*rows.columns, col(f"{start_col}Before").alias(output_col))


def paginate(
    rows: DataFrame, key: str, fields: Sequence[str], output_col: str, page_size: int
) -> DataFrame:
    """Split each key's rows, sorted by `fields`, into `output_col` arrays of up to `page_size`."""
    page = floor_div(col("position"), page_size) + 1
    page_count = ceil_div(col("groupSize"), page_size)
    return (
        with_positions(rows, [key], fields)
        .groupBy(
            key,
            page.cast("int").alias("page"),
            page_count.cast("int").alias("pageCount"),
        )
        .agg(sort_array(collect_list(struct(*fields))).alias(output_col))
    )


def take_top_n(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows by `order`, nulls last. Per-partition top-N avoids a full sort."""
    # One task merges the top rows of every partition, so coalesce the input splits first.
    coalesced = rows.coalesce(get_shuffle_partitions(rows.sparkSession))
    return coalesced.orderBy(*[asc_nulls_last(column) for column in order]).limit(n)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate pre-counted values to their mode, breaking ties by the smallest value."""
    return F.min(when(value.isNotNull(), struct(-count, value.alias("value"))))["value"]
