"""Persisted per-customer totals, updated incrementally with the delta from each change."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DecimalType, IntegerType, StringType, TimestampNTZType

from bankfolio.functions.balances import wide_sum, to_wide_decimal
from bankfolio.history.feed_table import FeedTable
from bankfolio.operators.customers import drop_null_customer_ids
from bankfolio.operators.sieve import bloom_semi_join
from bankfolio.operators.skew import find_hot_keys
from bankfolio.schemas import record
from bankfolio.sources.keyed_table import KeyedTable
from bankfolio.sources.scratch import materialize


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


class RunningTotals:
    """Maintains the sums of `amounts` and the `lastChangedAt` timestamp for each `customerId`.

    A change adds its new record and subtracts the records it replaces, so a large customer's other
    records are never re-aggregated. With `listed_only`, totals are kept only for the customers
    passed to `initialize`; otherwise they are kept for every id in the records.

    Totals are written before the records, with the records table's version stored in `basis`. If
    the job stops between the two writes, the replayed batch skips totals that have that version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        records: FeedTable,
        amounts: Mapping[str, Column],
        listed_only: bool = False,
    ):
        self._records = records
        self._amounts = amounts
        self._listed_only = listed_only
        schema = record(
            customerId=StringType(),
            **dict.fromkeys(amounts, DecimalType(38, 0)),
            lastChangedAt=TimestampNTZType(),
            basis=IntegerType(),
        )
        self._table = KeyedTable(spark, path, schema, ["customerId"], in_place=True)

    def initialize(
        self, records: DataFrame, customers: DataFrame | None = None
    ) -> None:
        """Store and aggregate the initial load if not already done. `customers` start at 0."""
        self._records.initialize(records)
        if not self._table.exists():
            dfs = [self._contributions(drop_null_customer_ids(self._records.read()), 1)]
            if customers is not None:
                dfs.append(
                    drop_null_customer_ids(customers).select(
                        "customerId", lit(0).alias("basis")
                    )
                )
            self._table.create(self._summed(_union_all(*dfs)))

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes. An interrupted batch must be replayed before any other."""
        version = self._records.version()
        updates = materialize(self._records.newer(changes))
        totals_and_deltas = _union_all(
            self._table.read(
                lambda df: bloom_semi_join(df, updates, ["customerId"]), around=updates
            ),
            self._contributions(updates, 1),
            self._contributions(self._records.replaced_by(updates), -1),
        )
        updated_totals = self._summed(materialize(totals_and_deltas))
        pending = updated_totals.filter(~col("basis").eqNullSafe(version))
        self._table.upsert(pending.withColumn("basis", lit(version)))
        self._records.store(updates)

    def read(self) -> DataFrame:
        """Return totals as wide decimals. `lastChangedAt` is null for customers with no changes."""
        return self._table.read().drop("basis")

    def _contributions(self, records: DataFrame, sign: int) -> DataFrame:
        signed_amounts = [
            when(~col("deleted"), sign * to_wide_decimal(amount)).alias(name)
            for name, amount in self._amounts.items()
        ]
        changed_at = col("changedAt").alias("lastChangedAt")
        basis = lit(None).cast("int")
        return records.select(
            "customerId", *signed_amounts, changed_at, basis.alias("basis")
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        """Sum per customer: regular keys in bounded-size tasks, hot keys map-side."""
        sums = [wide_sum(col(name)).alias(name) for name in self._amounts]
        latest = [F.max(name).alias(name) for name in ("lastChangedAt", "basis")]
        key = self._table.key
        hot_keys = find_hot_keys(df, key)
        totals = hot_keys.ordinary(df, key).groupBy(*key).agg(*sums, *latest)
        if hot_keys:
            totals = totals.union(
                df.filter(hot_keys.match).groupBy(*key).agg(*sums, *latest)
            )
        return totals.dropna(subset="basis") if self._listed_only else totals
