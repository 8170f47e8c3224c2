"""A feed table maintained by merging its change log in batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from bankfolio.operators.changes import (
    CHANGE_ORDER,
    split_by_arrival_time,
    get_latest_changes,
)
from bankfolio.operators.records import with_typed_balance
from bankfolio.operators.sieve import bloom_semi_join
from bankfolio.schemas import ACCOUNT, ACCOUNTS, CHANGE, record
from bankfolio.sources.keyed_table import KeyedTable, RowFilter
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse


class FeedTable:
    """Feed records with the metadata of their latest change; rows from the initial load have none.

    Deletes are kept as tombstones (`deleted`), so a late-arriving older change cannot undo them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: tuple[str, ...]
    ):
        self._table = KeyedTable(spark, path, record(schema, CHANGE), key)

    def initialize(self, records: DataFrame) -> None:
        """Create the table from the initial load if it does not exist."""
        if not self._table.exists():
            self._table.create(
                records.withColumn("deleted", lit(False)).to(self._table.schema)
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert the changes that are newer than the stored change for their key. Idempotent."""
        self.store(self.newer(changes))

    def newer(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, if it is newer than the stored change."""
        key = self._table.key
        order = struct(*CHANGE_ORDER)
        changed_keys = changes.select(*key).distinct()
        applied_changes = self.read(
            lambda df: df.dropna(subset="changeId").join(changed_keys, key, "semi"),
            around=changes,
        )
        stored_order = applied_changes.select(*key, order.alias("stored"))
        joined = get_latest_changes(changes, key).join(stored_order, key, "left")
        return joined.filter(col("stored").isNull() | (order > col("stored"))).drop(
            "stored"
        )

    def replaced_by(self, updates: DataFrame) -> DataFrame:
        """Return the stored rows matching the keys in `updates`, reading only their buckets."""
        return self.read(
            lambda df: bloom_semi_join(df, updates, self._table.key), around=updates
        )

    def store(self, updates: DataFrame) -> None:
        """Upsert the changes returned by `newer`."""
        self._table.upsert(updates)

    def version(self) -> int:
        """Return the table version, which increases with every `store`."""
        return self._table.version()

    def read(
        self, row_filter: RowFilter | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows from `KeyedTable.read`, including tombstones."""
        return self._table.read(row_filter, around)

    def current(self) -> DataFrame:
        """Return the current records, excluding tombstones."""
        return self.read().filter(~col("deleted"))


def merge_account_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the account change log into the stored account table, in order of arrival.

    `changeId` identifies the last change applied to a row, and is null for rows from the raw feed.
    """
    warehouse = Warehouse(spark, data_dir)
    table = FeedTable(
        spark, store_path(spark, store_dir, "accounts"), ACCOUNT, ACCOUNTS.key
    )
    table.initialize(with_typed_balance(warehouse.accounts))
    for batch in split_by_arrival_time(warehouse.changes(ACCOUNTS), batches):
        table.merge(with_typed_balance(batch))
    return table.current().select(*ACCOUNT.names, "changeId")
