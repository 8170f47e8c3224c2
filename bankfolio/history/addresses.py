"""Address history with a validity period for each version (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import BooleanType, LongType, TimestampNTZType

from bankfolio.operators.changes import split_by_arrival_time
from bankfolio.operators.ordering import with_next_start
from bankfolio.operators.skew import semi_join
from bankfolio.schemas import ADDRESSES, RAW_ADDRESS, record
from bankfolio.sources.keyed_table import KeyedTable
from bankfolio.sources.scratch import materialize, store_path
from bankfolio.sources.warehouse import Warehouse

_VERSION_SCHEMA = record(
    RAW_ADDRESS,
    changeId=LongType(),
    deleted=BooleanType(),
    validFrom=TimestampNTZType(),
)
_PERIOD_SCHEMA = record(_VERSION_SCHEMA, validTo=TimestampNTZType())


def initial_versions(addresses: DataFrame) -> DataFrame:
    """Convert raw feed rows to initial versions, valid since before the change log began."""
    return addresses.withColumn("deleted", lit(False)).to(_VERSION_SCHEMA)


def versions_from_changes(changes: DataFrame) -> DataFrame:
    """Convert address changes to versions valid from their `changedAt` time."""
    return changes.withColumnRenamed("changedAt", "validFrom").select(
        *_VERSION_SCHEMA.names
    )


def with_valid_to(versions: DataFrame) -> DataFrame:
    """Add an exclusive `validTo`, equal to the `validFrom` of the record's next version."""
    return with_next_start(
        versions, ADDRESSES.key, "validFrom", "validTo", ["changeId"]
    )


class AddressHistory:
    """The stored history of every address record.

    Tombstones and zero-duration versions are stored but hidden from reads, because a late-arriving
    change may have to be inserted between them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _PERIOD_SCHEMA, ADDRESSES.key)

    def initialize(self, addresses: DataFrame) -> None:
        """Create the history table from the raw feed if it does not exist."""
        if not self._table.exists():
            records = addresses.dropna(subset=list(ADDRESSES.key)).distinct()
            self._table.create(initial_versions(records).to(_PERIOD_SCHEMA))

    def merge(self, changes: DataFrame) -> None:
        """Merge `changes` and recompute the affected records' validity periods. Idempotent."""
        stored = self._table.read(
            lambda df: semi_join(df, changes, ADDRESSES.key), changes
        )
        versions = (
            stored.drop("validTo")
            .unionByName(versions_from_changes(changes))
            .distinct()
        )
        self._table.replace(changes, with_valid_to(materialize(versions)))

    def read(self) -> DataFrame:
        """Return the history, excluding tombstones and zero-duration versions."""
        is_zero_duration = coalesce(col("validFrom") == col("validTo"), lit(False))
        return (
            self._table.read()
            .filter(~col("deleted") & ~is_zero_duration)
            .select(*ADDRESSES.key, "changeId", "address", "validFrom", "validTo")
        )


def address_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Store each address version with its validity period, correcting for late-arriving changes.

    `validFrom` is null for a version from the raw feed. `validTo` is exclusive, and null for the
    current version.
    """
    warehouse = Warehouse(spark, data_dir)
    history = AddressHistory(spark, store_path(spark, store_dir, "address_history"))
    history.initialize(warehouse.addresses)
    for batch in split_by_arrival_time(warehouse.changes(ADDRESSES), batches):
        history.merge(batch)
    return history.read()
