"""The bank's input tables, each a Parquet file or directory named `<table>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankfolio import schemas
from bankfolio.schemas import Feed
from bankfolio.sources.files import read_parquet
from bankfolio.sources.filesystem import exists, is_file

# Columns whose physical name is not simply the lowercased logical name.
_STORED_NAMES = {
    "changeId": "change_id",
    "changedAt": "changed_at",
    "loggedAt": "logged_at",
    "documentId": "document_id",
    "fileId": "file_id",
    "fileName": "file_name",
    "receivedAt": "received_at",
    "pairId": "pair_id",
    "customerIdA": "customerid_a",
    "customerIdB": "customerid_b",
    "samePerson": "same_person",
    "heldOut": "held_out",
}


def stored_schema(schema: StructType) -> StructType:
    """Return `schema` with its logical column names mapped to the tables' physical names."""
    return schemas.record(
        **{
            _STORED_NAMES.get(field.name, field.name.lower()): field.dataType
            for field in schema
        }
    )


class Warehouse:
    """Reader for the tables in a directory, with schema validation and logical column names."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def has(self, table: str) -> bool:
        return exists(self.spark, self.path(table))

    def read(self, table: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, self.path(table), stored_schema(schema)).toDF(
            *schema.names
        )

    def stream(
        self, table: str, schema: StructType, files_per_batch: int | None
    ) -> DataFrame:
        """Stream a table's files, oldest first; `files_per_batch=None` removes the batch limit."""
        path = self.path(table)
        if is_file(self.spark, path):
            # The file stream source accepts a directory or a glob, but not a single file path.
            path = self.path("{" + table + "}")
        reader = self.spark.readStream.schema(stored_schema(schema))
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path).toDF(*schema.names)

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed's initial load, with all columns as strings."""
        return self.read(feed.table, feed.schema)

    def changes(self, feed: Feed) -> DataFrame:
        """Read a feed's change log since the initial load."""
        return self.read(feed.change_table, feed.change_schema)

    def change_stream(self, feed: Feed, files_per_batch: int | None) -> DataFrame:
        """Read a feed's change log as a stream."""
        return self.stream(feed.change_table, feed.change_schema, files_per_batch)

    @cached_property
    def customers(self) -> DataFrame:
        return self.feed(schemas.CUSTOMERS)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.feed(schemas.ACCOUNTS)

    @cached_property
    def addresses(self) -> DataFrame:
        return self.feed(schemas.ADDRESSES)

    @cached_property
    def delivered_files(self) -> DataFrame:
        return self.read("feed_files", schemas.DELIVERED_FILE)

    @cached_property
    def branch_documents(self) -> DataFrame:
        return self.read("branch_documents", schemas.BRANCH_DOCUMENT)

    @cached_property
    def country_spellings(self) -> DataFrame:
        return self.read("country_spellings", schemas.COUNTRY_SPELLING)

    @cached_property
    def risk_countries(self) -> DataFrame:
        return self.read("risk_countries", schemas.RISK_COUNTRY)

    @cached_property
    def review_labels(self) -> DataFrame:
        return self.read("review_labels", schemas.REVIEW_LABEL)

    @cached_property
    def match_labels(self) -> DataFrame:
        return self.read("match_labels", schemas.MATCH_LABEL)

    @cached_property
    def address_labels(self) -> DataFrame:
        return self.read("address_labels", schemas.ADDRESS_LABEL)
