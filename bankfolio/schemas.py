"""Schemas for the feeds, their change logs and the documents built from them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampNTZType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `base_schemas`, followed by nullable `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


CUSTOMER = record(customerId=_TEXT, forename=_TEXT, surname=_TEXT)
RAW_ACCOUNT = record(customerId=_TEXT, accountId=_TEXT, balance=_TEXT)
ACCOUNT = record(customerId=_TEXT, accountId=_TEXT, balance=_LONG)
RAW_ADDRESS = record(addressId=_TEXT, customerId=_TEXT, address=_TEXT)
ADDRESS_FIELDS = record(number=_INT, road=_TEXT, city=_TEXT, country=_TEXT)
ADDRESS = record(RAW_ADDRESS, ADDRESS_FIELDS)

NAME_MODEL = record(CUSTOMER, fullname=record(firstName=_TEXT, surname=_TEXT))
ROLLUP = record(
    CUSTOMER,
    accounts=ArrayType(ACCOUNT),
    numberAccounts=DecimalType(38, 0),
    totalBalance=_LONG,
    averageBalance=DoubleType(),
)
DOCUMENT = record(CUSTOMER, accounts=ArrayType(ACCOUNT), address=ArrayType(ADDRESS))
SCORED_DOCUMENT = record(DOCUMENT, linkToBVI=_BOOLEAN)
BRANCH_DOCUMENT = record(
    record(documentId=_LONG),
    CUSTOMER,
    accounts=ArrayType(ACCOUNT),
    address=ArrayType(RAW_ADDRESS),
)

CHANGE = record(
    changeId=_LONG, changedAt=_TIMESTAMP, loggedAt=_TIMESTAMP, deleted=_BOOLEAN
)
DELIVERED_FILE = record(
    fileId=_LONG, feed=_TEXT, fileName=_TEXT, receivedAt=_TIMESTAMP, content=_TEXT
)

COUNTRY_SPELLING = record(spelling=_TEXT, country=_TEXT)
RISK_COUNTRY = record(country=_TEXT, weight=_INT)
REVIEW_LABEL = record(customerId=_TEXT, suspicious=_BOOLEAN, heldOut=_BOOLEAN)
MATCH_LABEL = record(
    pairId=_LONG,
    customerIdA=_TEXT,
    customerIdB=_TEXT,
    samePerson=_BOOLEAN,
    heldOut=_BOOLEAN,
)
ADDRESS_LABEL = record(record(address=_TEXT), ADDRESS_FIELDS, heldOut=_BOOLEAN)


@dataclass(frozen=True)
class Feed:
    """A flat source feed: its schema, key columns, raw table and change log table."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    table: str
    change_table: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        """The record's own ID column, as opposed to its parent customer's ID."""
        return self.key[-1]

    @property
    def change_schema(self) -> StructType:
        return record(CHANGE, self.schema)


CUSTOMERS = Feed(
    "customers", CUSTOMER, ("customerId",), "raw_customers", "customer_updates"
)
ACCOUNTS = Feed(
    "accounts",
    RAW_ACCOUNT,
    ("customerId", "accountId"),
    "raw_accounts",
    "account_updates",
)
ADDRESSES = Feed(
    "addresses",
    RAW_ADDRESS,
    ("customerId", "addressId"),
    "raw_addresses",
    "address_updates",
)
FEEDS = (CUSTOMERS, ACCOUNTS, ADDRESSES)
