"""Row-level casting and parsing of account and address records. No shuffle is required."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, format_string, get, size, transform

from bankfolio.functions.addresses import (
    house_number,
    is_well_formed,
    lenient_fields,
    lenient_tokens,
    location_fields,
)
from bankfolio.functions.balances import array_total, average_balance, parse_balance


def with_typed_balance(accounts: DataFrame) -> DataFrame:
    """Cast `balance` from string to bigint. Non-integer values become null."""
    return accounts.withColumn("balance", parse_balance(col("balance")))


def with_account_stats(documents: DataFrame) -> DataFrame:
    """Add count, total and average of `accounts`. Any null balance nulls the total and average."""
    count = col("numberAccounts")
    total = col("totalBalance")
    return documents.withColumns(
        {
            "numberAccounts": size("accounts").cast("bigint"),
            "totalBalance": array_total(col("accounts.balance")),
        }
    ).withColumn("averageBalance", average_balance(total, count))


def _assert_well_formed(
    df: DataFrame, well_formed: Column, address_id: Column
) -> DataFrame:
    """Fail on a malformed address. Uses a filter so column pruning cannot remove the check."""
    message = format_string("Malformed address, addressId %s", address_id)
    return df.filter(assert_true(well_formed, message).isNull())


def with_parsed_address(addresses: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add `number`, `road`, `city` and `country`, parsed from the `address` string.

    A malformed address yields nulls in all four columns, or fails the job if `strict` is set.
    """
    raw_address = col("address")
    if strict:
        addresses = _assert_well_formed(
            addresses, is_well_formed(raw_address), col("addressId")
        )
    with_number = addresses.withColumn("number", house_number(raw_address))
    return with_number.withColumns(location_fields(raw_address, col("number")))


def with_parsed_address_array(
    documents: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Parse each `address` array element as in `with_parsed_address`. Null elements stay null."""

    def is_malformed(element: Column) -> Column:
        return element.isNotNull() & ~is_well_formed(element["address"])

    def with_number(element: Column) -> Column:
        return element.withField("number", house_number(element["address"]))

    def with_location(element: Column) -> Column:
        for name, value in location_fields(
            element["address"], element["number"]
        ).items():
            element = element.withField(name, value)
        return element

    if strict:
        malformed = get(F.filter("address", is_malformed), 0)
        documents = _assert_well_formed(
            documents, malformed.isNull(), malformed["addressId"]
        )
    parsed = transform(transform("address", with_number), with_location)
    return documents.withColumn("address", parsed)


def with_leniently_parsed_address(addresses: DataFrame) -> DataFrame:
    """Add the four address fields, tolerating flats, irregular spacing and numbers like "12A"."""
    tokenized = addresses.withColumn("_tokens", lenient_tokens(col("address")))
    return tokenized.withColumns(lenient_fields(col("_tokens"))).drop("_tokens")
