"""Jobs that cast, parse or join the flat feeds, producing one output row per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from bankfolio.functions.balances import balance_status, parse_balance
from bankfolio.operators.countries import with_standard_country
from bankfolio.operators.nesting import left_join_as_structs
from bankfolio.operators.records import (
    with_leniently_parsed_address,
    with_parsed_address,
    with_typed_balance,
)
from bankfolio.sources.warehouse import Warehouse


def typed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its raw balance string, numeric balance and cast status."""
    raw_balance = col("balance")
    return Warehouse(spark, data_dir).accounts.select(
        "customerId",
        "accountId",
        raw_balance.alias("balanceText"),
        parse_balance(raw_balance).alias("balance"),
        balance_status(raw_balance).alias("status"),
    )


def parse_address_table(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each address into number, road, city and country, or nulls if it is malformed."""
    return with_parsed_address(Warehouse(spark, data_dir).addresses, strict=strict)


def parse_address_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each address leniently to support formats that the basic parser mishandles.

    Tokens are split on bare commas and trimmed, a flat or suite is skipped, and the number may
    share a token with the road. For example, "Flat 3,12A,Elm Row,Town,Land" parses the same as
    "12 Elm Row, Town, Land".
    """
    return with_leniently_parsed_address(Warehouse(spark, data_dir).addresses)


def standardize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each address's country to its standard name so that spelling variants group together.

    `status` is "known", "unknown" (spelling not in the lookup table) or "malformed".
    """
    warehouse = Warehouse(spark, data_dir)
    status = (
        when(col("countryText").isNull(), "malformed")
        .when(col("country").isNull(), "unknown")
        .otherwise("known")
    )
    parsed = with_parsed_address(warehouse.addresses).withColumnRenamed(
        "country", "countryText"
    )
    return with_standard_country(parsed, warehouse.country_spellings).select(
        "addressId", "customerId", "countryText", "country", status.alias("status")
    )


def customer_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to accounts as struct pairs, with a null `account` if none matches."""
    warehouse = Warehouse(spark, data_dir)
    accounts = with_typed_balance(warehouse.accounts)
    return left_join_as_structs(
        warehouse.customers, accounts, "customerId", "customer", "account"
    )
