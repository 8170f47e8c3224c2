"""Input validation for strict mode.

Spark clears the output directory before computing the new rows. Strict mode therefore checks for
violations first, so that a failed run leaves the existing output intact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bankfolio.functions.addresses import is_well_formed
from bankfolio.functions.balances import parse_balance
from bankfolio.operators.customers import filter_known_customers
from bankfolio.operators.ordering import take_top_n
from bankfolio.sources.files import write_parquet
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse

_EXAMPLES_IN_ERROR = 5


class StrictValidationError(ValueError):
    """Raised when input records fail validation in strict mode."""


def _to_violations(
    records: DataFrame, job: str, id_column: str, value_column: str
) -> DataFrame:
    return records.select(
        lit(job).alias("job"),
        col(id_column).alias("recordId"),
        "customerId",
        col(value_column).alias("rawValue"),
    )


def find_rollup_violations(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find accounts with an invalid balance, ignoring orphans since the rollup excludes them."""
    invalid = accounts.filter(parse_balance(col("balance")).isNull())
    return _to_violations(
        filter_known_customers(invalid, customers), "rollup", "accountId", "balance"
    )


def find_document_violations(addresses: DataFrame) -> DataFrame:
    """Find malformed addresses, including those with no matching customer."""
    malformed = addresses.filter(~is_well_formed(col("address")))
    return _to_violations(malformed, "documents", "addressId", "address")


def find_all_violations(
    customers: DataFrame, accounts: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the union of the rollup and document job violations."""
    return find_rollup_violations(customers, accounts).unionByName(
        find_document_violations(addresses)
    )


def raise_on_violations(violations: DataFrame, quarantine_path: str | None) -> None:
    """Raise `StrictValidationError` if there are any violations, listing the first few records."""
    if quarantine_path:
        violations = write_parquet(violations, quarantine_path)
    examples = take_top_n(violations, ["recordId"], _EXAMPLES_IN_ERROR).collect()
    if examples:
        examples_text = ", ".join(f"{row.recordId} ({row.job})" for row in examples)
        raise StrictValidationError(
            f"The strict run is blocked by records such as {examples_text}"
        )


def strict_run_blockers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine every record that would fail the rollup or document job in strict mode."""
    warehouse = Warehouse(spark, data_dir)
    violations = find_all_violations(
        warehouse.customers, warehouse.accounts, warehouse.addresses
    )
    return write_parquet(violations, store_path(spark, store_dir, "blockers"))
