"""The name model: customer rows with forename and surname also nested in a `fullname` struct."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from bankfolio.plans.options import DEFAULT_OPTIONS, JobOptions, read_feed
from bankfolio.schemas import CUSTOMERS
from bankfolio.sources.files import write_parquet
from bankfolio.sources.scratch import store_path
from bankfolio.sources.warehouse import Warehouse

PREVIEW_ROWS = 20


def with_full_name(customers: DataFrame) -> DataFrame:
    """Add a `fullname` struct, which is non-null even if its fields are null."""
    full_name = struct(col("forename").alias("firstName"), "surname")
    return customers.withColumn("fullname", full_name)


def run_name_model(
    spark: SparkSession,
    customer_path: str,
    model_path: str,
    options: JobOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the name model from the customer file and write it, overwriting existing output."""
    model = with_full_name(read_feed(spark, customer_path, CUSTOMERS, options))
    return write_parquet(model, model_path, single_file=options.single_file)


def customer_name_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write every customer row with a nested full name."""
    customer_path = Warehouse(spark, data_dir).path(CUSTOMERS.table)
    return run_name_model(
        spark, customer_path, store_path(spark, store_dir, "name_model")
    )
