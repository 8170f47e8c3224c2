"""SparkSession setup for the CLI, and accessors for the library's session settings."""

from pyspark.sql import SparkSession

GROUP_ROWS_SETTING = "spark.bankfolio.groupRows"
DEFAULT_GROUP_ROWS = 100_000
TASK_ROWS_SETTING = "spark.bankfolio.taskRows"
DEFAULT_TASK_ROWS = 400_000

# These settings are tuned for the jobs' query plans and do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joined child rows are already sorted by parent key, so aggregating them needs no extra sort.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Optimize skewed joins even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains IDs for the whole late-arrival window and is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def start_session(name: str) -> SparkSession:
    """Get or create a session, applying any recommended settings not set by `spark-submit`."""
    spark = SparkSession.builder.appName(f"bankfolio {name}").getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for setting, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(setting):
            spark.conf.set(setting, value)
    return spark


def get_group_rows(spark: SparkSession) -> int:
    """Return the per-key row threshold above which a key is split across tasks.

    This setting selects between equivalent query plans and never truncates results.
    """
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task when sorting or grouping a large table.

    This setting never truncates results.
    """
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
