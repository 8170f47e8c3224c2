"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bankfolio.sources.filesystem import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"bankfolio-{uuid.uuid4().hex}"


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="bankfolio-")).as_uri()


def _shared_folder(spark: SparkSession) -> str:
    """Return the configured shared directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _local_temp_folder()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this run's scratch directory in shared storage."""
    return f"{_shared_folder(spark)}/{_RUN_FOLDER}/{uuid.uuid4().hex}"


def store_path(spark: SparkSession, store_dir: str | None, table: str) -> str:
    """Return the output path for `table` under `store_dir`, defaulting to scratch storage."""
    return f"{store_dir or scratch_path(spark)}/{table}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and, unlike a checkpoint, gives the planner accurate size statistics.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch tables. Call this only after all results have been written."""
    fs, fs_path = hadoop_path(spark, f"{_shared_folder(spark)}/{_RUN_FOLDER}")
    fs.delete(fs_path, True)
