"""Sinks and triggers shared by the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

# Maximum files per micro-batch, so an interruption during a backlog loses only one batch of work.
FILES_PER_BATCH = 1000


def append_to(df: DataFrame, output_dir: str, table: str) -> DataStreamWriter:
    """Build a Parquet append writer whose commit log gives readers exactly-once output."""
    return df.writeStream.format("parquet").options(
        path=f"{output_dir}/{table}", checkpointLocation=f"{output_dir}/checkpoint"
    )


def for_each_batch(
    df: DataFrame, output_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch.

    `process_batch` must be idempotent because the last batch may be replayed after a restart.
    """
    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
