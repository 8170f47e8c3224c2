"""Options and feed readers shared by the document jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bankfolio.schemas import Feed
from bankfolio.sources.files import read_csv, read_parquet
from bankfolio.sources.scratch import materialize


@dataclass(frozen=True)
class JobOptions:
    """Read, validation and write options for a document job.

    Attributes:
        strict: Fail on an invalid balance or a malformed address instead of writing nulls.
        quarantine_path: Path where a strict run writes records that fail validation.
        single_file: Write each output as a single data file.
        verbatim_csv: Allow multiline quoted CSV values and preserve quoted empty strings.
    """

    strict: bool = False
    quarantine_path: str | None = None
    single_file: bool = False
    verbatim_csv: bool = False


DEFAULT_OPTIONS = JobOptions()


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_feed(
    spark: SparkSession, path: str, feed: Feed, options: JobOptions
) -> DataFrame:
    """Read a feed from CSV files with a header, or from Parquet if the path ends in `.parquet`."""
    if _is_parquet(path):
        return read_parquet(spark, path, feed.schema)
    return read_csv(spark, path, feed.schema, verbatim=options.verbatim_csv)


def stage_feed(
    spark: SparkSession, path: str, feed: Feed, options: JobOptions
) -> DataFrame:
    """Read a feed for a multi-pass job, materializing CSV input so it is parsed only once."""
    df = read_feed(spark, path, feed, options)
    return df if _is_parquet(path) else materialize(df)
