"""Parsing of delivered files. Each file is parsed in the task that reads it, with no shuffle.

A file is valid if it has a well-formed header that lists each of its feed's columns exactly once,
in any order and letter case. Every data line becomes either a record or a rejected line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
)

from bankfolio.functions.csv_text import (
    field_value,
    file_lines,
    header_line,
    is_broken,
    split_csv_line,
)
from bankfolio.operators.records import with_parsed_address, with_typed_balance
from bankfolio.schemas import ACCOUNTS, ADDRESSES, DELIVERED_FILE, FEEDS, Feed

STATUS_OK = "ok"


def _required_columns(feed_name: Column) -> Column:
    """Return a feed's sorted lowercase column names, or null for an unknown feed."""
    return coalesce(
        *[
            when(
                feed_name == feed.name,
                lit(sorted(name.lower() for name in feed.columns)),
            )
            for feed in FEEDS
        ]
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add the lowercase `header` names and the `status`: "ok", "empty" or "bad_header"."""
    line = col("headerLine")
    required = _required_columns(col("feed"))
    header_names = transform(
        split_csv_line(line), lambda field: lower(field_value(field))
    )
    found = sort_array(F.filter("header", lambda name: array_contains(required, name)))
    status = (
        when(line == "", "empty")
        .when(found == required, STATUS_OK)
        .otherwise("bad_header")
    )
    return (
        files.withColumn("headerLine", header_line(col("content")))
        .withColumn("header", header_names)
        .withColumn("status", status)
    )


def with_line_counts(files: DataFrame) -> DataFrame:
    """Add the `status` and the `dataLines`, `brokenLines` and `raggedLines` counts."""
    non_empty = array_remove(file_lines(col("content")), "")
    broken = F.filter("data", is_broken)
    ragged = F.filter(
        "data", lambda line: array_size(split_csv_line(line)) != size("header")
    )
    return (
        with_header(files)
        .withColumn("data", F.filter(non_empty, lambda _, index: index > 0))
        .select(
            *files.columns,
            "status",
            size("data").cast("bigint").alias("dataLines"),
            size(broken).cast("bigint").alias("brokenLines"),
            when(col("status") == STATUS_OK, size(ragged).cast("bigint")).alias(
                "raggedLines"
            ),
        )
    )


def _explode_data_lines(files: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per non-empty line after the header. Expects the output of `with_header`."""
    return (
        files.withColumn("lines", file_lines(col("content")))
        .select(
            *keep_cols,
            "lines",
            array_position("lines", col("headerLine")).alias("headerAt"),
        )
        .select("*", posexplode_outer("lines").alias("place", "lineText"))
        .withColumn("lineNumber", col("place") + 1)
        .filter((col("lineNumber") > col("headerAt")) & (col("lineText") != ""))
    )


def parse_feed_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's valid files into records with `fileId`, typed balances and address fields."""
    valid_files = with_header(files.filter(col("feed") == feed.name)).filter(
        col("status") == STATUS_OK
    )
    column_indexes = [
        (array_position("header", column.lower()) - 1).cast("int").alias(f"{column}At")
        for column in feed.columns
    ]
    values = [
        field_value(get("fields", col(f"{column}At"))).alias(column)
        for column in feed.columns
    ]
    records = (
        _explode_data_lines(valid_files, "fileId", *column_indexes)
        .filter(~is_broken(col("lineText")))
        .withColumn("fields", split_csv_line(col("lineText")))
        .select("fileId", *values)
    )
    if feed == ACCOUNTS:
        return with_typed_balance(records)
    if feed == ADDRESSES:
        return with_parsed_address(records)
    return records


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the invalid files with their full content and `status`."""
    invalid_files = with_header(files).filter(col("status") != STATUS_OK)
    return invalid_files.select(*DELIVERED_FILE.names, "status")


def rejected_lines(files: DataFrame) -> DataFrame:
    """Return all data lines of invalid files and broken lines of valid files, with a `reason`."""
    is_valid_file = col("status") == STATUS_OK
    reason = when(is_valid_file, "broken_quotes").otherwise("bad_header")
    return (
        _explode_data_lines(with_header(files), "fileId", "status")
        .filter(~is_valid_file | is_broken(col("lineText")))
        .select("fileId", "lineNumber", reason.alias("reason"), "lineText")
    )
