"""CSV and Parquet I/O with schema validation by column name."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from bankfolio.functions.csv_text import is_broken
from bankfolio.session import get_task_rows
from bankfolio.sources.filesystem import exists
from bankfolio.sources.scratch import materialize

_CSV_FORMAT = {"header": True, "escape": '"'}


class SchemaError(ValueError):
    """A required input column is missing, ambiguous or of the wrong type."""


class MalformedLineError(ValueError):
    """A CSV line has a quote that neither encloses a whole field nor is escaped within one."""


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: str = ""
) -> list[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        mismatches = []
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            matches = [
                other for other in actual if other.name.lower() == field.name.lower()
            ]
            if len(matches) == 1:
                mismatches += _find_schema_mismatches(
                    matches[0].dataType, field.dataType, field_path
                )
            else:
                mismatches.append(
                    f"{field_path} is {'ambiguous' if matches else 'missing'}"
                )
        return mismatches
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _find_schema_mismatches(actual.elementType, expected.elementType, path)
    if actual == expected or (actual, expected) == (
        TimestampType(),
        TimestampNTZType(),
    ):
        return []
    return [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise `SchemaError` unless every expected field is present with the expected type.

    Nested fields are checked too. Name case, field order and extra fields are ignored.
    """
    mismatches = _find_schema_mismatches(actual, expected)
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str = "input"
) -> DataFrame:
    """Select the columns of `schema`, matching its column order and name casing.

    Validation runs first because `DataFrame.to` would fill a missing column with nulls.
    """
    check_schema(df.schema, schema, source)
    return df.to(schema)


def _check_csv_quoting(spark: SparkSession, path: str) -> None:
    """Fail on malformed quoting, which could make Spark's CSV reader split a record in two."""
    malformed_lines = spark.read.text(path).filter(is_broken(col("value")))
    if malformed_row := malformed_lines.select(
        "_metadata.file_path", left("value", lit(200))
    ).first():
        raise MalformedLineError(
            "{}: unbalanced quotes in the line {!r}".format(*malformed_row)
        )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, verbatim: bool = False
) -> DataFrame:
    """Read the string columns of `schema` from CSV files that share the same header.

    A mismatched header fails the job rather than misaligning columns, and a line with unbalanced
    quotes raises `MalformedLineError`.

    `verbatim` round-trips `write_csv` output exactly: quoted values may span lines, and a quoted
    empty value is an empty string instead of null. Files are not splittable in this mode.
    """
    reader = spark.read.options(**_CSV_FORMAT, enforceSchema=False)
    if verbatim:
        # Use a null marker that never occurs in the data, so only unquoted empty fields are null.
        reader = reader.options(multiLine=True, nullValue=uuid.uuid4().hex)
    else:
        _check_csv_quoting(spark, path)
    return conform_to_schema(reader.csv(path), schema, path)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from Parquet, after validating the files' schema."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    # An explicit schema renames nested fields in the scan, which preserves nested column pruning.
    return spark.read.schema(schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at `path` with CSV files, preserving whitespace in values.

    Each file is capped at `get_task_rows` records because verbatim reads are not splittable.
    """
    df.write.mode("overwrite").option(
        "maxRecordsPerFile", get_task_rows(df.sparkSession)
    ).options(
        **_CSV_FORMAT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(
        path
    )


def write_parquet(df: DataFrame, path: str, *, single_file: bool = False) -> DataFrame:
    """Overwrite the Parquet directory at `path` and return a DataFrame that reads from it.

    Existing output is only overwritten once the new data is materialized in scratch storage, so a
    job that fails on bad data leaves the last successful output readable.

    `single_file` is intended for small exports. It adds a shuffle so that only the write runs in
    a single task and upstream stages stay parallel.
    """
    if exists(df.sparkSession, path):
        df = materialize(df)
    (df.repartition(1) if single_file else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
