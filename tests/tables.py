"""Helpers for writing small bank datasets in tests."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankfolio import schemas
from bankfolio.sources.warehouse import stored_schema

SCHEMAS = {
    **{feed.table: feed.schema for feed in schemas.FEEDS},
    **{feed.change_table: feed.change_schema for feed in schemas.FEEDS},
    "feed_files": schemas.DELIVERED_FILE,
    "branch_documents": schemas.BRANCH_DOCUMENT,
    "country_spellings": schemas.COUNTRY_SPELLING,
    "risk_countries": schemas.RISK_COUNTRY,
    "review_labels": schemas.REVIEW_LABEL,
    "match_labels": schemas.MATCH_LABEL,
}

# Both addresses are synthetic test data.
BVI_ADDRESS = "1, Quay Street, Road Town, British Virgin Islands"
NON_BVI_ADDRESS = "12, Elm Road, Leeds, United Kingdom"


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=offset)


def make_change(
    change_id: int, changed: float, *record, logged: float | None = None, deleted=False
):
    """Build a change log row, with `changed` and `logged` given as day offsets."""
    return (
        change_id,
        day(changed),
        day(changed if logged is None else logged),
        deleted,
        *record,
    )


def _arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return pa.table(columns, schema=arrow_schema)


def append_rows(folder: Path | str, table: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    part_path = table_dir / f"{part_index:04}.parquet"
    pq.write_table(_arrow_table(rows, stored_schema(SCHEMAS[table])), part_path)
    # Streaming sources read files in modification time order, so timestamps must be distinct.
    os.utime(part_path, (time.time() + part_index,) * 2)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all bank tables, leaving unspecified tables empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def create_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow so its data is held in the JVM, making queries much faster."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
