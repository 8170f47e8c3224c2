"""Test file I/O, scratch storage and keyed tables."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import StructType

from bankfolio.plans.rollup import customer_accounts
from bankfolio.schemas import BRANCH_DOCUMENT, CUSTOMER, RAW_ADDRESS
from bankfolio.sources.files import (
    MalformedLineError,
    SchemaError,
    read_csv,
    read_parquet,
    write_csv,
    write_parquet,
)
from bankfolio.sources.keyed_table import KeyedTable
from bankfolio.sources.scratch import (
    SHARED_FOLDER_SETTING,
    clear_scratch,
    materialize,
    scratch_path,
)
from bankfolio.sources.warehouse import Warehouse
from tests.tables import create_df, collect_sorted_rows, write_tables

KEY_VALUE_SCHEMA = "key string, value int"


def test_csv_columns_resolve_by_name(spark, tmp_path):
    path = tmp_path / "addresses.csv"
    path.write_bytes(
        b'ADDRESS,note,customerId,addressId\r\n"1, ""Old"" Row",x,C1,D1\r\n"",x,,D2'
    )
    addresses_df = read_csv(spark, str(path), RAW_ADDRESS)
    assert addresses_df.schema == RAW_ADDRESS
    assert collect_sorted_rows(addresses_df) == [
        ("D1", "C1", '1, "Old" Row'),
        ("D2", None, None),
    ]


@pytest.mark.parametrize(
    "header", ["customerId,forename", "customerId,forename,surname,Surname"]
)
def test_csv_rejects_missing_or_duplicate_columns(spark, tmp_path, header):
    (tmp_path / "customers.csv").write_text(f"{header}\nC1,Ann\n")
    with pytest.raises(SchemaError, match="surname is missing"):
        read_csv(spark, str(tmp_path), CUSTOMER)


def test_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("customerId,forename,surname\nC1,Ann,Lee\n")
    (tmp_path / "b.csv").write_text("customerId,surname,forename\nC2,Kay,Bo\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), CUSTOMER).collect()


def test_multiline_csv_value_is_not_split_into_two_records(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(
        'customerId,forename,surname\nC1,"Two\nLines",B\n'
    )
    with pytest.raises(MalformedLineError, match="customers.csv.*Two"):
        read_csv(spark, str(tmp_path), CUSTOMER)
    verbatim_df = read_csv(spark, str(tmp_path), CUSTOMER, verbatim=True)
    assert collect_sorted_rows(verbatim_df) == [("C1", "Two\nLines", "B")]


def test_verbatim_csv_round_trip_preserves_all_values(spark, tmp_path):
    edge_cases = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "#",
        "a\nb",
        "a\r\nb",
    ]
    edge_cases += ["\r", "\n", "\0", "\ufeff", "null", "customerId", "x" * 10_000]
    rows = [(first, second, first) for first in edge_cases for second in edge_cases]
    customers_df = create_df(spark, [*rows, tuple(CUSTOMER.names)], CUSTOMER)
    write_csv(customers_df, str(tmp_path / "out"))
    actual_df = read_csv(spark, str(tmp_path / "out"), CUSTOMER, verbatim=True)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(customers_df)
    assert collect_sorted_rows(actual_df, "forename") == collect_sorted_rows(
        customers_df, "forename"
    )


def test_parquet_schema_validation_includes_nested_fields(spark, odd_bank, tmp_path):
    path = str(tmp_path / "documents")
    invalid_columns = {
        "accounts": transform(
            "accounts", lambda account: account.dropFields("balance")
        ),
        "documentId": col("documentId").cast("string"),
    }
    write_parquet(
        Warehouse(spark, odd_bank).branch_documents.withColumns(invalid_columns), path
    )
    with pytest.raises(
        SchemaError, match="documentId is string.*accounts.balance is missing"
    ):
        read_parquet(spark, path, BRANCH_DOCUMENT)


def test_write_parquet_overwrites_output_and_supports_single_file(spark, tmp_path):
    output_dir = tmp_path / "out"
    write_parquet(spark.range(100, numPartitions=4), str(output_dir))
    output_df = write_parquet(
        spark.range(3, numPartitions=3), str(output_dir), single_file=True
    )
    assert collect_sorted_rows(output_df) == [(0,), (1,), (2,)]
    assert len(list(output_dir.glob("*.parquet"))) == 1


def test_balance_overflow_preserves_previous_rollup(spark, tmp_path):
    def run_rollup(name: str, balance: int) -> None:
        accounts = [("C1", account_id, str(balance)) for account_id in ("A1", "A2")]
        customers = [("C1", "Ann", "Lee")]
        data_dir = write_tables(
            tmp_path / name, raw_customers=customers, raw_accounts=accounts
        )
        customer_accounts(spark, data_dir, str(tmp_path))

    run_rollup("sound", 5)
    with pytest.raises(Exception, match="exceeds 64 bits"):
        run_rollup("overflowing", 2**62)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rollup")), "totalBalance"
    ) == [(10,)]


def test_scratch_uses_shared_dir_and_clears_only_its_own_tables(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    other_app_dir = shared_dir / "another-application"
    other_app_dir.mkdir()
    (file_uri,) = materialize(spark.range(5, numPartitions=1)).inputFiles()
    scratch_file = Path(file_uri.removeprefix("file://"))
    assert shared_dir in scratch_file.parents
    clear_scratch(spark)
    assert other_app_dir.exists() and not scratch_file.exists()


def test_scratch_path_requires_shared_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_path(SimpleNamespace(sparkContext=sc, conf={}))


def test_local_mode_falls_back_to_temp_dir_without_modifying_session():
    sc = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    path = scratch_path(SimpleNamespace(sparkContext=sc, conf={}))
    assert path.startswith(Path(tempfile.gettempdir()).as_uri())


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["key"],
        max_deltas=2,
    )
    table.create(
        create_df(spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], KEY_VALUE_SCHEMA)
    )
    return table


def test_keyed_table_replaces_all_rows_of_a_key(spark, table):
    original_df = table.read()
    table.upsert(create_df(spark, [("a", 10), ("c", 30)], KEY_VALUE_SCHEMA))
    keys_df = create_df(spark, [("b",), ("c",)], "key string")
    table.replace(keys_df, create_df(spark, [("c", 31), ("c", 32)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (None, 3),
        ("a", 10),
        ("c", 31),
        ("c", 32),
    ]
    assert collect_sorted_rows(table.read(lambda df: df.join(keys_df, "key"))) == [
        ("c", 31),
        ("c", 32),
    ]
    assert collect_sorted_rows(original_df) == [(None, 3), ("a", 1), ("a", 1), ("b", 2)]


def test_keyed_table_ignores_uncommitted_write(spark, table, tmp_path):
    expected = collect_sorted_rows(table.read())
    table.upsert(create_df(spark, [("b", 20)], KEY_VALUE_SCHEMA))
    # Simulate a failure between writing the data and writing the commit marker.
    next((tmp_path / "commits").glob("[0-9]*-delta")).unlink()
    assert collect_sorted_rows(table.read()) == expected
    table.upsert(create_df(spark, [("c", 4)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [*expected, ("c", 4)]


def test_keyed_table_compacts_deltas_into_snapshot(spark, table):
    unchanged_files = table.read(
        around=create_df(spark, [("b",)], "key string")
    ).inputFiles()
    for value in range(3):
        table.upsert(create_df(spark, [("a", value)], KEY_VALUE_SCHEMA))
    assert set(unchanged_files) < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 2), ("b", 2)]
    assert all("-snapshot/" in file for file in table.read().inputFiles())


def test_keyed_table_must_be_created_before_upsert(spark, tmp_path):
    missing_table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    with pytest.raises(FileNotFoundError):
        missing_table.upsert(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
