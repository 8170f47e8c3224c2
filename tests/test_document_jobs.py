"""Test the document jobs end to end, from CSV input to stored output, mostly through the CLI.

All customers, accounts and addresses are synthetic.
"""

from dataclasses import asdict
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from bankfolio.cli import main
from bankfolio.plans import branch, feeds
from bankfolio.plans.full_run import STAGES, RunPaths, run_stages, build_stage_report
from bankfolio.plans.options import JobOptions
from bankfolio.plans.rollup import clean_customer_accounts, run_rollup
from bankfolio.plans.scoring import flagged_customer_extract
from bankfolio.plans.strict import StrictValidationError
from bankfolio.schemas import DOCUMENT, NAME_MODEL, RAW_ACCOUNT, RAW_ADDRESS, ROLLUP
from bankfolio.sources.files import read_csv
from bankfolio.sources.warehouse import Warehouse
from tests.tables import NON_BVI_ADDRESS, BVI_ADDRESS, collect_sorted_rows, write_tables

FEED_FILES = {
    "customers": "customerId,forename,surname\nC1,Ann,Lee\nC2,Bo,Kay\nC2,Bo,Kay\nC3,Cy,Ray\n",
    "accounts": (
        "balance,accountId,customerId\n"
        "60,A3,C1\n40,A1,C1\n0,A2,C1\n7,A5,C2\n5,A4,C2\nclosed,A6,nobody\n"
    ),
    "addresses": (
        f'addressId,customerId,address\nD2,C1,"{BVI_ADDRESS}"\nD1,C1,"{BVI_ADDRESS}"\nD3,C2,"{NON_BVI_ADDRESS}"\n'
    ),
}
FULL_REPORT = [
    ("documents", 3, 7, 3, None),
    ("rollup", 3, 7, None, None),
    ("scoring", 3, 7, 3, 1),
]


@pytest.fixture
def paths(tmp_path) -> RunPaths:
    for name, content in FEED_FILES.items():
        (tmp_path / name).write_text(content)
    return RunPaths(
        *[str(tmp_path / name) for name in (*FEED_FILES, "rollup", "documents")]
    )


def command(name: str, paths: RunPaths, *path_keys: str) -> list[str]:
    return [
        name,
        *[f"--{key}={path}" for key, path in asdict(paths).items() if key in path_keys],
    ]


def add_line(path: str, line: str) -> None:
    with open(path, "a") as file:
        print(line, file=file)


def test_rollup_documents_and_score_jobs_chain_through_parquet(spark, paths, capsys):
    assert (
        main([*command("rollup", paths, "customers", "accounts", "rollup"), "--strict"])
        == 0
    )
    rollup_df = spark.read.parquet(paths.rollup)
    assert rollup_df.schema == ROLLUP
    assert collect_sorted_rows(
        rollup_df, "customerId", "accounts.accountId", *ROLLUP.names[-3:]
    ) == [
        ("C1", ["A1", "A2", "A3"], 3, 100, 100 / 3),
        ("C2", ["A4", "A4", "A5", "A5"], 4, 24, 6.0),
        ("C3", [], 0, 0, 0.0),
    ]

    main(
        [
            *command("documents", paths, "rollup", "addresses", "documents"),
            "--single-file",
        ]
    )
    documents_df = spark.read.parquet(paths.documents)
    assert documents_df.schema == DOCUMENT and len(documents_df.inputFiles()) == 1
    assert collect_sorted_rows(
        documents_df, "customerId", "address.addressId", "address.number"
    ) == [
        ("C1", ["D1", "D2"], [1, 1]),
        ("C2", ["D3"], [12]),
        ("C3", [], []),
    ]

    main([*command("score", paths, "documents"), "--preview"])
    stdout = capsys.readouterr().out
    assert BVI_ADDRESS in stdout
    assert stdout.endswith("Customers with an address in British Virgin Islands: 1\n")
    main([*command("score", paths, "documents"), "--country", "Canada"])
    assert capsys.readouterr().out == "Customers with an address in Canada: 0\n"


def test_name_model_reads_args_from_file_and_overwrites_output(spark, paths, tmp_path):
    model_path = tmp_path / "model"
    (tmp_path / "paths.txt").write_text(
        f"--customers={paths.customers}\n--model={model_path}\n"
    )
    for _ in range(2):
        assert main(["name-model", f"@{tmp_path}/paths.txt", "--preview"]) == 0
    stored_df = spark.read.parquet(str(model_path))
    assert stored_df.schema == NAME_MODEL
    assert collect_sorted_rows(stored_df, "fullname.firstName") == [
        ("Ann",),
        ("Bo",),
        ("Bo",),
        ("Cy",),
    ]


def test_job_runs_by_name_with_job_specific_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        branch_documents=[(1, "C1", "Ann", "Lee", [], [("D1", "C1", NON_BVI_ADDRESS)])],
    )
    output_path = str(tmp_path / "out")
    args = [
        "job",
        "has_address_in_country",
        "--data-dir",
        data_dir,
        "--output",
        output_path,
    ]
    assert main([*args, "--country", "UNITED KINGDOM"]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(1, "C1", True)]


def test_rejects_rollup_input_with_wrong_schema(spark, paths, capsys):
    spark.range(1).write.parquet(paths.rollup)
    assert main(command("documents", paths, "rollup", "addresses", "documents")) == 1
    assert "accounts is missing" in capsys.readouterr().err


def test_invalid_balance_yields_null_aggregates_or_fails_in_strict_mode(spark, paths):
    add_line(paths.accounts, "12.7,A9,C3")
    rollup_paths = (paths.customers, paths.accounts, paths.rollup)
    lenient_df = run_rollup(spark, *rollup_paths).filter("customerId = 'C3'")
    with pytest.raises(StrictValidationError, match="A9"):
        run_rollup(spark, *rollup_paths, JobOptions(strict=True))
    assert collect_sorted_rows(lenient_df, *ROLLUP.names[-3:]) == [(1, None, None)]


def test_failed_strict_run_quarantines_rows_and_leaves_output_unchanged(
    spark, paths, tmp_path, capsys
):
    args = [*command("run", paths, *asdict(paths)), "--strict"]
    assert main(args) == 0
    output_files = sorted(tmp_path.glob("*/*.parquet"))
    add_line(paths.addresses, "D9,nobody,no fixed address")

    quarantine_path = tmp_path / "quarantine" / "blockers"
    assert main([*args, f"--quarantine-path={quarantine_path}"]) == 1
    assert "D9" in capsys.readouterr().err
    assert sorted(tmp_path.glob("*/*.parquet")) == output_files
    quarantined_rows = collect_sorted_rows(spark.read.parquet(str(quarantine_path)))
    assert quarantined_rows == [("documents", "D9", "nobody", "no fixed address")]


def test_resume_runs_only_missing_or_stale_stages(spark, paths):
    assert run_stages(spark, paths, stop_after="rollup") == ["rollup"]
    assert run_stages(spark, paths, resume=True) == ["documents", "scoring"]
    assert run_stages(spark, paths, resume=True) == []
    assert collect_sorted_rows(build_stage_report(spark, paths)) == FULL_REPORT
    assert run_stages(spark, paths, resume=True, country="Canada") == ["scoring"]

    add_line(paths.addresses, f'D4,C3,"{BVI_ADDRESS}"')
    assert run_stages(spark, paths, resume=True) == ["documents", "scoring"]
    assert collect_sorted_rows(build_stage_report(spark, paths))[-1] == (
        "scoring",
        3,
        7,
        4,
        2,
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_stage_counts_handle_empty_feeds_nulls_and_duplicates(
    spark, paths, single_file
):
    def run_and_get_counts(**feed_lines: str) -> list[tuple]:
        for name, content in FEED_FILES.items():
            header = content.partition("\n")[0]
            Path(getattr(paths, name)).write_text(
                f"{header}\n{feed_lines.get(name, '')}"
            )
        run_stages(spark, paths, JobOptions(single_file=single_file))
        return [
            row[1:] for row in collect_sorted_rows(build_stage_report(spark, paths))
        ]

    assert run_and_get_counts() == [(0, 0, 0, None), (0, 0, None, None), (0, 0, 0, 0)]
    assert run_and_get_counts(
        customers="C1,Ann,\nC1,Ann,\n,Bo,Kay\n,Bo,Kay\n",
        accounts=",,C1\n5,A2,\n",
        addresses=f'D1,C1,\nD1,C1,\n,C1,"{BVI_ADDRESS}"\nD2,,"{BVI_ADDRESS}"\n',
    ) == [(2, 2, 3, None), (2, 2, None, None), (2, 2, 3, 1)]


def test_resume_reruns_stages_with_partial_output(spark, paths):
    assert run_stages(spark, paths) == list(STAGES)
    next(Path(paths.documents).glob("*.parquet")).unlink()
    assert run_stages(spark, paths, resume=True) == ["documents", "scoring"]
    # Simulate an interrupted write with a truncated stage record.
    Path(paths.record_of("scoring")).write_text('{"stage": "scor')
    assert run_stages(spark, paths, resume=True) == ["scoring"]
    assert collect_sorted_rows(build_stage_report(spark, paths)) == FULL_REPORT


@pytest.mark.parametrize("job", [feeds.parse_address_table, branch.parse_address_array])
def test_strict_parsing_reports_address_id_despite_column_pruning(spark, tmp_path, job):
    def write_dataset(name: str, addresses: list[tuple]) -> str:
        documents = [
            (1, "C1", "Ann", "Lee", [], [None, *addresses]),
            (2, "C2", "", "", [], None),
        ]
        return write_tables(
            tmp_path / name, raw_addresses=addresses, branch_documents=documents
        )

    valid_addresses = [("D1", "C1", BVI_ADDRESS), ("D2", "C1", NON_BVI_ADDRESS)]
    assert job(spark, write_dataset("sound", valid_addresses), strict=True).count() == 2
    with pytest.raises(SparkRuntimeException, match="addressId D7"):
        job(
            spark,
            write_dataset("damaged", [*valid_addresses, ("D7", "C1", None)]),
            strict=True,
        ).count()


def test_flattened_feeds_round_trip_through_csv(spark, odd_bank, tmp_path):
    records_df = branch.flatten_documents(spark, odd_bank, str(tmp_path))
    addresses_df = read_csv(
        spark, str(tmp_path / "addresses_csv"), RAW_ADDRESS, verbatim=True
    )
    expected_df = records_df.filter("kind = 'address'")
    assert collect_sorted_rows(addresses_df) == collect_sorted_rows(
        expected_df, "recordId", "customerId", "address"
    )
    accounts_df = read_csv(
        spark, str(tmp_path / "accounts_csv"), RAW_ACCOUNT, verbatim=True
    )
    expected_df = records_df.filter("kind = 'account'").withColumn(
        "text", records_df.balance.cast("string")
    )
    assert collect_sorted_rows(accounts_df) == collect_sorted_rows(
        expected_df, "customerId", "recordId", "text"
    )


def test_merge_ignores_duplicate_documents(spark, odd_bank):
    warehouse = Warehouse(spark, odd_bank)
    main_feeds = (warehouse.customers, warehouse.accounts, warehouse.addresses)
    documents_df = warehouse.branch_documents
    expected_df = branch.merge_documents(*main_feeds, documents_df)
    assert collect_sorted_rows(
        branch.merge_documents(*main_feeds, documents_df.union(documents_df))
    ) == collect_sorted_rows(expected_df)


def test_clean_rollup_quarantines_invalid_accounts(spark, tmp_path):
    invalid_accounts = [("C1", None, "5"), ("C1", "A2", "1e5")]
    accounts = [
        ("C1", "A1", "5"),
        ("C1", "A1", "9"),
        ("C1", "A1", "9"),
        *invalid_accounts,
    ]
    data_dir = write_tables(
        tmp_path, raw_customers=[("C1", "Ann", "Lee")] * 2, raw_accounts=accounts
    )
    rollup_df = clean_customer_accounts(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(rollup_df, "numberAccounts", "totalBalance") == [(1, 9)]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "accounts_set_aside")))
        == invalid_accounts
    )


def test_extract_overwrites_previous_output_with_single_file(spark, odd_bank, tmp_path):
    addresses = [
        ("D1", "C1", BVI_ADDRESS),
        ("D2", "C1", BVI_ADDRESS),
        ("D3", "C1", None),
    ]
    data_dir = write_tables(
        tmp_path, raw_customers=[("C1", "Ann", "Lee")], raw_addresses=addresses
    )
    flagged_customer_extract(spark, odd_bank, str(tmp_path))
    extract_df = flagged_customer_extract(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(extract_df) == [("C1", "Ann", "Lee", [BVI_ADDRESS], 1)]
    assert len(list((tmp_path / "extract").glob("*.parquet"))) == 1
