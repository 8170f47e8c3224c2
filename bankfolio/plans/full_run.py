"""Resumable pipeline that runs the rollup, documents and scoring stages.

Each completed stage writes a checkpoint record to its data directory, with its output metrics and
a fingerprint of the files it read and wrote. A resumed run skips stages whose fingerprint still
matches. Partially written output either has no checkpoint or no longer matches its fingerprint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    size,
    xxhash64,
)

from bankfolio.functions.addresses import BVI
from bankfolio.plans.documents import run_documents
from bankfolio.plans.options import DEFAULT_OPTIONS, JobOptions, read_feed
from bankfolio.plans.rollup import run_rollup
from bankfolio.plans.scoring import run_scoring
from bankfolio.plans.strict import find_all_violations, raise_on_violations
from bankfolio.schemas import ACCOUNTS, ADDRESSES, CUSTOMERS
from bankfolio.sources.filesystem import exists, read_json, write_json

STAGES = ("rollup", "documents", "scoring")

_REPORT_SCHEMA = (
    "stage string, rowCount bigint, nestedAccounts bigint, nestedAddresses bigint, "
    "flaggedCustomers bigint"
)


@dataclass(frozen=True)
class RunPaths:
    """Paths of a run's three input feeds and two Parquet output directories."""

    customers: str
    accounts: str
    addresses: str
    rollup: str
    documents: str

    def used_by(self, stage: str) -> list[str]:
        """Return the paths a stage reads or writes. The last one holds its checkpoint."""
        return {
            "rollup": [self.customers, self.accounts, self.rollup],
            "documents": [self.rollup, self.addresses, self.documents],
            "scoring": [self.documents],
        }[stage]

    def record_of(self, stage: str) -> str:
        return f"{self.used_by(stage)[-1]}/_stages/{stage}.json"


def _compute_fingerprint(
    spark: SparkSession, paths: Sequence[str], settings: str
) -> str:
    """Fingerprint file metadata to detect added, removed or rewritten files. Reads no content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_hash = xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, checksum = files.agg(F.count("*"), F.sum(file_hash)).first()
    return f"{count} files, checksum {checksum}, {settings}"


def _is_finished(
    spark: SparkSession, paths: RunPaths, stage: str, settings: str
) -> bool:
    if not exists(spark, paths.record_of(stage)):
        return False
    # A truncated checkpoint yields a null fingerprint or no rows.
    reader = spark.read.schema("fingerprint string").option("ignoreCorruptFiles", True)
    saved_fingerprints = [
        row.fingerprint for row in reader.json(paths.record_of(stage)).take(1)
    ]
    return saved_fingerprints == [
        _compute_fingerprint(spark, paths.used_by(stage), settings)
    ]


def _count_expressions(df: DataFrame) -> list[Column]:
    """Return the count expressions that apply to a stage's output columns."""

    def count_elements(array_col: str) -> Column:
        return coalesce(F.sum(size(f"{array_col}.customerId")), lit(0))

    exprs_by_column = {
        "customerId": F.count("*").alias("rowCount"),
        "accounts": count_elements("accounts").alias("nestedAccounts"),
        "address": count_elements("address").alias("nestedAddresses"),
        "linkToBVI": count_if("linkToBVI").alias("flaggedCustomers"),
    }
    return [expr for column, expr in exprs_by_column.items() if column in df.columns]


def _compute_metrics(df: DataFrame) -> dict[str, int]:
    return df.agg(*_count_expressions(df)).first().asDict()


def _run_with_metrics(
    job: Callable[..., DataFrame], options: JobOptions
) -> dict[str, int]:
    """Run a job that writes a table, collecting its metrics during the write."""
    if options.single_file:
        # An observation upstream of the single-file shuffle would double-count on task retry.
        return _compute_metrics(job(options))
    observation = Observation()
    job(options, observe=lambda df: df.observe(observation, *_count_expressions(df)))
    return observation.get


def _compute_scoring_metrics(
    spark: SparkSession, paths: RunPaths, country: str
) -> dict[str, int]:
    """Count flagged customers and reuse the documents metrics, since scoring only adds the flag."""
    checkpoint = read_json(spark, paths.record_of("documents"))
    metrics = {
        name: checkpoint[name]
        for name in ("rowCount", "nestedAccounts", "nestedAddresses")
    }
    return metrics | _compute_metrics(
        run_scoring(spark, paths.documents, country).select("linkToBVI")
    )


def _check_feeds(spark: SparkSession, paths: RunPaths, options: JobOptions) -> None:
    """Validate all feeds up front to fail fast, before any stage overwrites its output."""
    customers = read_feed(spark, paths.customers, CUSTOMERS, options)
    accounts = read_feed(spark, paths.accounts, ACCOUNTS, options)
    addresses = read_feed(spark, paths.addresses, ADDRESSES, options)
    if options.strict:
        raise_on_violations(
            find_all_violations(customers, accounts, addresses), options.quarantine_path
        )


def run_stages(
    spark: SparkSession,
    paths: RunPaths,
    options: JobOptions = DEFAULT_OPTIONS,
    *,
    country: str = BVI,
    resume: bool = False,
    stop_after: str = STAGES[-1],
) -> list[str]:
    """Run the stages up to and including `stop_after` and return the names of those executed.

    A fresh run overwrites all existing output; with `resume`, completed stages are skipped.
    """
    _check_feeds(spark, paths, options)
    stage_options = replace(options, strict=False, quarantine_path=None)
    rollup_job = partial(
        run_rollup, spark, paths.customers, paths.accounts, paths.rollup
    )
    documents_job = partial(
        run_documents, spark, paths.rollup, paths.addresses, paths.documents
    )
    jobs: dict[str, Callable[[], dict[str, int]]] = {
        "rollup": lambda: _run_with_metrics(rollup_job, stage_options),
        "documents": lambda: _run_with_metrics(documents_job, stage_options),
        "scoring": lambda: _compute_scoring_metrics(spark, paths, country),
    }
    executed_stages = []
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        settings = country if stage == "scoring" else repr(stage_options)
        if resume and _is_finished(spark, paths, stage, settings):
            continue
        checkpoint = {"stage": stage, **jobs[stage]()}
        checkpoint["fingerprint"] = _compute_fingerprint(
            spark, paths.used_by(stage), settings
        )
        write_json(spark, paths.record_of(stage), checkpoint)
        executed_stages.append(stage)
    return executed_stages


def build_stage_report(
    spark: SparkSession, paths: RunPaths, last_stage: str = STAGES[-1]
) -> DataFrame:
    """Return the row, nested record and flagged customer counts of each completed stage."""
    checkpoint_paths = [
        paths.record_of(stage) for stage in STAGES[: STAGES.index(last_stage) + 1]
    ]
    report = spark.read.schema(_REPORT_SCHEMA).json(checkpoint_paths)
    return report.orderBy(array_position(lit(list(STAGES)), col("stage")))
