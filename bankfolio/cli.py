"""Build and score customer documents, or run any other job by name.

Pass `@FILE` to read arguments, such as paths, from a file with one argument per line.
"""

import argparse
import inspect
import logging
import sys
import typing
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from bankfolio import catalog
from bankfolio.functions.addresses import BVI
from bankfolio.operators.nesting import OversizedParentError
from bankfolio.plans import name_model, scoring
from bankfolio.plans.documents import run_documents
from bankfolio.plans.full_run import STAGES, RunPaths, run_stages, build_stage_report
from bankfolio.plans.options import JobOptions
from bankfolio.plans.rollup import run_rollup
from bankfolio.plans.strict import StrictValidationError
from bankfolio.session import start_session
from bankfolio.sources.files import SchemaError, write_parquet
from bankfolio.sources.scratch import clear_scratch

_PATH_HELP = {
    "customers": "customer feed: CSV with a header, or a path ending in .parquet",
    "accounts": "account feed: CSV with a header, or a path ending in .parquet",
    "addresses": "address feed: CSV with a header, or a path ending in .parquet",
    "rollup": "Parquet folder of the account rollup",
    "documents": "Parquet folder of the documents",
    "model": "Parquet folder of the name model",
}
_OPTION_HELP = {
    "store_dir": "folder for the job's tables, checkpoints and models; else scratch space",
    "files_per_batch": "most files in one micro-batch (%(default)s)",
    "refit": "learn the model anew, or apply the one in the store",
}


def _dataclass_from_args(cls: type, args: Namespace):
    """Build a dataclass instance from the parsed arguments that match its field names."""
    return cls(**{field.name: getattr(args, field.name) for field in fields(cls)})


def _handle_rollup(spark: SparkSession, args: Namespace) -> None:
    """Nest each customer's accounts, with their count, total and average."""
    run_rollup(
        spark,
        args.customers,
        args.accounts,
        args.rollup,
        _dataclass_from_args(JobOptions, args),
    )


def _documents(spark: SparkSession, args: Namespace) -> None:
    """Parse the addresses and nest them into the stored rollup."""
    options = _dataclass_from_args(JobOptions, args)
    run_documents(spark, args.rollup, args.addresses, args.documents, options)


def _handle_score(spark: SparkSession, args: Namespace) -> None:
    """Count the stored documents that have an address in a country."""
    scored = scoring.run_scoring(spark, args.documents, args.country)
    if args.preview:
        scoring.show_preview(scored, args.preview)
    print(scoring.format_count_report(scored, args.country))


def _handle_name_model(spark: SparkSession, args: Namespace) -> None:
    """Store every customer with a nested full name."""
    options = _dataclass_from_args(JobOptions, args)
    model = name_model.run_name_model(spark, args.customers, args.model, options)
    if args.preview:
        scoring.show_preview(model, args.preview)


def _handle_run(spark: SparkSession, args: Namespace) -> None:
    """Run the rollup, documents and scoring stages, and report on each stage's output."""
    paths = _dataclass_from_args(RunPaths, args)
    options = _dataclass_from_args(JobOptions, args)
    stages_run = run_stages(
        spark,
        paths,
        options,
        country=args.country,
        resume=args.resume,
        stop_after=args.stop_after,
    )
    print(f"Stages run: {', '.join(stages_run) or 'none'}")
    build_stage_report(spark, paths, args.stop_after).show(truncate=False)


def _job_parameters(job: catalog.Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _handle_job(spark: SparkSession, args: Namespace) -> None:
    """Run a job by name on a folder of the bank's tables."""
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _job_parameters(args.job)
    }
    result = args.job(spark, args.data_dir, **job_kwargs)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=False)


def _add_command(
    subparsers, name: str, handler: Callable, *path_options: str
) -> ArgumentParser:
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(handler=handler)
    for option in path_options:
        parser.add_argument(
            f"--{option}", required=True, metavar="PATH", help=_PATH_HELP[option]
        )
    return parser


def _add_file_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--strict", action="store_true", help="stop on bad balances and addresses")
    add(
        "--quarantine-path",
        metavar="PATH",
        help="where a strict run writes what stops it",
    )
    add("--single-file", action="store_true", help="write each output as one data file")
    add(
        "--verbatim-csv",
        action="store_true",
        help="let quoted values span lines or be empty",
    )


def _add_preview_option(parser: ArgumentParser, num_rows: int) -> None:
    help_text = f"print the first rows untruncated ({num_rows} unless given)"
    parser.add_argument(
        "--preview", nargs="?", type=int, const=num_rows, metavar="ROWS", help=help_text
    )


def _add_job_subcommands(parser: ArgumentParser) -> None:
    """Add a subcommand per job, with an option for each parameter after `spark` and `data_dir`."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in catalog.discover_jobs().items():
        command = subparsers.add_parser(
            name, help=catalog.summary(job), description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir", required=True, help="folder of the bank's tables"
        )
        command.add_argument(
            "--output", help="Parquet folder for the result; else it is shown"
        )
        for param in _job_parameters(job):
            arg_type = (*typing.get_args(param.annotation), param.annotation)[0]
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else {"type": arg_type}
            )
            flag = "--" + param.name.replace("_", "-")
            help_text = _OPTION_HELP.get(param.name, "default: %(default)s")
            command.add_argument(flag, default=param.default, help=help_text, **kwargs)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets `handler`, a function of (spark, args)."""
    parser = ArgumentParser(
        prog="bankfolio", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    rollup = _add_command(
        subparsers, "rollup", _handle_rollup, "customers", "accounts", "rollup"
    )
    documents = _add_command(
        subparsers, "documents", _documents, "rollup", "addresses", "documents"
    )
    score = _add_command(subparsers, "score", _handle_score, "documents")
    names = _add_command(
        subparsers, "name-model", _handle_name_model, "customers", "model"
    )
    run = _add_command(
        subparsers, "run", _handle_run, *[field.name for field in fields(RunPaths)]
    )
    _add_job_subcommands(_add_command(subparsers, "job", _handle_job))

    for command in (rollup, documents, names, run):
        _add_file_options(command)
    for command in (score, run):
        command.add_argument(
            "--country", default=BVI, help="country to flag (%(default)s)"
        )
    _add_preview_option(score, scoring.PREVIEW_ROWS)
    _add_preview_option(names, name_model.PREVIEW_ROWS)
    run.add_argument(
        "--resume", action="store_true", help="skip finished, unchanged stages"
    )
    run.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("bankfolio").setLevel(logging.INFO)
    spark = start_session(args.command)
    try:
        args.handler(spark, args)
    except (StrictValidationError, OversizedParentError, SchemaError) as error:
        print(f"bankfolio: {error}", file=sys.stderr)
        return 1
    finally:
        clear_scratch(spark)
    return 0
