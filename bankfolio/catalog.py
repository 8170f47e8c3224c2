"""Registry of jobs the CLI can run by name. Each job is a function of (spark, data_dir, ...)."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "plans.rollup",
    "plans.documents",
    "plans.scoring",
    "plans.name_model",
    "plans.strict",
    "plans.feeds",
    "plans.branch",
    "plans.steps",
    "deliveries.loading",
    "quality.feeds",
    "quality.addresses",
    "quality.documents",
    "reports.countries",
    "reports.balances",
    "reports.estimates",
    "reports.backtest",
    "history.feed_table",
    "history.documents",
    "history.addresses",
    "history.flags",
    "streaming.ingest",
    "streaming.alerts",
    "streaming.summaries",
    "linkage.sharing",
    "linkage.duplicates",
    "linkage.entities",
    "linkage.networks",
    "learning.review_risk",
    "learning.customer_match",
    "learning.address_country",
    "learning.address_parser",
    "learning.segments",
)


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = [import_module(f"bankfolio.{name}") for name in _JOB_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module.__name__)
    }


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
