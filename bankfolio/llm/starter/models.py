"""Default models, each trained in a few seconds on first use and cached per process."""

from functools import cache

from bankfolio.llm.html_extraction import BlockLabeller, fit_block_labeller
from bankfolio.llm.licenses import LicenseModel, fit_license_model
from bankfolio.llm.secret_scan import SecretModel, fit_secret_model
from bankfolio.llm.starter import findings, notices, pages


@cache
def block_labeller() -> BlockLabeller:
    return fit_block_labeller(pages.labelled_pages())


@cache
def license_model() -> LicenseModel:
    return fit_license_model(notices.labelled_paragraphs(), notices.templates())


@cache
def secret_model() -> SecretModel:
    return fit_secret_model(findings.labelled_lines())
