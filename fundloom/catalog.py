"""Registry of all jobs and reports, keyed by CLI command name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fundloom.plans import (
    market_reports,
    model_jobs,
    news_jobs,
    news_reports,
    price_jobs,
    price_reports,
    sentiment_jobs,
    sentiment_reports,
)
from fundloom.streaming import jobs as stream_jobs

_MODULES = (
    price_jobs,
    price_reports,
    market_reports,
    news_jobs,
    news_reports,
    sentiment_jobs,
    sentiment_reports,
    model_jobs,
    stream_jobs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
