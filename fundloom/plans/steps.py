"""Pipeline steps shared by several jobs."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundloom.errors import DataQualityError
from fundloom.operators.universe import (
    get_valid_funds,
    rejected_funds,
    create_universe,
    with_date_bounds,
)
from fundloom.plans.inputs import InputTables
from fundloom.sources.outputs import Output, OutputStore

log = logging.getLogger(__name__)


def set_aside(
    rejected_df: DataFrame, output: Output, description: str, strict: bool = False
) -> None:
    """Quarantine rejected rows. If there are any, log a warning, or raise if ``strict`` is set."""
    version = output.write(rejected_df, counted=True)
    if version.n_rows and strict:
        raise DataQualityError(
            f"found {version.n_rows} {description}; see {version.path}"
        )
    if version.n_rows:
        log.warning("set aside %d %s in %s", version.n_rows, description, version.path)


def select_funds(
    inputs: InputTables,
    outputs: OutputStore,
    tickers: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Return the funds to process: ``tickers`` if given, otherwise the universe table.

    Invalid universe rows are quarantined. ``start`` and ``end`` override each fund's date bounds.
    """
    if tickers is not None:
        return get_valid_funds(
            with_date_bounds(create_universe(inputs.spark, tickers), start, end)
        )
    universe = with_date_bounds(inputs.table("fund_universe"), start, end)
    set_aside(
        rejected_funds(universe),
        outputs["rejected_funds"],
        "funds with unreadable dates",
    )
    return get_valid_funds(universe)
