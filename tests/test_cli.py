"""Test the CLI in-process, using the shared Spark session."""

import datetime as dt

import pytest

from fundloom.catalog import JOBS
from fundloom.cli import build_parser, main
from fundloom.sources.outputs import OutputStore
from tests.support import values

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_init_does_not_overwrite_existing_tables(spark, awkward_dir):
    assert main(["init", awkward_dir]) == 0
    assert "QQQ" not in values(JOBS["search_requests"](spark, awkward_dir), "ticker")


def test_options_are_passed_to_job(spark, awkward_dir, store, capsys):
    build_args = ["build_processed_prices", awkward_dir, "--store", store, "--no-warn"]
    assert main([*build_args, "--strict"]) == 1
    assert main([*build_args, "--file-format", "csv", "--show", "2"]) == 0
    assert "only showing top 2 rows" in capsys.readouterr().out
    assert OutputStore(spark, store)["processed_prices_csv"].exists()
    assert main(["superseded", store]) == 0
    assert (
        f"{store}/rejected_price_files/v00000001"
        in capsys.readouterr().out.splitlines()
    )


def test_invalid_date_is_a_usage_error(awkward_dir):
    with pytest.raises(SystemExit) as exc_info:
        main(["collect_ticker_news", awkward_dir, "--start", "2024-02-30"])
    assert exc_info.value.code == 2
