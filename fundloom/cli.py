"""Command-line interface: ``python -m fundloom <job> <data_dir> [options]``.

Each job's options are generated from the keyword-only parameters of its function.
"""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fundloom.catalog import JOBS
from fundloom.defaults import build_default_tables
from fundloom.errors import DataQualityError, MissingColumnsError, MissingOutputError
from fundloom.functions.dates import as_day
from fundloom.models.scorers import SentimentModel
from fundloom.models.transformer import load_onnx_model, load_pretrained_model
from fundloom.sources.outputs import FILE_FORMATS, Output, OutputStore
from fundloom.sources.tables import table_path

log = logging.getLogger("fundloom")

_DATE_OPTIONS = ("start", "end", "run_date", "since", "split")
_OPTION_HELP = {
    "store": "the folder for the job's outputs; without it, a new scratch folder",
    "tickers": "work on these funds instead of the universe table",
    "start": "the first day, for every fund",
    "end": "the end of the date range, for every fund",
    "run_date": "the day that an open end stands for",
    "split": "train on what was known before this day",
    "model": "onnx:<folder>, or a name that transformers can load; without it, the word weights",
    "null_text": "what to score in place of a missing title or description",
    "fill": "carry the last known price over holes",
    "batches": "into how many spans of fetch time to cut the input",
    "poll_seconds": "keep running and look for new files this often",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job_name = options.pop("job")
    spark = _get_or_create_session(job_name)
    try:
        if job_name == "init":
            _write_default_tables(spark, **options)
        elif job_name == "superseded":
            print(*OutputStore(spark, options["store"]).superseded(), sep="\n")
        else:
            _run(JOBS[job_name], spark, **options)
    except (
        AnalysisException,
        DataQualityError,
        MissingColumnsError,
        MissingOutputError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per job, plus ``init`` and ``superseded``."""
    parser = argparse.ArgumentParser(
        "fundloom", description="Fund prices, news and sentiment."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    init_help = "Write a starter universe, search phrases and lexicon where a data folder has none."
    subparsers.add_parser("init", help=init_help, description=init_help).add_argument(
        "data_dir"
    )
    superseded_help = "List the folders in a store that newer versions have replaced. Nothing is removed."
    subparsers.add_parser(
        "superseded", help=superseded_help, description=superseded_help
    ).add_argument("store")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--show", type=int, default=5, help="how many rows to print"
        )
        subparser.add_argument(
            "--output", help="also store the returned rows in this folder"
        )
        subparser.add_argument(
            "--output-format", choices=FILE_FORMATS, default="parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argparse_kwargs(parameter),
                )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    default = (
        dt.datetime.now(dt.UTC).date()
        if parameter.name == "run_date"
        else parameter.default
    )
    help_suffix = "" if default in (None, "") else f" (default: {default})"
    kwargs = {
        "default": default,
        "help": _OPTION_HELP.get(parameter.name, "") + help_suffix,
    }
    if parameter.annotation is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif parameter.annotation in (int, int | None):
        kwargs["type"] = int
    elif parameter.annotation is float:
        kwargs["type"] = float
    elif parameter.name in _DATE_OPTIONS:
        kwargs.update(type=as_day, metavar="YYYY-MM-DD")
    elif parameter.name == "tickers":
        kwargs.update(nargs="+", metavar="TICKER")
    elif parameter.name == "model":
        kwargs["type"] = _model
    elif parameter.name == "file_format":
        kwargs["choices"] = FILE_FORMATS
    return kwargs


def _model(name: str) -> SentimentModel:
    prefix, _, model_dir = name.partition(":")
    return (
        load_onnx_model(model_dir) if prefix == "onnx" else load_pretrained_model(name)
    )


def _get_or_create_session(job_name: str) -> SparkSession:
    """Return the active session or create one. Cluster configuration is left to spark-submit."""
    builder = SparkSession.builder.appName(f"fundloom {job_name}").config(
        "spark.ui.enabled", "false"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _write_default_tables(spark: SparkSession, data_dir: str) -> None:
    for name, df in build_default_tables(spark).items():
        df.write.mode("ignore").parquet(table_path(data_dir, name))


def _run(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    show: int,
    output: str | None,
    output_format: str,
    **options,
) -> None:
    result_df = job(spark, **options)
    if output:
        target = Output(spark, output)
        version = target.write(result_df, output_format, counted=True)
        log.info("wrote %d rows to %s", version.n_rows, version.path)
        result_df = target.read(version)
    if show:
        result_df.show(show)
