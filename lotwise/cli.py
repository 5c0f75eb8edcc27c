"""Command-line interface: ``python -m lotwise <job> --source <folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lotwise.plans import (
    cleaning,
    crawl,
    features,
    files,
    item_fields,
    linear,
    prices,
    pricing,
    profiling,
    shops,
    targets,
    titles,
    training,
    tuning,
)
from lotwise.session import build_session
from lotwise.streaming import crawl as crawl_streams
from lotwise.streaming import lots as lot_streams
from lotwise.streaming import pricing as pricing_streams

_JOB_MODULES = (
    crawl,
    item_fields,
    shops,
    files,
    profiling,
    cleaning,
    prices,
    targets,
    features,
    titles,
    linear,
    training,
    tuning,
    pricing,
    crawl_streams,
    lot_streams,
    pricing_streams,
)

# Job parameters that can be set from the command line.
_OPTIONS = {
    "output": {
        "help": "folder for the tables, files, models and reports that the job writes"
    },
    "model": {"help": "location of a saved model; without it, one is fitted first"},
    "budget": {"type": int, "help": "most pages to follow from one start"},
    "name": {"help": "which of the saved models to use"},
    "grid": {
        "type": json.loads,
        "help": "the values to try for each setting, as a JSON object of lists",
    },
    "cleaned_lot": {"help": "start from this folder of cleaned CSV files"},
    "feature_lot": {"help": "train on this folder of CSV features as they are"},
    "after": {
        "type": int,
        "help": "follow the second menu's links numbered above this",
    },
    "before": {
        "type": int,
        "help": "follow the second menu's links numbered below this",
    },
    "files_per_batch": {"type": int, "help": "most new files to take into one batch"},
    "every": {
        "help": "keep running and look for new files at this interval, such as '1 minute'"
    },
}


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions in the job modules whose first parameters are ``(spark, source)``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotwise", description="From fetched pages to suggested prices."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--result",
            help="write the rows that the job returns to this Parquet location",
        )
        for option in sorted(
            _OPTIONS.keys() & inspect.signature(job).parameters.keys()
        ):
            job_parser.add_argument(
                "--" + option.replace("_", "-"),
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
    price_parser = subparsers.add_parser(
        "suggest_price", help="Print the price of a single offer."
    )
    price_parser.add_argument(
        "--model", required=True, help="location of a saved price model"
    )
    price_parser.add_argument(
        "--offer",
        required=True,
        type=json.loads,
        help="the offer's fields as a JSON object",
    )
    return parser


def run(spark: SparkSession, job: str, result: str | None = None, **options) -> None:
    """Run a job and either preview its output or write it to ``result``, which must not already exist."""
    if job == "suggest_price":
        print(f"{pricing.suggest_price(spark, **options):.2f}")
    elif result:
        discover_jobs()[job](spark, **options).write.parquet(result)
    else:
        discover_jobs()[job](spark, **options).show()


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lotwise").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, **options)
