"""Command-line interface: ``python -m flatgauge <job> ...``, with one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from flatgauge.models.settings import FULL_BUDGET, QUICK_BUDGET
from flatgauge.plans import (
    cleaning,
    csv_files,
    diagnostics,
    experiments,
    exploration,
    features,
    prices,
    saved_models,
    serving,
    splits,
    training,
    workflow,
)
from flatgauge.session import build_session, scoped_settings
from flatgauge.sources.lookups import STANDARD_LABELS_KEY
from flatgauge.sources.scratch import scratch_scope
from flatgauge.streaming import feed, refitting, requests
from flatgauge.streaming.runtime import Pace

_MODULES = (
    workflow,
    csv_files,
    cleaning,
    exploration,
    features,
    prices,
    splits,
    training,
    experiments,
    saved_models,
    serving,
    diagnostics,
    feed,
    requests,
    refitting,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for module in _MODULES for job in module.JOBS
}

_TEXT_OPTIONS = {
    "data_dir": "folder with the input tables",
    "out_dir": "folder for tables, reports and models",
    "csv_dir": "read the scrape from the CSV files in this folder",
    "requests_path": "JSON Lines file or folder with one request per line",
    "run_id": "name of the run; repeat it to continue a stopped run",
    "step": "name of the step",
    "cleaned_table": "stored table of cleaned listings: cleaned or first_captures",
    "settings_table": "train with a stored winner: tuned_settings or best_trial_parameters",
    "options_path": "Parquet table of the request options, instead of form_options",
}
_SIZE_OPTIONS = {
    "trees": "trees of a forest",
    "forest_depth": "greatest depth of a forest's trees",
    "forest_leaf_rows": "fewest rows in a forest's leaves",
    "rounds": "most boosting rounds",
    "family_rounds": "boosting rounds of the compared families",
    "trials": "trials of a search",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "flatgauge", description="Rental listing analysis and rent estimation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for option, help_text in _TEXT_OPTIONS.items():
            if option in parameters:
                required = (
                    option == "out_dir"
                    or parameters[option].default is inspect.Parameter.empty
                )
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", required=required, help=help_text
                )
        if "budget" in parameters:
            subparser.add_argument(
                "--quick",
                action="store_true",
                help="train small models, for a trial run",
            )
            for option, help_text in _SIZE_OPTIONS.items():
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", type=int, help=help_text
                )
            subparser.add_argument(
                "--trial-rounds",
                type=int,
                nargs=2,
                help="fewest and most rounds of a trial",
            )
        if "study_id" in parameters:
            subparser.add_argument(
                "--study-id",
                type=int,
                help="study whose winner to use; by default the highest",
            )
        if "pace" in parameters:
            subparser.add_argument(
                "--interval",
                help="keep running, and look for new files this often: '1 minute'",
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="take at most this many files in one batch",
            )
        subparser.add_argument(
            "--standard-labels",
            action="store_true",
            help="use them where a lookup table is absent",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def job_arguments(options: argparse.Namespace) -> dict[str, object]:
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    arguments = {
        name: provided[name]
        for name in (*_TEXT_OPTIONS, "study_id")
        if name in provided
    }
    if "quick" in options:
        budget_overrides = {
            name: provided[name]
            for name in (*_SIZE_OPTIONS, "trial_rounds")
            if name in provided
        }
        arguments["budget"] = replace(
            QUICK_BUDGET if options.quick else FULL_BUDGET, **budget_overrides
        )
    if "interval" in options:
        arguments["pace"] = Pace(options.interval, options.files_per_batch)
    return arguments


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flatgauge").setLevel(logging.INFO)

    spark = build_session(options.master)
    with scratch_scope(spark), scoped_settings(
        spark, {STANDARD_LABELS_KEY: "true"} if options.standard_labels else {}
    ):
        result_df = JOBS[options.job](spark, **job_arguments(options))
        if options.save:
            result_df.write.parquet(options.save)
        else:
            result_df.show(50, truncate=60)
