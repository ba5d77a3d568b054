"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from types import ModuleType

import rxscreen
from rxscreen.incremental import jobs as merge_jobs
from rxscreen.plans import (
    audits,
    csv_runs,
    drugs,
    evaluation,
    features,
    ingest,
    inspection,
    providers,
    reports,
    screening,
    segmentation,
    staged_run,
    training,
    tuning,
    upkeep,
)
from rxscreen.plans.common import Job
from rxscreen.session import build_session
from rxscreen.sources.layouts import MissingColumnError
from rxscreen.streaming import jobs as stream_jobs

JOB_MODULES = (
    staged_run,
    ingest,
    csv_runs,
    providers,
    drugs,
    features,
    training,
    tuning,
    evaluation,
    screening,
    upkeep,
    segmentation,
    audits,
    reports,
    inspection,
    merge_jobs,
    stream_jobs,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in ``modules`` whose first parameter is ``spark``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    package: ModuleType = rxscreen,
) -> None:
    """Run the job specified on the command line and show or write its result."""
    parser = _build_parser(discover_jobs(modules), package)
    options = vars(parser.parse_args(argv))
    job, result_dir, n_rows = (
        options.pop(name) for name in ("job", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rxscreen").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except MissingColumnError as error:
        parser.exit(1, f"{error}\n")
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(n_rows, truncate=40)


def _build_parser(
    jobs: Mapping[str, Job], package: ModuleType
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        package.__name__, description=package.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            # Keyword-only parameters receive tables from a calling job, so they have no CLI option.
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise show this many rows"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty or default is None:
        subparser.add_argument(flag, required=default is not None)
    elif default is False:
        subparser.add_argument(flag, action="store_true")
    else:
        subparser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
