"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from tickloom import plans, streaming
from tickloom.config import with_value
from tickloom.session import build_session
from tickloom.sources.results import FORMAT_OPTIONS, save_result

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return the market-data jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name != "tickloom.plans.inputs":
                jobs |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find public functions defined in a module that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(job)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def parse_job_arguments(job: Job, overrides: Sequence[str]) -> dict[str, Any]:
    """Keyword arguments from texts such as ``max_stocks=0`` or ``rules.commission=0.002``; values are JSON or text."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for override in overrides:
        key, _, raw_value = override.partition("=")
        name, _, field = key.partition(".")
        if name not in list(parameters)[2:] or (
            field and not is_dataclass(parameters[name].default)
        ):
            raise ValueError(f"{job.__name__} has no setting {key!r}")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        job_kwargs[name] = (
            with_value(job_kwargs.get(name, parameters[name].default), field, value)
            if field
            else value
        )
    return job_kwargs


def _build_parser(available: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description="Jobs on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in available.items():
        description = inspect.getdoc(job)
        settings = ", ".join(list(inspect.signature(job).parameters)[2:]) or "none"
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="folder for the result and the job's other tables; else it is shown",
        )
        subparser.add_argument(
            "--format",
            choices=list(FORMAT_OPTIONS),
            default="parquet",
            help="format of the result",
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"settings: {settings}",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run the job specified on the command line, then save or show its result."""
    parser = _build_parser(available or get_jobs())
    args = parser.parse_args(argv)
    try:
        job_kwargs = parse_job_arguments(args.job, args.set)
    except ValueError as exc:
        parser.error(str(exc))
    if args.output and "output_dir" in inspect.signature(args.job).parameters:
        job_kwargs["output_dir"] = args.output
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    result_df = args.job(build_session(args.master), args.data, **job_kwargs)
    if args.output:
        save_result(result_df, args.output, f"{args.job.__name__}.{args.format}")
    else:
        result_df.show(truncate=False)
