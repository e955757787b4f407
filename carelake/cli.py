"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs import Job, jobs
from carelake.session import session_builder
from carelake.sources.warehouse import GOLD, Warehouse
from carelake.sources.workspace import checkpointed

# Keyed by the parameter's type annotation (the first member, for unions). Parameters of any other
# type, such as DataFrames, can only be passed from Python.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "dict": {"type": json.loads, "metavar": "JSON"},
    "Sequence[str]": {"nargs": "+"},
    "console.CustomerIds": {"nargs": "+"},
}


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation.split(" | ")[0])
        if dataclasses.is_dataclass(parameter.default):
            _add_arguments(parser, type(parameter.default))
        elif options is not None and parameter.default is parameter.empty:
            parser.add_argument(name, **options)
        elif options is not None:
            flag = f"--{name.replace('_', '-')}"
            default = parameter.default
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **options
            )


def _build_call_arguments(target: Callable, parsed_args: dict) -> dict:
    arguments = {}
    for name, parameter in inspect.signature(target).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            config_cls = type(parameter.default)
            arguments[name] = config_cls(
                **_build_call_arguments(config_cls, parsed_args)
            )
        elif name in parsed_args:
            arguments[name] = parsed_args[name]
    return arguments


def _build_parser(registry: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "carelake", description="Customer-care analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in registry.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print, if not saving"
        )
    return parser


def _run_job(
    spark: SparkSession, job: Job, arguments: dict, rows: int | None
) -> DataFrame:
    """Run a job and return its result, ensuring that reports read a single warehouse build.

    A report is a job with a ``source`` and no ``output``. Its result, limited to ``rows`` if set,
    is checkpointed before being shown or saved. It is retried if the build is swapped mid-run.
    """

    def checkpoint_report() -> DataFrame:
        report = job(spark, **arguments)
        return checkpointed(report if rows is None else report.limit(rows))

    if "source" in arguments and "output" not in arguments:
        warehouse = Warehouse(spark, arguments.get("warehouse") or arguments["source"])
        if warehouse.names(GOLD):
            return warehouse.undisturbed(checkpoint_report)
    return job(spark, **arguments)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, and save its result as Parquet or print its first rows."""
    registry = jobs()
    args = _build_parser(registry).parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carelake").setLevel(logging.INFO)
    job = registry[args.job]
    rows = None if args.save else args.rows + 1
    result = _run_job(
        session_builder().getOrCreate(),
        job,
        _build_call_arguments(job, vars(args)),
        rows,
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)
