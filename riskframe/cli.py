"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from riskframe import plans, streaming
from riskframe.session import build_session

_PARSERS = {dict: json.loads, date: date.fromisoformat}


def get_all_jobs() -> dict[str, Callable]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(plans.JOBS.items()))


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Sequence:
        return {**options, "nargs": "+", "type": get_args(param_type)[0]}
    return {**options, "type": _PARSERS.get(param_type, param_type)}


def build_parser(jobs: dict[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, source_param, *params = inspect.signature(job).parameters.values()
        subparser.add_argument("source", metavar=source_param.name)
        for param in params:
            if param.name == "output" and getattr(job, "keeps_state", False):
                param = param.replace(default=param.empty)
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_get_argument_options(param)
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet to a new path"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=40, help="else print N rows"
        )
        subparser.set_defaults(function=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, source, save_path, show_rows = map(
        options.pop, ("function", "source", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    result_df = job(build_session(), source, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(show_rows, truncate=60)
