"""Command-line interface: ``python -m tillwise <job> <folder> [options]``.

Every public function in ``tillwise.plans`` that takes a Spark session and a folder is exposed as
a job. Its remaining parameters become command-line options.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame

from tillwise.operators.forecast import Split
from tillwise.plans import (
    audits,
    customers,
    demand,
    exports,
    ledgers,
    orders,
    recommendations,
    refresh,
    sales,
    star,
    streams,
    updates,
    weekdays,
)
from tillwise.session import get_session

_JOB_MODULES = (
    refresh,
    exports,
    star,
    orders,
    audits,
    sales,
    ledgers,
    weekdays,
    customers,
    demand,
    recommendations,
    updates,
    streams,
)
_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the runnable jobs, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def main(argv: Sequence[str] | None = None) -> None:
    run_job("tillwise", get_jobs(), argv)


def run_job(
    program: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Run the job selected by ``argv`` and print its result or write it as Parquet."""
    options = vars(_build_parser(program, jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    n_rows = options.pop("show")
    if "split" in inspect.signature(job).parameters:
        options["split"] = Split(
            **{f.name: options.pop(f.name) for f in dataclasses.fields(Split)}
        )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    if "target" in options and not options["target"]:
        logging.warning(
            "without --target, the tables that this job stores end with the run"
        )
    result = job(get_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=60)


def _build_parser(
    program: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run a job on PySpark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        _, source_param, *parameters = inspect.signature(job).parameters.values()
        command.add_argument(source_param.name)
        for option, default in _get_defaults(parameters).items():
            flag = f"--{option.replace('_', '-')}"
            if isinstance(default, bool):
                command.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            elif isinstance(default, tuple):
                command.add_argument(flag, nargs="+", default=default, metavar="NAME")
            else:
                option_types = [
                    type(default),
                    *get_args(job.__annotations__.get(option)),
                ]
                parse = next(
                    (_PARSERS[type_] for type_ in option_types if type_ in _PARSERS),
                    str,
                )
                command.add_argument(
                    flag, type=parse, default=default, help="default: %(default)s"
                )
        command.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _get_defaults(parameters: Sequence[inspect.Parameter]) -> dict[str, object]:
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if "split" in defaults:
        defaults |= dataclasses.asdict(defaults.pop("split"))
    return defaults
