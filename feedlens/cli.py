"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans.audience import jobs as audience
from feedlens.plans.engagement import jobs as engagement
from feedlens.plans.experiments import jobs as experiments
from feedlens.plans.loading import jobs as loading
from feedlens.plans.messaging import jobs as messaging
from feedlens.plans.models import jobs as models
from feedlens.plans.monitoring import jobs as monitoring
from feedlens.plans.reporting import jobs as reporting
from feedlens.session import build_session
from feedlens.sources.warehouse import Warehouse
from feedlens.streaming import jobs as streaming

_JOB_MODULES = (
    reporting,
    loading,
    monitoring,
    experiments,
    audience,
    engagement,
    messaging,
    models,
)

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public ``(spark, data_dir, ...)`` functions defined in ``modules``, by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_JOB_MODULES, streaming)

_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_option_parser(annotation: type) -> tuple[Callable[[str], object], str]:
    """Return the value parser and argparse metavar for a type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation in _OPTION_PARSERS:
        return _OPTION_PARSERS[annotation], annotation.__name__.upper()
    if (
        get_origin(annotation) in (Sequence, tuple)
        and get_args(annotation)[0] in _OPTION_PARSERS
    ):
        parse, metavar = _get_option_parser(get_args(annotation)[0])
        return (
            lambda text: [parse(item) for item in text.split(",")]
        ), f"{metavar},..."
    if dataclasses.is_dataclass(annotation):
        return (lambda text: annotation(**json.loads(text))), "JSON"
    return json.loads, "JSON"


def _read_or_explain(read: Callable[[str], object], text: str) -> object:
    try:
        return read(text)
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable, now: datetime
) -> None:
    subparser.add_argument(
        "--data", required=True, metavar="DIR", help="folder of the input tables"
    )
    time_defaults = {"run_day": now.date(), "now": now, "polls": [now]}
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        if name == "warehouse":
            subparser.add_argument(
                flag, required=True, metavar="DIR", help="folder of stored tables"
            )
            subparser.add_argument(
                "--database", default="feedlens", help="default: %(default)s"
            )
        elif parameter.annotation is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            parse, metavar = _get_option_parser(parameter.annotation)
            subparser.add_argument(
                flag,
                type=partial(_read_or_explain, parse),
                metavar=metavar,
                default=time_defaults.get(name, parameter.default),
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--output", metavar="DIR", help="write the result to this new folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def build_parser(
    now: datetime, jobs: Mapping[str, Job] = JOBS
) -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Scheduled jobs default to running as of ``now``."""
    parser = argparse.ArgumentParser(
        prog="feedlens", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, job, now)
    return parser


def run(
    spark: SparkSession, options: argparse.Namespace, jobs: Mapping[str, Job] = JOBS
) -> None:
    """Run the selected job and write or print its result."""
    kwargs = dict(vars(options))
    job, data_dir, output, num_rows = (
        kwargs.pop(key) for key in ("job", "data", "output", "show")
    )
    if "warehouse" in kwargs:
        kwargs["warehouse"] = Warehouse(
            spark, kwargs["warehouse"], kwargs.pop("database")
        )
    result = jobs[job](spark, data_dir, **kwargs)
    if output:
        result.write.parquet(output)
        result = spark.read.parquet(output)
    if num_rows:
        result.show(num_rows, truncate=80)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, exiting with a non-zero status on failure so that a scheduler can retry it."""
    options = build_parser(datetime.now(UTC), jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedlens").setLevel(logging.INFO)
    with build_session(f"feedlens {options.job}") as spark:
        run(spark, options, jobs)
