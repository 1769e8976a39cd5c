"""Command-line interface: ``freshet <job> <archive> [options]``."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from freshet.plans import (
    climate,
    collection,
    exports,
    features,
    forecasts,
    inflow,
    landing,
    quality,
    replays,
    reservoirs,
    sites,
    storms,
    streams,
    warehouse,
)
from freshet.plans.study import Study
from freshet.session import build_session

Job = Callable[..., DataFrame]

_MODULES = (
    landing,
    collection,
    sites,
    warehouse,
    quality,
    inflow,
    storms,
    climate,
    features,
    forecasts,
    reservoirs,
    replays,
    exports,
    streams,
)
JOBS: dict[str, Job] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Option parsers by job parameter type. Parameters of other types are not exposed as options.
_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: json.loads,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping[str, str]: json.loads,
}


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        if param_type in _ARG_PARSERS:
            is_required = parameter.default is parameter.empty
            has_default = not is_required and parameter.default is not None
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_ARG_PARSERS[param_type],
                required=is_required,
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}" if has_default else None,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="freshet", description="Flood analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("archive", help="folder of the raw Parquet tables")
        subparser.add_argument(
            "--warehouse", help="folder of stored clean tables to build on"
        )
        subparser.add_argument(
            "--save", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print or save its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("freshet").setLevel(logging.INFO)
    job = JOBS[args.pop("job")]
    output_path = args.pop("save")
    n_rows = args.pop("show")

    spark = build_session()
    study = Study(spark, args.pop("archive"), args.pop("warehouse"))
    result_df = job(spark, study, **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=60)
