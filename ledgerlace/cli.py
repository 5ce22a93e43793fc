"""Command-line interface: ``python -m ledgerlace JOB SOURCE [options]``."""

import argparse
import configparser
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame

from ledgerlace.errors import LedgerError
from ledgerlace.jobs.catalog import JOBS, Jobs
from ledgerlace.session import build_session
from ledgerlace.sources.database import Database

DESCRIPTION = "Analytics for coin ledgers."


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, purpose: str = DESCRIPTION
) -> int:
    """Run one job. Return exit status 1 if it rejects its input or a strict check fails."""
    args = build_parser(jobs, purpose).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerlace").setLevel(logging.INFO)

    job = jobs[args.job]
    job_kwargs = {name: getattr(args, name) for name in _get_job_parameters(job)}
    for name in ("source", "target", "clusters_from"):
        if (job_kwargs.get(name) or "").startswith("jdbc:"):
            job_kwargs[name] = _load_database_config(
                job_kwargs[name], args.database_config
            )
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = build_session(f"ledgerlace {args.job}", args.master, spark_conf)
    try:
        result = job(spark, **job_kwargs)
    except LedgerError as error:
        print(error, file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0


def build_parser(
    jobs: Jobs = JOBS, purpose: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_group = common_parser.add_argument_group("options of all jobs")
    common_group.add_argument(
        "--show", type=int, default=20, metavar="N", help="print N result rows"
    )
    common_group.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    common_group.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_group.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_group.add_argument(
        "--database-config",
        type=Path,
        metavar="FILE",
        help="credentials and table names for JDBC",
    )

    parser = argparse.ArgumentParser(prog="ledgerlace", description=purpose)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            parents=[common_parser],
        )
        for parameter in _get_job_parameters(job).values():
            _add_option(subparser, parameter)
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    return {
        name: p
        for name, p in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_types = {parameter.annotation, *get_args(parameter.annotation)}
    if parameter.name == "source":
        parser.add_argument(
            "source",
            help="a folder or JDBC URL" if Database in param_types else "a folder",
        )
        return
    if bool in param_types:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif Sequence[str] in param_types:
        option_kwargs = {"nargs": "*"}
    else:
        option_kwargs = {
            "type": next((t for t in (int, float) if t in param_types), str)
        }
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **option_kwargs
    )


def _load_database_config(url: str, config_file: Path | None) -> Database:
    """Build a ``Database`` for ``url`` from the [properties] and [tables] sections of an INI file."""
    config = configparser.ConfigParser(interpolation=None)
    config.optionxform = str
    config.read_dict({"properties": {}, "tables": {}})
    if config_file:
        config.read_string(config_file.read_text())
    return Database(url, dict(config["properties"]), dict(config["tables"]))
