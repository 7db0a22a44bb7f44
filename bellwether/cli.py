"""Command-line interface: ``python -m bellwether <job> [options]``, with one subcommand per job or report.

Options are generated from each job's function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bellwether.plans import (
    daily,
    feeds,
    in_database,
    index_reports,
    loads,
    membership_history,
    mirror,
    research,
    stock_reports,
    upgrades,
    upkeep,
)
from bellwether.runtime import build_session
from bellwether.sources.database import Database
from bellwether.streaming import boards, monitors, quotes, update

_BATCH_MODULES = (
    daily,
    in_database,
    mirror,
    loads,
    feeds,
    upgrades,
    upkeep,
    membership_history,
)
_REPORT_MODULES = (stock_reports, index_reports, research)
_STREAM_MODULES = (update, quotes, boards, monitors)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first parameter is ``spark`` or ``database``."""
    return {
        name: func
        for module in (*_BATCH_MODULES, *_REPORT_MODULES, *_STREAM_MODULES)
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(func).parameters)) in ("spark", "database")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bellwether", description="Stock prices and market-cap indexes on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        type_hints = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    output_dir = options.pop("save")
    spark = SparkSession.getActiveSession() or build_session()
    result_df = job(
        _pop_database(spark, options) if "database" in options else spark, **options
    )
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)


def _pop_database(spark: SparkSession, options: dict) -> Database:
    url, connections, names, assigns_ids = map(
        options.pop, ("database", "connections", "name", "assigns_ids")
    )
    return Database(
        spark, url, connections=connections, names=dict(names), assigns_ids=assigns_ids
    )


def _name_pair(text: str) -> tuple[str, str]:
    logical_name, physical_name = text.split("=", 1)
    return logical_name, physical_name


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: type
) -> None:
    """Add the CLI options for a job parameter.

    Directories and dates are always required so that a scheduled run never falls back to a sample default.
    """
    flag = "--" + parameter.name.replace("_", "-")
    if param_type is Database:
        parser.add_argument(flag, required=True, metavar="JDBC_URL")
        parser.add_argument(
            "--connections",
            type=int,
            default=Database.connections,
            help="default: %(default)s",
        )
        name_help = "the database's name for a table or column, such as stocks=listing or stocks.symbol=ticker"
        parser.add_argument(
            "--name",
            action="append",
            type=_name_pair,
            default=[],
            metavar="OURS=OWN",
            help=name_help,
        )
        parser.add_argument(
            "--assigns-ids",
            action="store_true",
            help="let the database number inserted rows",
        )
    elif param_type is date:
        parser.add_argument(
            flag, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
    elif parameter.name.endswith("_dir"):
        parser.add_argument(flag, required=True, metavar="FOLDER")
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif param_type is not SparkSession:
        parser.add_argument(
            flag,
            type=param_type,
            default=parameter.default,
            help="default: %(default)s",
        )
