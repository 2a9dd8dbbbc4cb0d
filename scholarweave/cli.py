"""Run a job, a service or a maintenance command."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from scholarweave import maintenance, services
from scholarweave.plans.workspace import short_lived_tables
from scholarweave.queries import (
    graph,
    groups,
    lookup,
    models,
    organisations,
    ranking,
    recommenders,
    reviews,
    similarity,
    streams,
    updates,
)
from scholarweave.session import create_session

MAX_DISPLAY_ROWS = 20
MAX_COLUMN_WIDTH = 60

# argparse settings for each option, keyed by the type annotation of its parameter.
_OPTION_TYPES = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "Sequence[str]": {"type": str, "nargs": "+"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
    "Callable[[str], float]": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FUNCTION",
    },
}


def _public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _public_functions(
    graph,
    organisations,
    lookup,
    ranking,
    groups,
    similarity,
    recommenders,
    updates,
    reviews,
    streams,
    models,
)
COMMANDS = {**JOBS, **_public_functions(services, maintenance)}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, deriving arguments from its signature."""
    parser = argparse.ArgumentParser(prog="scholarweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _session, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        if name in JOBS:
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=required,
        default=parameter.default,
        help="required" if required else "default: %(default)s",
        **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
    )


def _await_query_termination(query: StreamingQuery) -> None:
    """Block until the streaming query terminates, stopping it gracefully on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    while not query.awaitTermination(timeout=1):
        if stop_requested.is_set():
            query.stop()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active session if any, and clean up its temporary tables."""
    options = vars(build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    output_path = options.pop("output", None)
    spark = SparkSession.getActiveSession() or create_session()
    with short_lived_tables(spark):
        result = command(spark, **options)
        if isinstance(result, StreamingQuery):
            _await_query_termination(result)
        elif isinstance(result, str):
            print(result)
        elif output_path:
            result.write.parquet(output_path)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=MAX_COLUMN_WIDTH)
