"""Command-line interface with one subcommand per manual or scheduled job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from quotemill import commands
from quotemill.jobs.export import ExportMismatchError
from quotemill.jobs.incremental import Feed
from quotemill.jobs.sql import SqlError
from quotemill.plans import scratch
from quotemill.queries.catalog import QUERIES
from quotemill.session import build_session
from quotemill.sources.listing_files import FILE_PREFIX
from quotemill.sources.tables import CORE_TABLES
from quotemill.sources.warehouse import WriteMode

# The argparse options for every subcommand argument.
_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "snapshots": {"help": "the folder tree or pack of quote files"},
    "listings": {"help": "the folder or pack of listing files"},
    "files": {"help": "the folder or pack of the feed's files"},
    "pack": {"help": "where to write the pack; its name ends in .parquet"},
    "start": {"type": datetime.fromisoformat, "help": "a day or a wall-clock time"},
    "end": {
        "type": datetime.fromisoformat,
        "help": "a day, which means its midnight, or a wall-clock time",
    },
    "cids": {"type": int, "nargs": "+", "help": "company ids"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "data_dir": {"help": "a warehouse, or another folder of Parquet tables"},
    "statement": {
        "nargs": "?",
        "help": "without it, one statement per line is read from standard input",
    },
    "table": {"choices": [table.name for table in CORE_TABLES]},
    "condition": {"help": "a SQL condition on the table's rows"},
    "values": {
        "nargs": "+",
        "metavar": "COLUMN=SQL",
        "help": "a column and the expression for its new value",
    },
    "database": {"help": "the name of the catalog database"},
    "url": {"help": "the database's JDBC URL"},
    "--markets": {"help": "a Parquet market table to use instead of the built-in one"},
    "--full-refresh": {
        "action": "store_true",
        "help": "replace the tables of an existing warehouse",
    },
    "--listing-prefix": {
        "default": FILE_PREFIX,
        "help": "how the names of listing files begin",
    },
    "--quotes-since": {
        "type": datetime.fromisoformat,
        "help": "skip quote files that arrived before this time",
    },
    "--listings-since": {
        "type": datetime.fromisoformat,
        "help": "skip listing files dated before this day",
    },
    "--feed": {"choices": get_args(Feed), "required": True},
    "--every": {"help": "keep looking at this interval, such as '1 minute'"},
    "--start": {
        "type": datetime.fromisoformat,
        "help": "leave out ticks and bars before this time",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "help": "leave out ticks and bars after this time",
    },
    "--candles": {
        "action": "store_true",
        "help": "show daily candles instead of a line",
    },
    "--bands": {"action": "store_true", "help": "add Bollinger bands"},
    "--prices": {
        "action": "store_true",
        "help": "show the prices side by side instead of their correlation",
    },
    "--bind": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "the value of a :NAME marker",
    },
    "--output": {"help": "write Parquet to this new folder instead of printing"},
    "--mode": {
        "choices": get_args(WriteMode),
        "default": "fail",
        "help": "what to do with existing tables",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "how many tasks may write to one table at once",
    },
    "--jdbc-options": {
        "type": Path,
        "help": "a JSON file of JDBC options, such as user and password",
    },
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "load": (
        commands.load,
        "warehouse snapshots listings --markets --full-refresh --listing-prefix",
    ),
    "update": (
        commands.update,
        "warehouse snapshots listings --quotes-since --listings-since --listing-prefix",
    ),
    "reload": (commands.reload, "warehouse start end files --feed --listing-prefix"),
    "watch": (commands.watch, "warehouse snapshots --every"),
    "pack": (commands.pack, "files pack"),
    "audit": (commands.audit, "warehouse"),
    "tidy": (commands.tidy, "warehouse start end"),
    "correct": (commands.correct, "warehouse table condition values --bind"),
    "delete": (commands.delete, "warehouse table condition --bind"),
    "merge": (commands.merge, "warehouse"),
    "chart": (commands.chart, "warehouse start end cids --candles --bands --output"),
    "compare": (commands.compare, "warehouse start end cids --prices --output"),
    "summary": (commands.summary, "warehouse start end cids --output"),
    "query": (commands.query, "name data_dir --output"),
    "sql": (commands.terminal, "warehouse statement --bind --start --end"),
    "declare": (commands.declare, "warehouse database"),
    "export": (commands.export, "warehouse url --mode --connections --jdbc-options"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark application, and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        return run(spark, options)
    finally:
        scratch.cleanup_scratch(spark)
        spark.stop()


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command. User-correctable errors are reported without a traceback."""
    try:
        options.command(spark, options)
    except (SqlError, ExportMismatchError, FileExistsError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Load and analyse stock-market feeds with Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
