"""CLI option definitions, argument parser and entry point."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from hazelake.catalog import QUERIES
from hazelake.cli.commands import COMMANDS, LIVE_TABLES
from hazelake.collectors.listings import BoundingBox
from hazelake.functions.air_quality import DAILY_LIMITS
from hazelake.session import build_session


def bounding_box(text: str) -> BoundingBox:
    """Parse a bounding box in `west,south,east,north` format."""
    return BoundingBox(*map(float, text.split(",")))


# Options are keyed by parameter name and shared by all commands that take that parameter.
OPTIONS = {
    "all_pollutants": {
        "action": "store_true",
        "help": "average all pollutants together",
    },
    "archive": {
        "help": "raw measurements that first replace the batch-loaded bronze table"
    },
    "arguments": {
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "arguments of the query",
    },
    "as_of": {
        "type": datetime.date.fromisoformat,
        "help": "date to count back from; else today",
    },
    "box": {
        "type": bounding_box,
        "metavar": "W,S,E,N",
        "help": "bounding box in degrees",
    },
    "bronze": {"help": "folder of the bronze table"},
    "buckets": {
        "type": int,
        "help": "subfolders of a per-location table (default: %(default)s)",
    },
    "by_sensor": {
        "action": "store_true",
        "help": "keep every sensor and pollutant of a location",
    },
    "checkpoint": {"help": "folder in which the stream keeps its position"},
    "connection": {
        "type": Path,
        "help": "JSON file with a JDBC `url` and its properties",
    },
    "country": {"help": "two-letter country code"},
    "data": {"help": "dataset folder with one <table>.parquet for each input table"},
    "end": {"help": "last time to take, in ISO-8601; else now"},
    "every": {
        "help": "interval between batches, like '1 minute'; else stop when caught up"
    },
    "exports": {"help": "folder of the CSV files"},
    "folder": {"help": "folder for the job's tables and checkpoint"},
    "from_end": {
        "action": "store_true",
        "help": "at the first start, skip what the topic holds",
    },
    "gold": {"help": "folder of the gold table"},
    "k": {
        "type": int,
        "help": "points in the rolling mean, 1 to 32 (default: %(default)s)",
    },
    "lateness_minutes": {
        "type": int,
        "help": "how long a window waits (default: %(default)s)",
    },
    "live_table": {"choices": LIVE_TABLES, "help": "the kind of live table"},
    "locations": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "those to show; else all",
    },
    "max_locations": {"type": int, "help": "most locations to take; else all"},
    "max_sensors": {"type": int, "help": "most sensors to take per location; else all"},
    "output": {
        "help": "new Parquet folder for the result; else its first rows are printed"
    },
    "pages": {"help": "folder in which Parquet files of polled pages land"},
    "parameter": {"type": int, "help": "pollutant code (default: %(default)s, PM2.5)"},
    "query": {"choices": QUERIES, "metavar": "NAME", "help": "one of %(choices)s"},
    "rejects": {"help": "folder for the windows without a location"},
    "root": {"help": "folder of the lakehouse"},
    "rows": {"type": int, "help": "number of windows (default: %(default)s)"},
    "sensors": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "all withdrawn so far",
    },
    "silver": {"help": "folder of the silver table"},
    "sources": {
        "nargs": "+",
        "metavar": "FOLDER",
        "help": "bronze tables or raw archives",
    },
    "start": {"help": "first time to take, in ISO-8601; else 365 days before the end"},
    "statement": {"help": "Spark SQL"},
    "table": {
        "help": "folder of the serving table, or its name in the connected database"
    },
    "threshold": {
        "choices": DAILY_LIMITS,
        "help": "health limit (default: %(default)s)",
    },
    "topic": {
        "help": "kafka://host:port/name?option=value, or a folder that stands in for it"
    },
    "views": {"help": "folder of the serving views"},
    "window_minutes": {
        "type": int,
        "help": "length of a window (default: %(default)s)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "hazelake", description="Air-quality data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hazelake").setLevel(logging.INFO)
    command(build_session(f"hazelake {command.__name__}"), **options)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=parameter.default,
            **OPTIONS[parameter.name],
        )
