"""The command line: the core jobs over files, and any job of the catalog over a lake."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from skyledger.catalog import QUERIES
from skyledger.defaults import BUCKET_SECONDS, HOME_CARRIER, HUBS
from skyledger.plans.collection.collector import run_collection
from skyledger.plans.collection.requests import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_STEP_SECONDS,
    RunConfig,
    create_routes_df,
    create_runs_df,
)
from skyledger.plans.flights.enrich import run_enrichment
from skyledger.plans.positions.convert import convert_json_csv, load_json_table
from skyledger.plans.results import JobResult
from skyledger.plans.segments.merge import MergeOptions, run_merge
from skyledger.plans.weather.attach import run_weather_enrichment
from skyledger.plans.weather.hub_chain import run_hub_pipeline
from skyledger.runtime.scratch import scratch_space
from skyledger.runtime.session import build_session
from skyledger.sources.csv_files import write_csv
from skyledger.sources.json_files import write_json
from skyledger.sources.json_types import TIME_KEYS
from skyledger.sources.outputs import write_parquet
from skyledger.sources.service import HttpTransport, fetch_snapshots

_WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}
_FILES_HELP = "CSV files or folders of them in order, or one Parquet table"
_SHARED_OPTIONS = {
    "--time-layout": {
        "dest": "time_layouts",
        "action": "append",
        "default": [],
        "metavar": "PATTERN",
        "help": "a further Spark datetime pattern to accept, such as dd.MM.yyyy; may be repeated",
    },
    "--multiline": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether a CSV record goes on after a line that ends inside quotes; unsaid, such a file is refused",
    },
    "--ordered": {
        "action": "store_true",
        "help": "write the rows in the order in which they came",
    },
    "--keep-headers": {
        "action": "store_true",
        "help": "name columns as the inputs do, and add no row numbers",
    },
}

Job = Callable[[SparkSession, argparse.Namespace], JobResult]


def _parse_comma_separated(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_options(
    parser: argparse.ArgumentParser, *flags: str
) -> Callable[[argparse.Namespace], dict]:
    """Add the given `_SHARED_OPTIONS` to the parser and return a function that extracts their values as kwargs."""
    names = [parser.add_argument(flag, **_SHARED_OPTIONS[flag]).dest for flag in flags]
    return lambda args: {name: getattr(args, name) for name in names}


def _merge_segments(parser: argparse.ArgumentParser) -> Job:
    """Merge segment files into one CSV table."""
    parser.add_argument("--inputs", nargs="+", required=True, help=_FILES_HELP)
    parser.add_argument("--carrier", help="keep only this carrier")
    parser.add_argument(
        "--airports",
        type=_parse_comma_separated,
        nargs="?",
        const=HUBS,
        help="keep routes among these, or the hubs",
    )
    parser.add_argument(
        "--dedupe-on",
        type=_parse_comma_separated,
        default=(),
        help="keep the first row per value of these columns",
    )
    parser.add_argument(
        "--minimal",
        action="store_true",
        help="keep only carrier, route, month and description",
    )
    parser.add_argument(
        "--aircraft-list", help="describe aircraft codes with this list"
    )
    get_shared_kwargs = _add_options(parser, "--keep-headers", "--multiline")

    def job(spark: SparkSession, args: argparse.Namespace) -> JobResult:
        options = MergeOptions(
            args.carrier, args.airports, args.dedupe_on, args.minimal
        )
        return run_merge(
            spark,
            args.inputs,
            args.output,
            options,
            args.aircraft_list,
            **get_shared_kwargs(args),
        )

    return job


def _enrich_flights(parser: argparse.ArgumentParser) -> Job:
    """Give on-time records the aircraft of their route and month."""
    parser.add_argument("--flights", nargs="+", required=True, help=_FILES_HELP)
    parser.add_argument("--summary", required=True, help="the output of merge-segments")
    parser.add_argument(
        "--aircraft-list", help="recover missing aircraft codes with this list"
    )
    parser.add_argument(
        "--hubs",
        type=_parse_comma_separated,
        nargs="?",
        const=HUBS,
        help="keep flights among these, or the hubs",
    )
    get_shared_kwargs = _add_options(parser, *_SHARED_OPTIONS)
    return lambda spark, args: run_enrichment(
        spark,
        args.flights,
        args.summary,
        args.output,
        args.aircraft_list,
        args.hubs,
        **get_shared_kwargs(args),
    )


def _attach_weather(parser: argparse.ArgumentParser) -> Job:
    """Give flights the weather at their origin and destination."""
    parser.add_argument(
        "--flights",
        required=True,
        help="CSV or Parquet, such as the output of enrich-flights",
    )
    parser.add_argument(
        "--weather",
        required=True,
        help="CSV or Parquet with station, valid and any measurements",
    )
    parser.add_argument("--bucket-seconds", type=int, default=BUCKET_SECONDS)
    get_shared_kwargs = _add_options(parser, *_SHARED_OPTIONS)
    return lambda spark, args: run_weather_enrichment(
        spark,
        args.flights,
        args.weather,
        args.output,
        args.bucket_seconds,
        **get_shared_kwargs(args),
    )


def _hub_chain(parser: argparse.ArgumentParser) -> Job:
    """Merge, enrich and attach weather in one go, for flights between hubs."""
    parser.add_argument("--segments", nargs="+", required=True, help=_FILES_HELP)
    parser.add_argument("--aircraft-list", required=True)
    parser.add_argument("--flights", nargs="+", required=True, help=_FILES_HELP)
    parser.add_argument("--weather", required=True)
    parser.add_argument("--carrier", default=HOME_CARRIER)
    parser.add_argument("--hubs", type=_parse_comma_separated, default=HUBS)
    parser.add_argument("--bucket-seconds", type=int, default=BUCKET_SECONDS)
    get_shared_kwargs = _add_options(parser, "--time-layout", "--multiline")

    def job(spark: SparkSession, args: argparse.Namespace) -> JobResult:
        paths = (
            args.segments,
            args.aircraft_list,
            args.flights,
            args.weather,
            args.output,
        )
        return run_hub_pipeline(
            spark,
            *paths,
            args.carrier,
            args.hubs,
            args.bucket_seconds,
            **get_shared_kwargs(args),
        )

    return job


def _collect_positions(parser: argparse.ArgumentParser) -> Job:
    """Collect position snapshots from a tracking service. Run it again to fetch what is still missing."""
    parser.add_argument(
        "--url", required=True, help="the service's endpoint for historical positions"
    )
    parser.add_argument(
        "--headers",
        type=Path,
        help="a JSON file of request headers, such as Authorization",
    )
    parser.add_argument(
        "--routes",
        type=_parse_comma_separated,
        required=True,
        help="such as JFK-LAX,LAX-JFK",
    )
    parser.add_argument(
        "--start",
        dest="start_ts",
        type=datetime.fromisoformat,
        required=True,
        help="UTC",
    )
    parser.add_argument(
        "--end",
        dest="end_ts",
        type=datetime.fromisoformat,
        required=True,
        help="UTC, inclusive",
    )
    parser.add_argument("--step-seconds", type=int, default=DEFAULT_STEP_SECONDS)
    parser.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    parser.add_argument(
        "--id-key",
        default="track_id",
        help="the key under which a record names its track",
    )
    parser.add_argument("--keep-repeats", dest="dedupe", action="store_false")
    parser.add_argument("--record-limit", type=int)
    for flag in (
        "--bounds",
        "--operating-as",
        "--painted-as",
        "--flights",
        "--callsigns",
        "--registrations",
    ):
        parser.add_argument(flag, help="passed on to the service")
    parser.add_argument(
        "--parameter",
        dest="parameters",
        type=_parse_key_value,
        action="append",
        help="any other filter, as name=value",
    )
    parser.add_argument(
        "--parallelism", type=int, default=4, help="calls in flight at once"
    )
    parser.add_argument(
        "--wave-size", type=int, default=200, help="requests between two saves"
    )
    get_shared_kwargs = _add_options(parser, "--ordered")

    def job(spark: SparkSession, args: argparse.Namespace) -> JobResult:
        config = RunConfig(
            **{
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(RunConfig)
                if field.name in args
            }
        )
        transport = HttpTransport(
            args.url, json.loads(args.headers.read_text()) if args.headers else {}
        )
        return run_collection(
            create_runs_df(spark, [config]),
            create_routes_df(spark, args.routes),
            lambda requests: fetch_snapshots(requests, transport, args.parallelism),
            args.output,
            args.wave_size,
            args.id_key,
            **get_shared_kwargs(args),
        )

    return job


def _convert_json(parser: argparse.ArgumentParser) -> Job:
    """Convert JSON records to CSV."""
    parser.add_argument("--source", required=True, help="a file, or a folder of files")
    parser.add_argument(
        "--lines",
        action="store_true",
        help="JSON Lines, as collect-positions writes, not arrays",
    )
    return lambda spark, args: convert_json_csv(
        spark, args.source, args.output, args.lines
    )


def _load_json(parser: argparse.ArgumentParser) -> Job:
    """Store JSON records as a typed Parquet table, with a profile of their fields."""
    parser.add_argument("--source", required=True, help="a file, or a folder of files")
    parser.add_argument(
        "--lines",
        action="store_true",
        help="JSON Lines, as collect-positions writes, not arrays",
    )
    parser.add_argument(
        "--time-keys",
        type=_parse_comma_separated,
        default=TIME_KEYS,
        help="the keys that may hold UTC times",
    )
    return lambda spark, args: load_json_table(
        spark, args.source, args.output, args.lines, args.time_keys
    )


def _run(parser: argparse.ArgumentParser) -> Job:
    """Run any job that `list` shows over a lake, and write its result."""
    parser.add_argument("name", choices=QUERIES, metavar="name")
    parser.add_argument(
        "--lake", required=True, help="a folder with one Parquet table per feed"
    )
    parser.add_argument("--format", choices=_WRITERS, default="parquet")

    def job(spark: SparkSession, args: argparse.Namespace) -> JobResult:
        result_df = QUERIES[args.name](spark, args.lake)
        return JobResult(
            result_df, {"rows_written": _WRITERS[args.format](result_df, args.output)}
        )

    return job


_COMMANDS = {
    "merge-segments": _merge_segments,
    "enrich-flights": _enrich_flights,
    "attach-weather": _attach_weather,
    "hub-chain": _hub_chain,
    "collect-positions": _collect_positions,
    "convert-json": _convert_json,
    "load-json": _load_json,
    "run": _run,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, configure in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=configure.__doc__, description=configure.__doc__
        )
        subparser.set_defaults(job=configure(subparser))
        subparser.add_argument("--output", required=True, help="the folder to write")
    subparsers.add_parser(
        "list", help="Show the jobs that run over a lake."
    ).set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its metrics as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_space(spark):
            print(json.dumps(args.job(spark, args).figures))
    except (OSError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
