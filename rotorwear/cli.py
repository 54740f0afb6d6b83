"""Command-line interface with a subcommand for each job and report in ``plans``, plus one for streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from rotorwear.plans import (
    baseline,
    exports,
    features,
    incremental,
    ingest,
    inspections,
    power,
    profiles,
    repairs,
    severity,
    snapshots,
    studies,
    telemetry,
    weather,
)
from rotorwear.session import build_session
from rotorwear.sources.fleet import FleetData, Inputs
from rotorwear.streaming.icing_episodes import IcingEpisodes
from rotorwear.streaming.review_queue import ReviewQueue
from rotorwear.streaming.ten_minute_averages import TenMinuteAverages
from rotorwear.streaming.turbines import DailyFatigue, SeverityScoring, TurbineState

_PLAN_MODULES = (
    snapshots,
    incremental,
    ingest,
    exports,
    inspections,
    telemetry,
    weather,
    power,
    repairs,
    profiles,
    features,
    severity,
    studies,
    baseline,
)

# Maps each stream name to its job class and the static tables it requires.
_STREAMS = {
    "ten_minute_averages": (TenMinuteAverages, ()),
    "daily_fatigue": (DailyFatigue, ("turbines", "turbine_models")),
    "turbine_state": (TurbineState, ()),
    "icing_episodes": (IcingEpisodes, ()),
    "review_queue": (ReviewQueue, ("score_map",)),
    "severity_scoring": (
        SeverityScoring,
        ("turbines", "turbine_models", "wear_archive"),
    ),
}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public job and report functions, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each plan's options from its function signature."""
    parser = argparse.ArgumentParser(
        prog="rotorwear",
        description="Wind-turbine fatigue and blade-erosion analytics.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in plans().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_cli_argument(subparser, parameter)
            if parameter.name == "data_dir":
                subparser.add_argument(
                    "--input",
                    action="append",
                    metavar="TABLE=PATH",
                    help="read a table elsewhere",
                )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing it",
        )

    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current as Parquet files arrive in an inbox."
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--data-dir", help="folder of the registers and other static tables"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed by the first run"
    )
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "stream" and _STREAMS[options["job"]][1] and not options["data_dir"]:
        parser.error(f"stream {options['job']} needs --data-dir")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rotorwear").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"rotorwear {command}")
    if command == "stream":
        _run_stream(spark, **options)
        return
    output_path = options.pop("save_to")
    if overrides := options.pop("input", None):
        options["data_dir"] = Inputs(
            options["data_dir"], dict(entry.split("=", 1) for entry in overrides)
        )
    result = plans()[command](spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def _add_cli_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    converter = _PARSERS.get(arg_type, arg_type)
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        nargs = "+" if get_origin(parameter.annotation) is Sequence else None
        parser.add_argument(
            flag,
            type=converter,
            nargs=nargs,
            default=parameter.default,
            help="default: %(default)s",
        )


def _run_stream(
    spark: SparkSession,
    job: str,
    output_dir: str,
    data_dir: str | None,
    **start_options,
) -> None:
    job_class, table_names = _STREAMS[job]
    tables = [FleetData(spark, data_dir).table(name) for name in table_names]
    job_class(spark, output_dir, *tables).start(**start_options).awaitTermination()
