"""Command-line interface: ``python -m tagloom JOB --source FOLDER --target FOLDER [options]``.

Each keyword-only job parameter is exposed as an option. Dates use ISO format; weights, charts and
campaigns are passed as JSON.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tagloom import catalog
from tagloom.functions.demographics import BirthdayFormat
from tagloom.session import build_session
from tagloom.sources.console import print_rows
from tagloom.sources.database import Database
from tagloom.sources.inputs import Inputs
from tagloom.sources.outputs import Outputs
from tagloom.sources.topics import KafkaTopic

# Required because a scheduled run that defaulted to a fixed date would silently publish stale tags.
_REQUIRED_OPTIONS = ("run_date", "first_run_date", "last_run_date", "year")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tagloom").setLevel(logging.INFO)
    spark = build_session(f"tagloom {args.job}")
    try:
        run(spark, args)
    finally:
        spark.stop()


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tagloom", description="Run a user-tagging job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(catalog.jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_common_options(subparser)
        _add_job_options(subparser, _get_job_options(job))
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it takes no ``target``, write its result to ``results/<job>``."""
    job = catalog.jobs()[args.job]
    inputs, outputs = _create_io(spark, args)
    database = inputs.required_database() if args.append_to else None
    if database and getattr(args, "follow", False):
        raise ValueError(
            "a following stream has no final result to append; see --database-table"
        )
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_options(job)
    }
    if "target" in inspect.signature(job).parameters:
        result_df = job(spark, inputs, outputs, **options)
    else:
        result_df = outputs.write(f"results/{args.job}", job(spark, inputs, **options))
    if database and args.key:
        database.upsert(result_df, args.append_to, args.key)
    elif database:
        database.append(result_df, args.append_to)
    outputs.log(args.job, finished=True, options=options)
    if args.show:
        print_rows(result_df, args.job, args.show)
    return result_df


def _create_io(spark: SparkSession, args: argparse.Namespace) -> tuple[Inputs, Outputs]:
    connections = json.loads(args.connections.read_text()) if args.connections else {}
    kafka_config = connections.get("kafka", {})
    kafka_options = kafka_config.get("options", {})
    start_dates = {"cdc_feed": args.feed_since, "page_log": args.log_since}
    inputs = Inputs(
        args.source,
        database=(
            Database(**connections["database"]) if "database" in connections else None
        ),
        topics={
            table: KafkaTopic(kafka_config["servers"], topic, options=kafka_options)
            for table, topic in kafka_config.get("read", {}).items()
        },
        archive=args.archive,
        records=args.records,
        since={
            topic: start_date for topic, start_date in start_dates.items() if start_date
        },
        birthdays=BirthdayFormat(args.birthdays_in_days, args.birthdays_before_1970),
        files_per_batch=args.files_per_batch,
    )
    servers = kafka_config["servers"] if kafka_config.get("write") else None
    return inputs, Outputs(spark, args.target, servers, kafka_options)


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("inputs and outputs").add_argument
    add("--source", required=True, help="the folder of input tables")
    add(
        "--target",
        required=True,
        help="the folder for outputs, progress and the run log",
    )
    add("--connections", type=Path, help="a JSON file with database and Kafka settings")
    add("--archive", help="read the two JSON topics from this archive (batch jobs)")
    add(
        "--records",
        help="read parsed records from this folder, not the JSON topics (batch jobs)",
    )
    add(
        "--feed-since",
        type=date.fromisoformat,
        help="skip earlier change messages (batch jobs)",
    )
    add(
        "--log-since",
        type=date.fromisoformat,
        help="skip earlier log messages (batch jobs)",
    )
    add(
        "--files-per-batch",
        type=int,
        help="how many input files to take at a time (streams)",
    )
    add(
        "--birthdays-in-days",
        action="store_true",
        help="the feed states birthdays in epoch days",
    )
    add(
        "--birthdays-before-1970", action="store_true", help="accept negative birthdays"
    )
    add(
        "--append-to",
        metavar="TABLE",
        help="also append the result to this database table",
    )
    add(
        "--key",
        metavar="COLUMN",
        help="with --append-to, overwrite the rows with the same key",
    )
    add("--show", type=int, metavar="ROWS", help="print this many rows of the result")


def _add_job_options(
    parser: argparse.ArgumentParser, options: list[inspect.Parameter]
) -> None:
    # With --follow a stream uses the current date, so require either --follow or a date option.
    names = {option.name for option in options}
    is_dated_stream = "follow" in names and not names.isdisjoint(_REQUIRED_OPTIONS)
    date_group = (
        parser.add_mutually_exclusive_group(required=True)
        if is_dated_stream
        else parser
    )
    for option in options:
        group = date_group if option.name in ("follow", *_REQUIRED_OPTIONS) else parser
        add = partial(group.add_argument, f"--{option.name.replace('_', '-')}")
        converter = partial(_parse_option_value, option.annotation)
        if option.annotation is bool:
            add(action="store_true")
        elif option.name in _REQUIRED_OPTIONS:
            add(type=converter, required=not is_dated_stream)
        else:
            add(type=converter, default=option.default, help="default: %(default)s")


def _get_job_options(job: catalog.Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _parse_option_value(kind: Any, text: str) -> Any:
    if isinstance(kind, UnionType):
        (kind,) = set(get_args(kind)) - {NoneType}
    try:
        if kind is date:
            return date.fromisoformat(text)
        return (
            kind(text)
            if kind in (int, float, str)
            else _convert_json_value(kind, json.loads(text))
        )
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _convert_json_value(kind: Any, value: Any) -> Any:
    if get_origin(kind) is Sequence:
        return [_convert_json_value(get_args(kind)[0], item) for item in value]
    return kind(**value) if dataclasses.is_dataclass(kind) else value
