"""Run a batch job, update a table from a stream, or ingest files."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tablestats.plans import get_all_jobs
from tablestats.plans.ingest.files import load_delimited, load_workbooks
from tablestats.session import build_session
from tablestats.sources.delimited import Dialect
from tablestats.sources.geojson import read_features
from tablestats.sources.store import Store
from tablestats.sources.tables import SCHEMAS, read_table
from tablestats.streaming import crimes, houses, payments, quotes, trips
from tablestats.streaming.feed import StreamSource


class UsageError(ValueError):
    """Raised when the arguments parse successfully but are invalid for the command."""


def _parse_parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _validate_parameters(arguments: argparse.Namespace, target: Callable) -> dict:
    """Validate the `--set` names against the target's optional parameters and return the overrides as a dict."""
    parameters = inspect.signature(target).parameters.values()
    allowed_names = [
        param.name
        for param in parameters
        if param.default is not param.empty and param.name != "output"
    ]
    if any(name not in allowed_names for name, _ in arguments.set):
        raise UsageError(
            f"--set takes these names here: {', '.join(allowed_names) or 'none'}"
        )
    return dict(arguments.set)


def _run_job(arguments: argparse.Namespace) -> DataFrame:
    """Run a job and write its output to the `result` table, alongside any tables the job writes."""
    job = get_all_jobs().get(arguments.job)
    if job is None:
        raise UsageError(f"there is no job {arguments.job}; see 'tablestats list'")
    parameters = _validate_parameters(arguments, job)
    if "output" in inspect.signature(job).parameters:
        parameters["output"] = arguments.output
    spark = build_session()
    return Store(spark, arguments.output).replace(
        "result", job(spark, arguments.input, **parameters)
    )


def _run_stream(arguments: argparse.Namespace) -> DataFrame:
    """Merge an input table's new files into its stored result."""
    if arguments.table in ("payments", "crimes") and not arguments.input:
        raise UsageError(
            f"the {arguments.table} stream looks rows up in other tables, so it needs --input"
        )
    source = StreamSource(
        arguments.feed, **_validate_parameters(arguments, StreamSource)
    )
    output = arguments.output
    spark = build_session()
    match arguments.table:
        case "payments":
            return payments.payment_facts(
                source, read_table(spark, arguments.input, "rentals"), output
            )
        case "crimes":
            return crimes.crime_polygon_counts(
                source, read_features(spark, arguments.input, "neighborhoods"), output
            )
        case "trips":
            return trips.station_hourly_demand(spark, source, output)
        case "quotes":
            return quotes.latest_quotes(spark, source, output)
    return houses.price_regression(spark, source, output)


def _run_load(arguments: argparse.Namespace) -> DataFrame:
    """Load delimited text or workbooks into the typed `rows` table, quarantining unreadable input."""
    schema = SCHEMAS.get(arguments.schema, arguments.schema)
    if arguments.format == "workbooks":
        options = _validate_parameters(arguments, load_workbooks)
        return load_workbooks(
            build_session(), arguments.files, schema, arguments.output, **options
        )
    dialect = Dialect(**_validate_parameters(arguments, Dialect))
    return load_delimited(
        build_session(), arguments.files, schema, dialect, arguments.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablestats", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(
        name: str, action: Callable, set_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output", required=True, help="folder for the stored tables"
        )
        subparser.add_argument(
            "--set",
            type=_parse_parameter,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=set_help,
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows of the result to print",
        )
        return subparser

    run_parser = add_command("run", _run_job, "a parameter of the job")
    run_parser.add_argument("job", help="a name from the list")
    run_parser.add_argument("--input", required=True, help="folder of the input tables")

    stream_parser = add_command(
        "stream",
        _run_stream,
        "files_per_batch, or an interval at which to keep polling",
    )
    stream_parser.add_argument(
        "table", choices=["payments", "trips", "crimes", "quotes", "houses"]
    )
    stream_parser.add_argument(
        "--feed", required=True, help="folder in which the table's Parquet files arrive"
    )
    stream_parser.add_argument("--input", help="folder of the static input tables")

    load_parser = add_command(
        "load", _run_load, "a field of the text's dialect, or the workbooks' sheet"
    )
    load_parser.add_argument("format", choices=["text", "workbooks"])
    load_parser.add_argument(
        "--files", required=True, help="a file, folder or glob pattern"
    )
    load_parser.add_argument(
        "--schema",
        required=True,
        help="column names and types, or the name of an input table",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:34}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in get_all_jobs().items()
            )
        )
        return
    try:
        arguments.action(arguments).show(arguments.show)
    except UsageError as error:
        parser.error(str(error))
