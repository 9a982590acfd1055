"""Command-line interface with one subcommand per job or stream. Keyword-only parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfmark import jobs
from shelfmark.errors import MissingTable, ShelfmarkError
from shelfmark.functions.columns import Names
from shelfmark.operators.combining import union_all
from shelfmark.plans.branching.logs import open_branch
from shelfmark.session import open_session
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.inputs import InputFolder, Tables
from shelfmark.sources.locations import resolve_location
from shelfmark.sources.namespaces import Namespace
from shelfmark.sources.objects import list_folder
from shelfmark.sources.schemas import ANNOTATIONS, BRANCH_EDITS, STORED_OBJECTS
from shelfmark.streaming.annotations import follow_annotations, follow_split_counts
from shelfmark.streaming.edits import follow_edits
from shelfmark.streaming.uploads import follow_upload_volume, follow_uploads

# Maps each streaming job to its source table.
STREAMS = {
    follow_uploads: STORED_OBJECTS,
    follow_upload_volume: STORED_OBJECTS,
    follow_annotations: ANNOTATIONS,
    follow_split_counts: ANNOTATIONS,
    follow_edits: BRANCH_EDITS,
}


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or 'now', defaulting to UTC if no offset is given."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# Maps a parameter's type annotation to its `add_argument` kwargs.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    DataFrame | str | None: {"metavar": "TABLE"},
    Names: {"nargs": "+"},
    Names | None: {"nargs": "+"},
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    datetime | None: {"type": moment},
}
_HELP = {
    "output": "where to write; without it the job is a trial run in scratch space",
    "now": "the time from which ages count; default: the clock",
}


class _InputTables(ChainMap):
    def __missing__(self, name: str) -> None:
        raise MissingTable(f"none of the --from-* inputs holds the table {name}")


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    spark = open_session(f"shelfmark {arguments.command}", dict(arguments.conf))
    options = {
        name: getattr(arguments, name) for name in _get_cli_options(arguments.function)
    }
    try:
        arguments.run(spark, arguments, options)
    except (ShelfmarkError, AnalysisException, ValueError) as error:
        print("shelfmark:", str(error).partition("\n")[0], file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfmark", description="Run a job on a catalogue of annotated datasets."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(function: Callable, runner: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function, run=runner)
        for name, (argparse_kwargs, default) in _get_cli_options(function).items():
            help_text = _HELP.get(name, f"default: {default}")
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                **argparse_kwargs,
                default=default,
                help=help_text,
            )
        subparser.add_argument(
            "--conf", **_repeatable_option_kwargs("KEY=VALUE"), help="a Spark setting"
        )
        return subparser

    for name in jobs.__all__:
        _add_job_options(add_command(getattr(jobs, name), _run_job))
    for stream_fn in STREAMS:
        _add_stream_options(add_command(stream_fn, _run_stream))
    return parser


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--report",
        metavar="URL",
        help="write the whole report to this new folder, as Parquet",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=100,
        help="without --report, the rows to print",
    )
    inputs = parser.add_argument_group(
        "inputs", "Each table comes from the first of these that holds it."
    )
    inputs.add_argument(
        "--from-bucket",
        **_repeatable_option_kwargs("NAME=URL"),
        help="list a folder tree as stored objects",
    )
    inputs.add_argument(
        "--from-catalogue", metavar="URL", help="a catalogue that earlier jobs wrote"
    )
    inputs.add_argument(
        "--from-namespace", metavar="NAME", help="a database of a Spark catalog"
    )
    inputs.add_argument(
        "--from-folder", metavar="URL", help="a folder with one NAME.parquet per table"
    )
    parser.add_argument(
        "--from-branch",
        metavar="NAME",
        help="read the inputs as this branch of their edit logs does",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--arrivals",
        metavar="URL",
        required=True,
        help="the folder in which Parquet files arrive",
    )
    parser.add_argument(
        "--output", metavar="URL", required=True, help="the catalogue to keep current"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=10_000,
        help="the most files in one batch",
    )


def _repeatable_option_kwargs(metavar: str) -> dict[str, Any]:
    return {"metavar": metavar, "type": assignment, "action": "append", "default": []}


def _get_cli_options(function: Callable) -> dict[str, tuple[dict[str, Any], Any]]:
    """Map each keyword-only parameter with a supported type to its argparse kwargs and default value."""
    type_hints = get_type_hints(function)
    return {
        name: (_ARGPARSE_KWARGS_BY_TYPE[type_hints[name]], parameter.default)
        for name, parameter in inspect.signature(function).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and type_hints[name] in _ARGPARSE_KWARGS_BY_TYPE
    }


def _run_job(
    spark: SparkSession, arguments: argparse.Namespace, options: dict[str, Any]
) -> None:
    if arguments.report and resolve_location(spark, arguments.report).exists():
        raise ValueError(
            f"--report must name a new folder, but {arguments.report} exists"
        )
    report_df = arguments.function(spark, _open_inputs(spark, arguments), **options)
    if arguments.report:
        report_df.write.parquet(arguments.report)
    else:
        report_df.show(arguments.show, truncate=False)


def _run_stream(
    spark: SparkSession, arguments: argparse.Namespace, options: dict[str, Any]
) -> None:
    reader = spark.readStream.schema(STREAMS[arguments.function].ddl)
    stream_df = reader.option("maxFilesPerTrigger", arguments.files_per_batch).parquet(
        arguments.arrivals
    )
    arguments.function(
        stream_df, Catalogue(spark, arguments.output), **options
    ).awaitTermination()


def _open_inputs(spark: SparkSession, arguments: argparse.Namespace) -> Tables:
    sources: list[Tables] = []
    if arguments.from_bucket:
        listings = (
            list_folder(spark, url, bucket) for bucket, url in arguments.from_bucket
        )
        sources.append({STORED_OBJECTS.name: union_all(listings)})
    if arguments.from_catalogue:
        catalogue = Catalogue(spark, arguments.from_catalogue)
        if not catalogue.version:
            raise MissingTable(
                f"{catalogue.location.url} is no catalogue: nothing is stored there"
            )
        sources.append(catalogue)
    if arguments.from_namespace:
        sources.append(Namespace(spark, arguments.from_namespace))
    if arguments.from_folder:
        sources.append(InputFolder(spark, arguments.from_folder, check_schemas=True))
    return (
        _InputTables(*sources)
        if arguments.from_branch is None
        else open_branch(_InputTables(*sources), arguments.from_branch)
    )
