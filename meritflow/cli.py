"""Command-line interface with one subcommand per job and an option for each job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from meritflow import jobs
from meritflow.dumps.importing import ImportedDump
from meritflow.errors import InputError
from meritflow.exam import Exam
from meritflow.scheme import STANDARD_SCHEME
from meritflow.session import build_session
from meritflow.sources.database import Database
from meritflow.sources.tables import Source, resolve_source
from meritflow.sources.text_dumps import TextDumpSource
from meritflow.storage.scratch import scratch_scope
from meritflow.streaming.feed import TriggerConfig

EXIT_BAD_INPUT = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = getattr(jobs, args.job)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        scheme = STANDARD_SCHEME if args.standard_rules else None
        exam = Exam(spark, _build_source(args), scheme)
        with scratch_scope(spark):
            result = job(spark, exam, **_get_job_arguments(job, args))
            if args.save:
                result.write.parquet(args.save)
                result = spark.read.parquet(args.save)
            result.show(args.show, truncate=40)
    except InputError as error:
        print(f"meritflow: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meritflow", description="Score and rank exam cohorts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_common_options(subparser)
        for param_name, param_type in _get_job_parameters(job).items():
            _add_job_option(
                subparser, inspect.signature(job).parameters[param_name], param_type
            )
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    input_group = parser.add_argument_group("input")
    input_group.add_argument(
        "--input", help="a folder of Parquet tables, or catalog:<database>"
    )
    input_group.add_argument(
        "--dump-files", help="MySQL dump files: a file, a folder or a glob"
    )
    input_group.add_argument(
        "--database", help="the JDBC URL of a database with the exam's tables"
    )
    input_group.add_argument(
        "--database-options", type=Path, help="a JSON file of JDBC options"
    )
    input_group.add_argument(
        "--imported",
        nargs=2,
        metavar=("FOLDER", "DUMP"),
        help="a dump that import_sql_dump loaded",
    )
    input_group.add_argument(
        "--standard-rules",
        action="store_true",
        help="score by the built-in rules, not rule tables",
    )
    result_group = parser.add_argument_group("returned rows")
    result_group.add_argument(
        "--show", type=int, default=20, help="how many to print (default: 20)"
    )
    result_group.add_argument("--save", help="a new Parquet table to hold all of them")


def _add_job_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, param_type: type
) -> None:
    option = f"--{param.name.replace('_', '-')}"
    default_help = None if param.default is None else f"default: {param.default}"
    if param.name == "output":
        parser.add_argument(
            option, required=True, help="the folder for all that the job writes"
        )
    elif param_type is TriggerConfig:
        parser.add_argument(
            "--files-per-batch", type=int, help="split a backlog into batches"
        )
        parser.add_argument(
            "--interval", help="keep following the feed, e.g. every '30 seconds'"
        )
    elif get_origin(param_type) is Sequence:
        parser.add_argument(
            option, nargs="+", type=get_args(param_type)[0], help=default_help
        )
    elif get_origin(param_type) is Mapping:
        parser.add_argument(option, type=json.loads, help="a JSON object")
    else:
        converter = datetime.fromisoformat if param_type is datetime else param_type
        parser.add_argument(option, type=converter, help=default_help)


def _get_job_parameters(job: Callable) -> dict[str, type]:
    """Map each job parameter after ``spark`` and ``source`` to its value type."""
    hints = get_type_hints(job)
    return {
        name: (
            get_args(hints[name])[0]
            if isinstance(hints[name], UnionType)
            else hints[name]
        )
        for name in list(inspect.signature(job).parameters)[2:]
    }


def _get_job_arguments(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    kwargs = {}
    for name, param_type in _get_job_parameters(job).items():
        if param_type is TriggerConfig:
            kwargs[name] = TriggerConfig(args.files_per_batch, args.interval)
        elif getattr(args, name) is not None:
            kwargs[name] = getattr(args, name)
    return kwargs


def _build_source(args: argparse.Namespace) -> Source:
    """Build a source from the input options, falling back to ``--input`` for missing tables."""
    source = resolve_source(args.input) if args.input else None
    if args.database:
        options_file = args.database_options
        options = (
            json.loads(options_file.read_text(encoding="utf-8")) if options_file else {}
        )
        source = Database(args.database, options, otherwise=source)
    if args.imported:
        source = ImportedDump(*args.imported, otherwise=source)
    if args.dump_files:
        source = TextDumpSource(args.dump_files, otherwise=source)
    if source is None:
        raise InputError("give --input, --database, --imported or --dump-files")
    return source
