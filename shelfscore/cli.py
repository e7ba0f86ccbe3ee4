"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscore import jobs
from shelfscore.errors import ConvergenceError
from shelfscore.session import build_session
from shelfscore.sources.review_export import EXPORT_TABLE, export_location
from shelfscore.sources.schemas import DECLARED_COLUMNS
from shelfscore.sources.tables import Inputs, get_table_location

# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
_OPTION_KINDS = {
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "str": {},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Collection[str]": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="shelfscore", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--inputs", metavar="FOLDER", help="folder with TABLE.parquet inputs"
        )
        command.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "LOCATION"),
            help="read one table from somewhere else; may be repeated",
        )
        command.add_argument(
            "--output", metavar="FOLDER", help="new folder for the returned rows"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for param in _get_job_parameters(job):
            option_kwargs = _OPTION_KINDS[param.annotation.removesuffix(" | None")]
            flag = "--" + param.name.replace("_", "-")
            command.add_argument(
                flag, default=param.default, help="[%(default)s]", **option_kwargs
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write the result to ``--output``, or show a preview if unset."""
    job = getattr(jobs, args.job)
    options = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    result_df = job(spark, _resolve_inputs(spark, args), **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the job in a new session and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if not args.inputs and not args.table:
        parser.error("give --inputs or --table")
    for name, _ in args.table:
        if name not in DECLARED_COLUMNS:
            parser.error(
                f"there is no table {name}; choose from {', '.join(DECLARED_COLUMNS)}"
            )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfscore").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        try:
            run(spark, args)
        except (ValueError, ConvergenceError) as error:
            print(f"{args.job} stopped: {error}", file=sys.stderr)
            return 1
    return 0


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and inputs."""
    return list(inspect.signature(job).parameters.values())[2:]


def _resolve_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    if not args.table:
        return args.inputs
    defaults = {}
    if args.inputs:
        defaults = {
            table: get_table_location(args.inputs, table) for table in DECLARED_COLUMNS
        }
        defaults[EXPORT_TABLE] = export_location(spark, args.inputs)
    return defaults | dict(args.table)
