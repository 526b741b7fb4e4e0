"""Run a job from the command line. A job's keyword arguments are exposed as CLI options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.checks import IntegrityError
from rollcall.registry import Job, get_all_jobs
from rollcall.session import build_session
from rollcall.storage.scratch import scratch_scope
from rollcall.storage.warehouse import NotStoredError

_TYPE_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}
# Spark trims values when writing CSV by default, but some reports need to show the padding.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _argparse_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the ``add_argument`` kwargs for a parameter annotated as T, T | None or tuple[T, ...]."""
    value_type = next(
        (arg for arg in get_args(parameter.annotation) if arg is not NoneType),
        parameter.annotation,
    )
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if value_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    is_tuple = get_origin(parameter.annotation) is tuple
    return kwargs | {
        "type": _TYPE_PARSERS.get(value_type, value_type),
        "nargs": "+" if is_tuple else None,
    }


def _add_job_subcommand(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=parameter.annotation)
        else:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
    output = subparser.add_argument_group("what to do with the result")
    output.add_argument(
        "--where",
        default="true",
        metavar="SQL",
        help="keep the rows that meet a condition",
    )
    output.add_argument(
        "--order-by",
        nargs="+",
        default=[],
        metavar="COLUMN[:desc]",
        help="sort the rows",
    )
    output.add_argument(
        "--save", metavar="FOLDER", help="write all rows to this new folder"
    )
    output.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "csv", "json"],
        help="of the saved rows",
    )
    output.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if nothing is saved",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="rollcall", description="Load, profile, model and audit subsidy claims."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        _add_job_subcommand(subparsers, name, job)
    return parser


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    result = result.filter(args.where)
    if sort_cols := [
        F.desc(key.removesuffix(":desc")) if key.endswith(":desc") else key
        for key in args.order_by
    ]:
        result = result.orderBy(*sort_cols)
    if args.save:
        result.write.save(
            args.save, args.format, **(_CSV_OPTIONS if args.format == "csv" else {})
        )
    else:
        result.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, show or save its result, and clean up its scratch space."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)

    job = get_all_jobs()[args.job]
    _session, *parameters = inspect.signature(job).parameters
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    try:
        with scratch_scope(spark):
            _save_or_show(
                job(spark, **{name: getattr(args, name) for name in parameters}), args
            )
    except (IntegrityError, NotStoredError) as error:
        raise SystemExit(f"rollcall {args.job}: {error}") from error
