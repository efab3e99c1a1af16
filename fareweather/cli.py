"""Command-line interface: ``python -m fareweather JOB FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType

from fareweather import catalog
from fareweather.datasets import WAREHOUSE_CONF_KEY
from fareweather.errors import JobError
from fareweather.functions.clock import Period
from fareweather.jobs import JOBS, Job
from fareweather.session import build_session, object_store_settings

log = logging.getLogger("fareweather")

# These commands take the warehouse folder instead of the raw input folder.
_WAREHOUSE_COMMANDS = {
    "sql": catalog.sql,
    "describe": catalog.describe,
    "compact": catalog.compact,
}
_COMMANDS = JOBS | _WAREHOUSE_COMMANDS

_TYPE_PARSERS = {date: date.fromisoformat, Period: Period.parse}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] = _COMMANDS
) -> int:
    """Run one job and return its exit code, which is 0 only if the job fully succeeded."""
    args = parse(argv, commands)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark_conf = object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}
    if args.from_warehouse:
        spark_conf[WAREHOUSE_CONF_KEY] = args.from_warehouse
    spark = build_session(args.job, args.master, spark_conf | dict(args.conf))
    job = commands[args.job]
    job_kwargs = {name: getattr(args, name) for name in _get_job_options(job)}
    try:
        result_df = job(spark, args.folder, **job_kwargs)
    except JobError as error:
        log.error("%s failed: %s", args.job, error)
        return 1
    if args.save_result:
        result_df.write.parquet(args.save_result)
        result_df = spark.read.parquet(args.save_result)
    if args.show:
        result_df.show(args.show, truncate=False)
    return 0


def parse(
    argv: Sequence[str] | None, commands: Mapping[str, Job] = _COMMANDS
) -> argparse.Namespace:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    common_parser.add_argument(
        "--save-result", metavar="DIR", help="new folder for the result as Parquet"
    )
    common_parser.add_argument(
        "--from-warehouse", metavar="DIR", help="report on these stored tables"
    )
    common_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common_parser.add_argument(
        "--s3-endpoint", metavar="URL", help="store behind s3a:// paths"
    )
    common_parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="K=V",
        help="Spark setting",
    )
    parser = argparse.ArgumentParser(prog="fareweather", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in commands.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        folder_label = "warehouse" if name in _WAREHOUSE_COMMANDS else "raw inputs"
        subparser.add_argument("folder", help=f"folder of the {folder_label}")
        type_hints = typing.get_type_hints(job)
        for option, default in _get_job_options(job).items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                help="default: %(default)s",
                **_get_argparse_kwargs(type_hints[option]),
            )
    return parser.parse_args(argv)


def _get_job_options(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    return job.__kwdefaults__ or {}


def _get_argparse_kwargs(kind: type) -> dict[str, object]:
    if isinstance(kind, UnionType):
        kind = typing.get_args(kind)[0]
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(kind) is Sequence:
        return {"type": typing.get_args(kind)[0], "nargs": "+"}
    return {"type": _TYPE_PARSERS.get(kind, kind)}


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
