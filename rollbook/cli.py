"""Command-line interface: ``python -m rollbook <job> ...``.

Arguments are derived from each job's signature: positional parameters become positional arguments, and keyword-only
parameters become options. A cache directory can be passed in place of a data directory.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_SITE, Site
from rollbook.jobs import JOBS, JOBS_BY_TOPIC
from rollbook.plans.api.stored_layout import resolve_data_folder
from rollbook.session import build_session
from rollbook.sources.service import CrawlStopped
from rollbook.storage.csv_writer import write_csv
from rollbook.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    # PySpark logs the full stack trace of a failed query in addition to raising the exception.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True

    job = JOBS[arguments.pop("job")]
    output_options = {
        name: arguments.pop(name) for name in ("save_csv", "save_parquet", "show")
    }
    if "interval" in arguments:
        arguments["pace"] = Pace(
            arguments.pop("interval"), arguments.pop("files_per_batch")
        )
    spark = build_session()
    if "data_dir" in arguments:
        arguments["data_dir"] = resolve_data_folder(
            spark, arguments["data_dir"], arguments.get("site", DEFAULT_SITE)
        )
    try:
        _output_result(job(spark, **arguments), **output_options)
    except (ValueError, NotADirectoryError, CrawlStopped) as error:
        parser.exit(2, f"{job.__name__}: {error}\n")


def _output_result(
    df: DataFrame, save_csv: str | None, save_parquet: str | None, show: int
) -> None:
    if save_csv:
        write_csv(df, save_csv)
    elif save_parquet:
        df.write.parquet(save_parquet)
    elif show:
        df.show(show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    overview = "\n\n".join(
        f"{topic}:\n"
        + "\n".join(f"  {job.__name__:28}{_get_job_summary(job)}" for job in jobs)
        for topic, jobs in JOBS_BY_TOPIC.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "rollbook",
        description="School roster jobs on Spark.",
        epilog=overview,
        formatter_class=formatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, type_hints[parameter.name])
        output_group = subparser.add_argument_group(
            "the returned rows"
        ).add_mutually_exclusive_group()
        output_group.add_argument(
            "--save-csv",
            metavar="PATH",
            help="write them to a .csv file or a new folder",
        )
        output_group.add_argument(
            "--save-parquet", metavar="PATH", help="write them to a new folder"
        )
        output_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print the first N (default 20)",
        )
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    required = parameter.default is parameter.empty
    option = "--" + parameter.name.replace("_", "-")
    if isinstance(type_hint, types.UnionType):
        type_hint = typing.get_args(type_hint)[0]

    is_sequence = typing.get_origin(type_hint) is Sequence
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(
            parameter.name, nargs="+" if is_sequence else None if required else "?"
        )
    elif type_hint is Site:
        parser.add_argument(
            option,
            type=Site.from_toml,
            default=DEFAULT_SITE,
            metavar="TOML",
            help="site settings",
        )
    elif type_hint is Pace:
        parser.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '1 minute'",
        )
        parser.add_argument("--files-per-batch", type=int)
    elif type_hint is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            type=typing.get_args(type_hint)[0] if is_sequence else type_hint,
            nargs="+" if is_sequence else None,
            required=required,
            default=None if required else parameter.default,
        )
