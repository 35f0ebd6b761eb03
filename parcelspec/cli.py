"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from parcelspec.operators.browsing import Between, TableView
from parcelspec.plans import (
    audits,
    dashboard,
    extract,
    incremental,
    ingest,
    learned,
    model,
    studies,
    weekly,
)
from parcelspec.session import start_session
from parcelspec.settings import Settings
from parcelspec.sources.streams import Inbox
from parcelspec.streaming.drop_folder import DropFolder

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        weekly,
        ingest,
        extract,
        model,
        dashboard,
        audits,
        studies,
        learned,
        incremental,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

FOLDER_OPTIONS = {
    "source": "folder of the source tables, each as <table>.parquet",
    "output": "folder for what the job stores; without it nothing is kept",
    "published": "output folder of the weekly run, to answer from instead of the source tables",
    "drop": "folder in which postal statements arrive",
    "inbox": "folder in which new rows arrive, as Parquet files under <table>/",
}


def number(text: str) -> Decimal:
    """Parse a decimal. Unlike `Decimal`, raises `ValueError` on invalid input, which argparse reports."""
    return Decimal(str(float(text)))


def column_filter(text: str) -> tuple[str, Between | list[str]]:
    """Parse a `column=low..high` filter, where either bound is optional, or a `column=value|value` filter."""
    name, filter_spec = text.split("=", 1)
    low, is_range, high = filter_spec.partition("..")
    return name, (
        Between(low or None, high or None) if is_range else filter_spec.split("|")
    )


OPTION_PARSERS = {date: date.fromisoformat, Decimal: number}


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    if default is inspect.Parameter.empty:
        parser.add_argument(
            flag, type=OPTION_PARSERS.get(option_type, option_type), required=True
        )
        return
    is_sequence = get_origin(option_type) is Sequence
    item_type = get_args(option_type)[0] if is_sequence else option_type
    display_default = " ".join(map(str, default)) if is_sequence else default
    parser.add_argument(
        flag,
        type=OPTION_PARSERS.get(item_type, item_type),
        nargs="*" if is_sequence else None,
        default=default,
        help=f"default: {display_default or 'none'}",
    )


def _add_view_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--search", default="", help="words that must each occur in some column"
    )
    filter_help = "COLUMN=LOW..HIGH or COLUMN=VALUE|VALUE; may be repeated"
    parser.add_argument(
        "--filter", type=column_filter, action="append", default=[], help=filter_help
    )
    parser.add_argument(
        "--order",
        default="",
        help="columns to sort by, as in --order=-cost,sku for falling cost",
    )
    parser.add_argument("--page-size", type=int, help="default: all rows")
    parser.add_argument("--page", type=int, default=1)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name in FOLDER_OPTIONS:
            is_required = (
                parameter.default is parameter.empty and "published" not in parameters
            )
            parser.add_argument(
                f"--{name}", required=is_required, help=FOLDER_OPTIONS[name]
            )
        elif name == "settings":
            defaults = Settings(run_date=date.today())
            for setting, setting_type in get_type_hints(Settings).items():
                _add_option(parser, setting, setting_type, getattr(defaults, setting))
        elif name == "view":
            _add_view_options(parser)
        elif name != "spark":
            _add_option(parser, name, type_hints[name], parameter.default)
    if "drop" in parameters:
        parser.add_argument(
            "--archive",
            help="where loaded statements are moved; default: <drop>/_loaded",
        )
        parser.add_argument(
            "--no-line-breaks",
            action="store_true",
            help="CSV cells hold none: split large files",
        )
    if "inbox" in parameters:
        parser.add_argument(
            "--state-partitions", type=int, help="default: spark.sql.shuffle.partitions"
        )
    if "drop" in parameters or "inbox" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that are new"
        )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet into this new folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if not saving",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="parcelspec", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=job_doc.splitlines()[0], description=job_doc
            ),
            job,
        )
    return parser


def get_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Convert parsed command-line arguments to the job's keyword arguments."""
    job_kwargs = {}
    for name in inspect.signature(JOBS[args.job]).parameters:
        if name == "settings":
            job_kwargs[name] = Settings(
                **{field.name: getattr(args, field.name) for field in fields(Settings)}
            )
        elif name == "drop" and args.drop:
            multiline = not args.no_line_breaks
            job_kwargs[name] = DropFolder(
                args.drop, args.archive, args.files_per_batch, multiline
            )
        elif name == "inbox":
            job_kwargs[name] = Inbox(
                args.inbox, args.files_per_batch, args.state_partitions
            )
        elif name == "view":
            sort_cols = tuple(filter(None, args.order.split(",")))
            view = TableView(
                args.search, dict(args.filter), sort_cols, args.page_size, args.page
            )
            job_kwargs[name] = None if view == TableView() else view
        elif name != "spark":
            job_kwargs[name] = getattr(args, name)
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if "published" in args and not (args.published or args.source):
        parser.error("give --source or --published")
    if getattr(args, "drop", None) and not args.output:
        parser.error(
            "--drop needs --output, or statements would be archived without their rows being kept"
        )
    try:
        job_kwargs = get_job_kwargs(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelspec").setLevel(logging.INFO)
    result_df = JOBS[args.job](start_session(f"parcelspec {args.job}"), **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    elif args.show:
        result_df.show(args.show, truncate=40)
