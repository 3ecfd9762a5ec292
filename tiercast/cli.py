"""Command-line interface: ``tiercast JOB --data DIR [--out DIR] [settings]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from tiercast.catalog import discover_jobs
from tiercast.session import build_session
from tiercast.settings import Settings

RESULT_FOLDER = "result"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiercast", description="Hierarchical sales forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        job_parser.add_argument(
            "--out",
            help=f"folder for the job's outputs and its {RESULT_FOLDER}; else the result is shown",
        )
        job_parser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        _add_settings(job_parser, _get_default_settings(job))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tiercast").setLevel(logging.INFO)

    job = discover_jobs()[args.job]
    setting_values = {
        setting.name: getattr(args, setting.name) for setting in fields(Settings)
    }
    settings = Settings(**{**setting_values, "locations": dict(args.locations)})
    output_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result_df = job(build_session(args.master), args.data, settings, **output_kwargs)
    if args.out:
        result_df.write.parquet(f"{args.out}/{RESULT_FOLDER}", mode="overwrite")
    else:
        result_df.show(truncate=40)


def _get_default_settings(job: Callable) -> Settings:
    return inspect.signature(job).parameters["settings"].default


def _add_settings(parser: argparse.ArgumentParser, defaults: Settings) -> None:
    group = parser.add_argument_group("settings")
    for setting in fields(Settings):
        flag = f"--{setting.name.replace('_', '-')}"
        default = getattr(defaults, setting.name)
        help_text = setting.metadata["help"]
        if setting.name == "locations":
            group.add_argument(
                "--input",
                dest="locations",
                type=_parse_location,
                action="append",
                default=[],
                help=help_text,
            )
        elif isinstance(default, bool):
            group.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                default=default,
                help=f"{help_text} ({default})",
            )
        elif isinstance(default, tuple):
            group.add_argument(
                flag,
                nargs="+",
                default=default,
                help=f"{help_text} ({' '.join(default)})",
            )
        else:
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            group.add_argument(
                flag, type=parse, default=default, help=f"{help_text} ({default})"
            )


def _parse_location(text: str) -> tuple[str, str]:
    name, location = text.split("=", 1)
    return name, location
