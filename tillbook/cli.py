"""Command-line interface: `python -m tillbook run | backfill | job | jobs`."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import SparkSession

from tillbook.catalog import JOBS
from tillbook.chain import Chain
from tillbook.errors import SettingsError, TillbookError
from tillbook.plans.backfill import backfill_months
from tillbook.plans.report_run import run_report
from tillbook.report.writers import WRITERS
from tillbook.session import build_session
from tillbook.settings import Settings
from tillbook.storage import files
from tillbook.storage.workspace import save

DEFAULT_SETTINGS_FILE = Path("config/default.yaml")

_SETTING_NAMES = ["data_dir", "output_dir", *[field.name for field in fields(Settings)]]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `TillbookError`."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        config = _read_settings_file(args.config)
        config |= {
            name: vars(args)[name]
            for name in _SETTING_NAMES
            if vars(args)[name] is not None
        }
        data_dir = str(config.pop("data_dir", "data"))
        output_dir = str(config.pop("output_dir", f"output/{_timestamp()}"))
        settings = Settings.from_mapping(config)
        print(args.action(build_session(), data_dir, output_dir, settings, args))
    except TillbookError as error:
        print(f"Error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings,
    given: Namespace,
) -> str:
    writers = [
        WRITERS[name] for name in dict.fromkeys(given.writers or ["csv", "html"])
    ]
    run = run_report(Chain(spark, data_dir, settings), output_dir, writers)
    return f"Report written to {run.folder}"


def _run_backfill_command(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings,
    given: Namespace,
) -> str:
    months = backfill_months(
        Chain(spark, data_dir, settings), output_dir, given.max_months
    )
    return f"Months written to {output_dir}: {', '.join(months) or 'none'}"


def _run_job_command(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings,
    given: Namespace,
) -> str:
    job = JOBS[given.name]
    available_kwargs = {"settings": settings, "output_dir": output_dir}
    job_kwargs = {
        name: available_kwargs[name]
        for name in available_kwargs
        if name in inspect.signature(job).parameters
    }
    path = files.join(output_dir, "results", f"{given.name}-{_timestamp()}.parquet")
    save(job(spark, data_dir, **job_kwargs), path).show()
    return f"Result written to {path}"


def _timestamp() -> str:
    return f"{datetime.now():%Y%m%d-%H%M%S}"


def _read_settings_file(path: Path | None) -> dict[str, Any]:
    if path is None and not DEFAULT_SETTINGS_FILE.is_file():
        return {}
    path = path or DEFAULT_SETTINGS_FILE
    try:
        config = yaml.safe_load(path.read_text(encoding="utf-8"))
    except (OSError, ValueError, yaml.YAMLError) as error:
        raise SettingsError(f"Cannot read the settings file {path}: {error}") from None
    if config is not None and not isinstance(config, dict):
        raise SettingsError(f"The settings file {path} must hold `name: value` lines")
    return {name: value for name, value in (config or {}).items() if value is not None}


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    add_option = common_parser.add_argument
    add_option(
        "--config",
        type=Path,
        help=f"YAML settings (default: {DEFAULT_SETTINGS_FILE}); flags win",
    )
    add_option("--data-dir", help="folder of the input tables (default: data)")
    add_option("--output-dir", help="folder to write to (default: output/<timestamp>)")
    add_option(
        "--store",
        dest="stores",
        action="append",
        help="a store id to analyse; repeatable",
    )
    add_option(
        "--region",
        dest="regions",
        action="append",
        help="a region to analyse; repeatable",
    )
    add_option("--from", dest="date_from", help="first day to analyse, as YYYY-MM-DD")
    add_option("--to", dest="date_to", help="last day to analyse, as YYYY-MM-DD")
    add_option(
        "--as-of", help="the run date; later dates are in the future (default: today)"
    )
    add_option(
        "--price-tolerance",
        type=float,
        help="fraction by which a price may be off the list price",
    )
    add_option("--top-n", type=int, help="length of the article rankings")
    add_option(
        "--min-units-for-margin-pct",
        type=int,
        help="units needed for a margin share ranking",
    )

    parser = ArgumentParser(
        prog="tillbook", description="Store chain analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="validate and write the report"
    )
    run_parser.add_argument(
        "--writer", dest="writers", action="append", choices=WRITERS, help="repeatable"
    )
    run_parser.set_defaults(action=_run)
    backfill_parser = subparsers.add_parser(
        "backfill", parents=[common_parser], help="write the missing months"
    )
    backfill_parser.add_argument(
        "--max-months", type=int, help="stop after writing this many"
    )
    backfill_parser.set_defaults(action=_run_backfill_command)
    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run one job and save its result"
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="see the jobs command"
    )
    job_parser.set_defaults(action=_run_job_command)
    subparsers.add_parser("jobs", help="list the jobs")
    return parser
