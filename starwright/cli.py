"""Command-line interface to run or resume a load, list jobs, or run a single job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from starwright.jobs import Job, all_jobs, get_job_options, get_job_summary
from starwright.plans.catalog import CATALOG
from starwright.plans.generations import StarKeyMismatchError
from starwright.plans.resume import resume_load
from starwright.plans.silver import read_bronze
from starwright.plans.warehouse import LAYERS, LoadSettings, load_warehouse
from starwright.quality.checks import QualityError
from starwright.session import build_session
from starwright.sources.database import DatabaseSettings
from starwright.sources.lake import GOLD, Lake
from starwright.sources.tables import MissingSourceError, SourceTables

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

# Parsers for job option values, keyed by the type of the option's default.
_OPTION_PARSERS = {
    bool: lambda text: text.lower() == "true",
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if it fails on invalid or missing data, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=options.log_file
    )
    logging.getLogger("starwright").setLevel(logging.INFO)
    try:
        options.command(options)
    except (QualityError, MissingSourceError, StarKeyMismatchError) as error:
        log.error("Stopped: %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starwright")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.add_argument(
            "--app-name", default="starwright", help="name of the Spark application"
        )
        cmd.add_argument(
            "--log-file", help="append the log here instead of printing it"
        )
        cmd.add_argument(
            "--jars", help="jar files for Spark, such as a database's JDBC jar"
        )
        cmd.add_argument("--packages", help="the same as Maven coordinates")
        cmd.set_defaults(command=handler)
        return cmd

    load = add_command("load", _load)
    load.add_argument(
        "--input-dir", help="folder with the source_SYSTEM folders, for Bronze"
    )
    load.add_argument("--lake-dir", required=True, help="folder of the lake")
    layers = (*LAYERS, CATALOG)
    stars = (GOLD, CATALOG)
    load.add_argument(
        "--layers", nargs="*", choices=layers, default=LAYERS, help="what to replace"
    )
    load.add_argument(
        "--star", choices=stars, default=GOLD, help="the star to check and publish"
    )
    flags = {
        "--publish": "copy the star to the database that STARWRIGHT_DB_URL and its like name",
        "--enforce-checks": "stop at the first violated quality check",
        "--multi-line": "allow line breaks in quoted cells",
        "--infer-types": "store Bronze columns typed instead of as text",
    }
    for flag, help_text in flags.items():
        load.add_argument(flag, action="store_true", help=help_text)

    resume = add_command("resume", _resume_load)
    resume.add_argument(
        "load_name", help="such as the business day; a new name rebuilds all"
    )
    resume.add_argument(
        "--lake-dir", required=True, help="folder of a lake with a Bronze layer"
    )

    add_command("jobs", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument(
        "--source-dir", required=True, help="a lake, or a folder of NAME.parquet"
    )
    run.add_argument("--lake-dir", help="where a job that stores tables keeps them")
    run.add_argument(
        "--output", help="new folder for the result as Parquet; else a few rows print"
    )
    run.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help="job options"
    )
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    jar_conf = {"spark.jars": options.jars, "spark.jars.packages": options.packages}
    return build_session(
        options.app_name, settings={k: v for k, v in jar_conf.items() if v}
    )


def _load(options: argparse.Namespace) -> None:
    """Load CSV extracts into Bronze, Silver and Gold."""
    settings = LoadSettings(
        input_dir=options.input_dir,
        lake_dir=options.lake_dir,
        app_name=options.app_name,
        layers=options.layers,
        star=options.star,
        publish_to=DatabaseSettings.from_environment() if options.publish else None,
        enforce_checks=options.enforce_checks,
        multi_line=options.multi_line,
        infer_types=options.infer_types,
    )
    load_warehouse(_create_session(options), settings).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _resume_load(options: argparse.Namespace) -> None:
    """Build Silver and Gold from Bronze, skipping steps already completed for the same load."""
    lake = Lake(_create_session(options), options.lake_dir)
    bronze = read_bronze(SourceTables(lake.spark, lake.root))
    resume_load(bronze, lake, options.load_name).show(MAX_DISPLAY_ROWS, truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs with their options."""
    for name, job in all_jobs().items():
        usage = "".join(
            f" [{option}={value}]" for option, value in _get_cli_options(job).items()
        )
        print(f"{name}{usage}\n    {get_job_summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run one job."""
    job = all_jobs()[options.job]
    defaults, job_kwargs = _get_cli_options(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in options.set):
        if name not in defaults:
            raise SystemExit(f"{options.job} has no option {name}")
        job_kwargs[name] = _OPTION_PARSERS[type(defaults[name])](raw_value)
    if "lake_dir" in get_job_options(job):
        job_kwargs["lake_dir"] = options.lake_dir
    if "settings" in get_job_options(job):
        job_kwargs["settings"] = DatabaseSettings.from_environment()

    result = job(_create_session(options), options.source_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _get_cli_options(job: Job) -> dict[str, object]:
    return {
        name: value
        for name, value in get_job_options(job).items()
        if type(value) in _OPTION_PARSERS
    }
