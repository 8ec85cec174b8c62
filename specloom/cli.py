"""Command-line interface for listing jobs, ingesting raw files into input tables, and running a job."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from specloom.registry import JOBS, Job
from specloom.rules import MatchRules
from specloom.session import build_session
from specloom.sources.formats import write_csv, write_json, write_parquet
from specloom.sources.uploads import ingest_files

WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the arguments and run the selected command."""
    args = _parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("specloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if args.command == "land":
            ingest_files(spark, args.files, args.kind, args.data_dir)
        else:
            _run_job(spark, jobs[args.command], args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"specloom: {error}") from error


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    result_df = job(
        spark,
        args.data_dir,
        **{param.name: getattr(args, param.name) for param in _get_job_parameters(job)},
    )
    if args.save:
        WRITERS[args.format](result_df, args.save)
    else:
        result_df.show(args.show, truncate=40)


def _parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="specloom", description="Link model spec sheets to hub repositories."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    land_parser = subparsers.add_parser(
        "land", help="Add raw CSV sheets or keyed JSON files to the input tables."
    )
    land_parser.add_argument("data_dir", help="the folder of the input tables")
    land_parser.add_argument("kind", choices=["sheets", "candidates", "metrics"])
    land_parser.add_argument("files", help="a file, a folder or a glob pattern")

    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument("data_dir", help="the folder of the job's input")
        for parameter in _get_job_parameters(job):
            flag = "--" + parameter.name.replace("_", "-")
            job_parser.add_argument(
                flag, default=parameter.default, **_get_argument_options(parameter)
            )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        job_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="replace this folder with the whole result instead",
        )
        job_parser.add_argument(
            "--format", choices=WRITERS, default="parquet", help="the format for --save"
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job-specific parameters that follow ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is MatchRules:
        return {"type": _read_rules, "help": "a JSON file of matching rules"}
    if parameter.name == "parameters":
        return {"type": json.loads, "help": "a JSON object"}
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    base_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    return {"type": base_type, "help": "default: %(default)r"}


def _read_rules(path: str) -> MatchRules:
    return MatchRules.from_json(Path(path).read_text("utf-8"))
