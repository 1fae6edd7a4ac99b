"""The command line: list the jobs, or run one from an input folder to an output folder."""

import argparse
import sys
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from taxaledger.catalog import Job, jobs, parameters, get_job_description
from taxaledger.session import build_session
from taxaledger.settings import RELEASE_SETTINGS, load_settings
from taxaledger.sinks.dataset import Dataset


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    available_jobs = jobs()
    args = _build_parser(available_jobs).parse_args(argv)
    if args.command == "list":
        sys.stdout.write(
            "".join(
                f"{name:36}{get_job_description(job)}\n"
                for name, job in available_jobs.items()
            )
        )
        return
    settings = load_settings(args.settings) if args.settings else {}
    spark = build_session(args.master)
    dataset = run_job(
        spark, available_jobs[args.job], args.input, args.output, settings
    )
    for name in dataset.folder.names():
        path = dataset.path(name) if dataset.has(name) else (dataset.folder / name).path
        print(f"{name}: {path}")


def run_job(
    spark: SparkSession,
    job: Job,
    input_dir: str,
    output_dir: str,
    settings: Mapping[str, Any],
) -> Dataset:
    """Run a job. If it takes no `output_dir`, write its result to a table named after the job."""
    job_params = parameters(job)
    options = {
        k: v
        for k, v in settings.items()
        if k in job_params or k not in RELEASE_SETTINGS
    }
    dataset = Dataset(spark, output_dir)
    if "output_dir" in job_params:
        job(spark, input_dir, output_dir, **options)
    else:
        dataset.replace(job.__name__, job(spark, input_dir, **options))
    return dataset


def _build_parser(available_jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="taxaledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its purpose")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=available_jobs, metavar="job")
    run_parser.add_argument(
        "--input", required=True, help="folder of the delivery or source tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="folder of the dataset to publish into"
    )
    run_parser.add_argument(
        "--settings", help="TOML file with file locations, patch routes and options"
    )
    run_parser.add_argument(
        "--master", help="Spark master, where spark-submit does not give one"
    )
    return parser
