"""Command-line interface: ``python -m rollwright <job> --input <folder> [--output <folder>]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rollwright.plans import (
    activity,
    artifacts,
    feeds,
    files,
    hosts,
    installs,
    inventories,
    learning,
    live,
    removals,
    versions,
)
from rollwright.session import build_session
from rollwright.sources.store import Store

JOB_MODULES = (
    installs,
    removals,
    inventories,
    versions,
    hosts,
    feeds,
    artifacts,
    files,
    activity,
    live,
    learning,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its tables if an output directory is given, and print the first rows of the result."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    spark = build_session(f"rollwright {job_name}")
    if job_name == "tables":
        _print_table_status(Store(spark, options["out_dir"], options["of_job"]))
        return
    data_dir = options.pop("data_dir")
    n_preview_rows = options.pop("show")
    writes_own_tables = "out_dir" in inspect.signature(JOBS[job_name]).parameters
    result_dir = None if writes_own_tables else options.pop("out_dir")
    result_df = JOBS[job_name](spark, data_dir, **options)
    if result_dir:
        with Store(spark, result_dir, job_name).rewrite() as transaction:
            result_df = transaction.replace("result", result_df)
    if n_preview_rows:
        result_df.show(n_preview_rows, truncate=60)


def _print_table_status(store: Store) -> None:
    for name, table in store.snapshot().tables.items():
        for path in table.folders:
            print(
                "changes" if table.keys else "rows",
                name,
                f"{store.root}/{path}",
                sep="\t",
            )
    for path in store.unreferenced():
        print("unreferenced", "-", path, sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollwright", description="Release management for a fleet of hosts."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    tables_parser = subparsers.add_parser(
        "tables",
        help="Print where a job's current tables lie, and which folders are unused.",
    )
    tables_parser.add_argument("of_job", choices=JOBS, metavar="job")
    tables_parser.add_argument(
        "--output",
        dest="out_dir",
        required=True,
        help="folder in which the job keeps its tables",
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="folder with the fleet's tables",
        )
        job_parser.add_argument(
            "--output", dest="out_dir", help="folder in which to keep the job's tables"
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
        job_params = inspect.signature(job).parameters
        if "every" in job_params:
            job_parser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep following the input, e.g. '1 minute'",
            )
        if "from_files" in job_params:
            job_parser.add_argument(
                "--from-files",
                action="store_true",
                help="the input is a tree of raw files",
            )
        if "reuse_inventory" in job_params:
            job_parser.add_argument(
                "--reuse-inventory",
                action="store_true",
                help="change the stored inventory",
            )
    return parser
