"""The command line: ``python -m rollwright.llm <job> --input <folder> --output <new folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rollwright.llm.queries import JOBS
from rollwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="rollwright.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--input", required=True, help="folder with the corpus tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="folder to create for the result"
        )
    options = parser.parse_args(argv)
    JOBS[options.job](
        build_session(f"rollwright {options.job}"), options.input
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
