"""Run a corpus job and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidemark.llm import jobs
from tidemark.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    members = inspect.getmembers(
        jobs,
        lambda member: inspect.isfunction(member)
        and member.__module__ == jobs.__name__,
    )
    jobs_by_name = {name: job for name, job in members if not name.startswith("_")}
    parser = argparse.ArgumentParser(prog="python -m tidemark.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
