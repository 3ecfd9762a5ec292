"""Command-line interface for corpus jobs: ``python -m tiercast.llm JOB --data DIR [--out DIR]``."""

from __future__ import annotations

import argparse
import inspect

from tiercast.llm import jobs
from tiercast.session import build_session


def main() -> None:
    functions = inspect.getmembers(jobs, inspect.isfunction)
    jobs_by_name = {
        name: job for name, job in functions if job.__module__ == jobs.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m tiercast.llm", description=jobs.__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and the other input tables",
    )
    parser.add_argument("--out", help="new folder for the result; else it is shown")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args()
    result_df = jobs_by_name[args.job](build_session(args.master), args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
