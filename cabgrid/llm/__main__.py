"""`python -m cabgrid.llm JOB DATA_DIR OUTPUT` runs a corpus job and writes Parquet output."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabgrid.llm import queries
from cabgrid.session import build_session, working_tables

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith(("_", "read_"))
}


def main(argv: Sequence[str] | None = None) -> None:
    job_help = (
        f"{name:20} {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m cabgrid.llm",
        epilog="\n".join(job_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with working_tables():
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
