"""Run one of the jobs in ``daybook.llm.jobs`` over a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from daybook.llm import jobs
from daybook.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    functions = inspect.getmembers(jobs, inspect.isfunction)
    runnable_jobs = {
        name: job
        for name, job in functions
        if list(inspect.signature(job).parameters) == ["spark", "folder"]
    }
    parser = argparse.ArgumentParser(
        prog="daybook.llm",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name:25}{job.__doc__}" for name, job in runnable_jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=runnable_jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("tables", help="folder of the Parquet tables")
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result; else its first rows are shown",
    )
    args = parser.parse_args(argv)
    result_df = runnable_jobs[args.job](build_session(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
