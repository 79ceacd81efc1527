"""Run one corpus job from the command line: `python -m spinweave.llm JOB INPUT --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from spinweave.llm import jobs
from spinweave.session import get_spark_session
from spinweave.sources.versions import publish_parquet

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if function.__module__ == jobs.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m spinweave.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "folder", metavar="INPUT", help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="where the result and any files go"
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = (
        {"output": args.output} if "output" in inspect.signature(job).parameters else {}
    )
    result_df = job(get_spark_session(args.master), args.folder, **job_kwargs)
    publish_parquet(result_df, f"{args.output}/results/{args.job}").show()


if __name__ == "__main__":
    main()
