"""Run one job from the command line: `python -m spinweave JOB INPUT --output FOLDER`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from spinweave import plans, streaming
from spinweave.molecules.settings import ModelSettings
from spinweave.session import get_spark_session
from spinweave.sources.csv_files import CsvStyle
from spinweave.sources.tables import InputError
from spinweave.sources.versions import publish_parquet
from spinweave.streaming.runner import Pace


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in `plans` and `streaming` that take `(spark, folder, ...)`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and leading_params == ["spark", "folder"]:
                    jobs[name] = function
    return jobs


def _read_settings(path: str) -> ModelSettings:
    try:
        return ModelSettings.from_json(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    summaries = {name: job.__doc__.splitlines()[0] for name, job in jobs.items()}
    jobs_help = "\n".join(
        f"  {name}\n      {summary}" for name, summary in summaries.items()
    )
    parser = argparse.ArgumentParser(
        prog="spinweave",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "folder", metavar="INPUT", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output", help="keep the result, and all that the job writes, here"
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    parser.add_argument("--model", help="the saved model to score with")
    parser.add_argument(
        "--settings", type=_read_settings, help="a JSON file of model settings"
    )
    parser.add_argument(
        "--keep-empty", action="store_true", help='in CSV, "" is not null'
    )
    parser.add_argument(
        "--multiline", action="store_true", help="CSV fields may hold line breaks"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="streams: the size of a batch"
    )
    parser.add_argument(
        "--interval", help="streams: keep following the input, as in '1 minute'"
    )
    parser.add_argument(
        "--buckets", type=int, help="streams: how finely stored pairs are divided"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    parameters = inspect.signature(job).parameters
    # Without an output directory, anything the job writes would be deleted on exit.
    for required_arg in ("output", "model"):
        if required_arg in parameters and not getattr(args, required_arg):
            parser.error(f"{args.job} needs --{required_arg}")
    options = {
        "output": args.output,
        "model": args.model,
        "settings": args.settings,
        "csv": CsvStyle(args.multiline, args.keep_empty),
        "pace": Pace(args.files_per_batch, args.interval),
        "n_buckets": args.buckets,
    }
    job_kwargs = {
        name: value for name, value in options.items() if name in parameters and value
    }

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spinweave").setLevel(logging.INFO)
    spark = get_spark_session(args.master)
    try:
        result_df = job(spark, args.folder, **job_kwargs)
    except (InputError, FileNotFoundError) as error:
        parser.exit(1, f"spinweave: {error}\n")
    if args.output:
        result_df = publish_parquet(result_df, f"{args.output}/results/{args.job}")
    result_df.show()


if __name__ == "__main__":
    main()
