"""Job discovery and command-line runner.

``python -m cellframe.jobs`` lists the available jobs; ``python -m cellframe.jobs NAME DATA_DIR`` runs one.
"""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import cellframe.jobs
from cellframe.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

_NON_JOB_MODULES = {"__main__", "catalog", "warehouse", "workspace"}


def find_jobs() -> dict[str, Job]:
    """Return the public functions in this package's job modules that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(cellframe.jobs.__path__):
        if module_info.name in _NON_JOB_MODULES or module_info.name.endswith("_sql"):
            continue
        module = import_module(f"cellframe.jobs.{module_info.name}")
        for name, member in vars(module).items():
            is_candidate = (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(member).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = member
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = argparse.ArgumentParser(
        prog="python -m cellframe.jobs", description="List the jobs, or run one."
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="NAME")
    parser.add_argument(
        "data_dir",
        nargs="?",
        metavar="DATA_DIR",
        help="the folder of the warehouse's tables",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            summary = inspect.getdoc(job).split("\n\n")[0]
            print(f"{name}: {' '.join(summary.split())}")
    elif args.data_dir is None:
        parser.error("a job needs DATA_DIR")
    elif args.output:
        jobs[args.job](build_session(), args.data_dir).write.parquet(args.output)
    else:
        jobs[args.job](build_session(), args.data_dir).show()
