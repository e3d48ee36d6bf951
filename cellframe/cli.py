"""Command-line entry point for the load job, for use with schedulers and ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException

from cellframe.plans.load import ingest
from cellframe.session import build_session
from cellframe.storage.staging import TooManyFilesError


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cellframe",
        description="Load the result of a Spark SQL query into a cell table.",
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument(
        "--source", required=True, help="the query; its result must have the key column"
    )
    parser.add_argument(
        "--table", required=True, help="the table, as name or namespace:name"
    )
    parser.add_argument(
        "--namespace", help="the namespace of a bare table name (default: default)"
    )
    parser.add_argument("--key", help="the key column (default: rowkey)")
    parser.add_argument("--family", help="the family of the new cells (default: d)")
    parser.add_argument(
        "--ingestion",
        help="append (default), truncate, or 'expurgo|N' to purge and keep N days",
    )
    parser.add_argument(
        "--upsert",
        dest="use_api",
        action="store_true",
        help="upsert instead of bulk-loading",
    )
    parser.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN",
        help="what decides between rows of one key",
    )
    parser.add_argument(
        "--unstored", nargs="+", metavar="COLUMN", help="columns that give no cells"
    )
    parser.add_argument(
        "--partitions", type=int, help="the number of writing tasks (default: by size)"
    )
    parser.add_argument(
        "--staging-dir", help="where to stage files, on the table's file system"
    )
    parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="the time of the load (default: now)",
    )
    parser.add_argument(
        "--zone", help="the time zone in which a purge counts days (default: UTC)"
    )
    parser.add_argument("--load-id", help="a name that makes a rerun safe")
    parser.add_argument(
        "--preview-rows",
        type=int,
        help="how many rows to show on standard error (default: 10)",
    )
    parser.add_argument(
        "--ranges",
        type=int,
        help="the number of key ranges of a new table (default: 5)",
    )
    parser.add_argument(
        "--format",
        dest="output_format",
        help="write through this Spark data source instead",
    )
    parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        metavar=("NAME", "VALUE"),
        help="an option for it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a load and print its metrics as one line of JSON. Return exit code 1 if the load is rejected."""
    options = vars(_build_parser().parse_args(argv))
    options["output_options"] = dict(options.pop("option", ()))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cellframe").setLevel(logging.INFO)
    try:
        report = ingest(build_session(), **options)
    except (ValueError, AnalysisException, TooManyFilesError) as error:
        print(f"load refused: {error}", file=sys.stderr)
        return 1
    metric_names = (
        "source_rows",
        "row_keys",
        "cells_written",
        "rows_purged",
        "done_before",
    )
    print(json.dumps({name: getattr(report, name) for name in metric_names}))
    return 0
