"""Jobs that read and load CSV files delivered by upstream systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.jobs.warehouse import UPDATE_COLUMNS, read_table
from cellframe.jobs.workspace import Workspace
from cellframe.model import WritePath
from cellframe.plans.file_loads import upsert_csv
from cellframe.sources.csv_files import FILE_COLUMN, read_csv_files, write_csv_files


def csv_read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of all CSV files as string columns, resolved by name from each file's header."""
    csv_data = read_csv_files(
        spark, [_write_csv_files(Workspace(spark), data_dir)], file_id()
    )
    return csv_data.columns(["rowkey", *UPDATE_COLUMNS]).withColumnRenamed(
        "file", "file_id"
    )


def csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all CSV rows that have a row key into a new target. Headers define the columns; later files take precedence."""
    workspace = Workspace(spark)
    with read_csv_files(
        spark, [_write_csv_files(workspace, data_dir)], file_id()
    ) as csv_data:
        return upsert_csv(
            csv_data, workspace.settings(path=WritePath.UPSERT)
        ).versions()


def file_id() -> Column:
    """Extract an input file's ID from the name of its ``file_id=`` partition directory."""
    return F.regexp_extract(FILE_COLUMN, ".*/file_id=(-?[0-9]+)/", 1).cast("bigint")


def _write_csv_files(workspace: Workspace, data_dir: str) -> str:
    landing_dir = workspace.folder("drops")
    write_csv_files(read_table(workspace.spark, data_dir, "csv_lines"), landing_dir)
    return landing_dir
