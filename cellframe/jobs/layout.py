"""Jobs that create, inspect, plan and change a table's key ranges and file layout."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions.keys import SALT_DIGITS, salted_key
from cellframe.jobs.warehouse import (
    LOAD_TS,
    read_keyed_updates,
    read_split_points,
    read_table,
)
from cellframe.jobs.workspace import Workspace
from cellframe.model import NEW_TABLE_RANGES, WritePath
from cellframe.operators import splits
from cellframe.operators.cells import row_cells, resolve_source_rows
from cellframe.operators.versions import current_cells
from cellframe.plans import maintenance
from cellframe.plans.load import sort_by_key
from cellframe.scratch import materialize
from cellframe.storage.staging import WriteLayout, StagingFolder
from cellframe.storage.table import CellTable

LAST_RESPLIT_DATE = date(2024, 4, 1)
MAX_RANGE_SHARE = Fraction(1, 100)
MAX_MERGED_SHARE = Fraction(5, 100)
HISTORY_START = date(2024, 1, 1)
HISTORY_DAYS = 182
FORECAST_DAYS = 30


def create_presplit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the target pre-split into five ranges that evenly divide the pending updates' keys. Return range stats."""
    updates_df, _ = read_keyed_updates(spark, data_dir)
    ranges_df = materialize(
        splits.compute_even_ranges(updates_df, NEW_TABLE_RANGES)
    ).rows
    first_keys = sorted(row.first_key for row in ranges_df.collect())
    CellTable.create(spark, Workspace(spark).name(), first_keys[1:])
    return ranges_df


def export_sorted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a bulk load of the pending updates without publishing it, and return the cells numbered in file order."""
    updates_df, mapping = read_keyed_updates(spark, data_dir)
    split_points = read_split_points(spark, data_dir)
    staging = StagingFolder(spark, Workspace(spark).folder("staging"))
    with materialize(
        resolve_source_rows(updates_df, mapping, WritePath.BULK)
    ) as deduped_df:
        cells_df = row_cells(
            sort_by_key(deduped_df, split_points),
            mapping,
            WritePath.BULK,
            F.lit(LOAD_TS),
        )
        staging.stage(cells_df, split_points, WriteLayout.AS_GIVEN)
    return staging.numbered_cells()


def range_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all stored cell versions by key range, check the file count limit, and return per-range statistics."""
    staging = StagingFolder(spark, Workspace(spark).folder("staging"))
    staging.stage(
        read_table(spark, data_dir, "stored_cells"),
        read_split_points(spark, data_dir),
        bulk=True,
    )
    staging.check_file_limit()
    return staging.layout_report()


def resplit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the target from its March 2024 key ranges to the current ones. Report cells by old and new range."""
    old_split_points = read_split_points(
        spark, data_dir, added_before=LAST_RESPLIT_DATE
    )
    target = Workspace(spark).seeded(data_dir, old_split_points)
    maintenance.resplit(target, read_split_points(spark, data_dir))
    return splits.range_origins(target.versions(with_range=True), old_split_points)


def load_salted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the current cells with salted row keys into a table with one range per salt, to avoid hotspots."""
    target = CellTable.create(spark, Workspace(spark).name("salted"), SALT_DIGITS[1:])
    salted_df = current_cells(read_table(spark, data_dir, "stored_cells")).withColumn(
        "rowkey", salted_key()
    )
    with target.change() as change:
        change.add(salted_df, bulk=True)
    return target.versions(with_range=True).withColumnRenamed("rowkey", "salted_key")


def split_oversized_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan new ranges by bisecting the current ones until each has at most 1% of the stored cells or a single key."""
    stored_df = read_table(spark, data_dir, "stored_cells")
    return splits.bisect_oversized_ranges(
        stored_df, read_split_points(spark, data_dir), MAX_RANGE_SHARE
    )


def merge_small_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent ranges that together hold at most 5% of the stored cells, so that loads write fewer small
    files. Report cells by old and new range."""
    old_split_points = read_split_points(spark, data_dir)
    target = Workspace(spark).seeded(data_dir, old_split_points)
    maintenance.resplit(
        target,
        splits.merged_split_points(
            target.versions(), old_split_points, MAX_MERGED_SHARE
        ),
    )
    return splits.range_origins(target.versions(with_range=True), old_split_points)


def range_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each range's daily writes in the first half of 2024 and forecast the next 30 days."""
    stored_df = read_table(spark, data_dir, "stored_cells")
    split_points = read_split_points(spark, data_dir)
    return splits.growth_forecast(
        stored_df, split_points, HISTORY_START, HISTORY_DAYS, FORECAST_DAYS
    )
