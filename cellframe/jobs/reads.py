"""Read jobs for the target table: current state, version history and batch lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StructType

from cellframe.functions.times import epoch_millis, to_millis
from cellframe.jobs.warehouse import CUTOFF, read_table
from cellframe.model import DEFAULT_FAMILY
from cellframe.operators import lookups, rows, versions

CONTRACT_COLUMNS = (
    "phone",
    "segment_code",
    "segment_name",
    "cluster_code",
    "cluster_desc",
    "credit_limit",
    "ref_date",
    "note",
)
TYPED_COLUMNS = (
    StructType()
    .add("segment_code", IntegerType())
    .add("credit_limit", DecimalType(12, 2))
    .add("ref_date", DateType())
)
PREVIOUS_EXPORT_TS = to_millis(datetime(2024, 4, 1))
CURRENT_EXPORT_TS = to_millis(datetime(2024, 6, 1))


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each cell and its number of distinct write timestamps."""
    return versions.current_cells(
        read_table(spark, data_dir, "stored_cells"), versions=F.count_distinct("ts")
    )


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the default column family to one row per contract, including its last write timestamp."""
    stored_cells = read_table(spark, data_dir, "stored_cells")
    return rows.to_rows(
        stored_cells, DEFAULT_FAMILY, CONTRACT_COLUMNS, last_ts=F.max("ts")
    )


def typed_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment, credit limit and date as typed columns, with a count of values that fail to parse."""
    return rows.to_typed_rows(
        read_table(spark, data_dir, "stored_cells"), DEFAULT_FAMILY, TYPED_COLUMNS
    )


def time_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions written before the retention cutoff, flagging those that are still current."""
    return versions.scan_with_current_flag(
        read_table(spark, data_dir, "stored_cells"), 0, CUTOFF
    )


def changes_between_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells added or changed in April and May 2024, for consumers that sync the target incrementally."""
    return versions.changes_between(
        read_table(spark, data_dir, "stored_cells"),
        PREVIOUS_EXPORT_TS,
        CURRENT_EXPORT_TS,
    )


def cell_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value history of each cell as validity intervals."""
    return versions.value_history(read_table(spark, data_dir, "stored_cells"))


def multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each point lookup, return whether the row exists, along with its phone, segment and cluster."""
    gets = _read_lookups(spark, data_dir, "get").selectExpr(
        "lookup_id", "start_key AS rowkey"
    )
    stored_cells = read_table(spark, data_dir, "stored_cells")
    return lookups.get_rows(
        stored_cells, gets, DEFAULT_FAMILY, ["phone", "segment_code", "cluster_code"]
    )


def get_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each point lookup, return the segment as of the request time."""
    gets = _read_lookups(spark, data_dir, "get").select(
        "lookup_id",
        F.col("start_key").alias("rowkey"),
        epoch_millis("asked_at").alias("ts"),
    )
    segments = lookups.get_as_of(
        read_table(spark, data_dir, "stored_cells"),
        gets,
        DEFAULT_FAMILY,
        "segment_code",
    )
    return segments.withColumnRenamed("value", "segment_code")


def prefix_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cells that match each key prefix lookup, such as a single taxpayer's prefix."""
    scans = _read_lookups(spark, data_dir, "prefix").withColumnRenamed(
        "start_key", "prefix"
    )
    return lookups.scan_prefixes(read_table(spark, data_dir, "stored_cells"), scans)


def range_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each key range lookup, return the number of matching rows and their latest write timestamp."""
    return lookups.scan_ranges(
        read_table(spark, data_dir, "stored_cells"),
        _read_lookups(spark, data_dir, "range"),
    )


def _read_lookups(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "lookups").filter(F.col("kind") == kind)
