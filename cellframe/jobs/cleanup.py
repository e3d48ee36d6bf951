"""Retention, erasure and repair jobs, including dry runs that preview what would be deleted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.functions.keys import key_prefix
from cellframe.functions.times import to_millis
from cellframe.jobs.warehouse import CUTOFF, RETENTION_DAYS, RUN_AT, read_table
from cellframe.jobs.workspace import Workspace
from cellframe.model import CELL_KEY, CELL_COLUMNS, DEFAULT_FAMILY
from cellframe.operators import retention
from cellframe.plans import maintenance

CANDIDATE_ZONES = ("UTC", "America/Sao_Paulo", "America/New_York")
CANDIDATE_DAYS = (0, 1, 30, 90, 124)
RESTORE_POINT = to_millis(datetime(2024, 6, 1))
MAX_VERSIONS = 3
STRAY_PHONE_COLUMNS = (("D", "phone"), ("d", "Phone"), ("d", "cellPhone"))
# The first two fields of a row key identify a taxpayer within a source system.
TAXPAYER_PREFIX_FIELDS = 2


def expired_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows the next purge would delete, with the number of unexpired cells each would lose."""
    return retention.expired_rows(read_table(spark, data_dir, "stored_cells"), CUTOFF)


def purge_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what a purge would delete under each candidate retention period and time zone."""
    stored_df = read_table(spark, data_dir, "stored_cells")
    return retention.purge_impact(
        stored_df, RUN_AT.date(), CANDIDATE_ZONES, CANDIDATE_DAYS
    )


def purge_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the rows deleted and remaining per day under a daily purge, assuming no further loads."""
    return retention.purge_calendar(
        read_table(spark, data_dir, "stored_cells"), RETENTION_DAYS
    )


def purge_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move all versions of expired rows from the target table to a dated archive, and return the archive."""
    workspace = Workspace(spark)
    archive_dir = workspace.folder("archive")
    maintenance.purge_to_archive(
        workspace.seeded(data_dir), CUTOFF, archive_dir, RUN_AT.date()
    )
    return maintenance.read_archive(spark, archive_dir)


def expire_cells_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete only expired cell versions, and return the remaining cells with the number of columns each row lost."""
    target = Workspace(spark).seeded(data_dir)
    columns_lost_df = maintenance.expire_cells(target, CUTOFF)
    return (
        target.current()
        .join(columns_lost_df, "rowkey", "left")
        .fillna(0, ["columns_lost"])
    )


def delete_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every row that has a delete request, and return all remaining cell versions."""
    target = Workspace(spark).seeded(data_dir)
    maintenance.delete_rows(target, read_table(spark, data_dir, "delete_requests"))
    return target.versions()


def delete_by_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all contracts matching each erasure request's taxpayer and source system, and return the counts."""
    prefixes_df = (
        read_table(spark, data_dir, "delete_requests")
        .filter("reason = 'erasure'")
        .groupBy(key_prefix(TAXPAYER_PREFIX_FIELDS).alias("prefix"))
        .agg(F.count_distinct("request_id").alias("requests"))
        .filter("prefix IS NOT NULL")
    )
    return maintenance.delete_by_prefix(
        Workspace(spark).seeded(data_dir), prefixes_df, TAXPAYER_PREFIX_FIELDS
    )


def restore_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back all loads since 2024-06-01, and return each remaining cell with its number of reverted versions."""
    target = Workspace(spark).seeded(data_dir)
    reverted_counts_df = maintenance.restore(target, RESTORE_POINT)
    return (
        target.current()
        .join(reverted_counts_df, list(CELL_KEY), "left")
        .fillna(0, ["versions_undone"])
    )


def rewrite_keeping_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the target table to the latest three versions of each cell, and return them ranked newest first."""
    target = Workspace(spark).seeded(data_dir)
    maintenance.compact(target, MAX_VERSIONS)
    # Compaction leaves at most three versions per cell, so the window partitions cannot be skewed.
    version = F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy(F.desc("ts")))
    return target.versions().select(*CELL_COLUMNS, version.alias("version"))


def merge_stray_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge phone numbers written under the wrong column family or qualifier into the canonical column."""
    target = Workspace(spark).seeded(data_dir)
    maintenance.rename_columns(
        target, dict.fromkeys(STRAY_PHONE_COLUMNS, (DEFAULT_FAMILY, "phone"))
    )
    return target.current()
