"""Profiling, audit and reconciliation jobs for the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellframe.functions.times import epoch_millis
from cellframe.jobs.warehouse import (
    FEED_ORDER,
    LOAD_TS,
    read_keyed_feed,
    read_split_points,
    read_table,
)
from cellframe.model import WritePath
from cellframe.operators import comparison, profiles, retention
from cellframe.operators.cells import to_cells
from cellframe.operators.mapping import ColumnMapping

RECONCILED_COLUMNS = (
    "phone",
    "segment_code",
    "segment_name",
    "cluster_code",
    "cluster_desc",
)
LARGEST_ROWS_LIMIT = 100
AUDITED_ROWS_PER_RANGE = 20


def qualifier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in the target table, including misspelled ones, and report its fill rate."""
    return profiles.column_profile(read_table(spark, data_dir, "stored_cells"))


def largest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest rows by stored size, including old versions."""
    return profiles.largest_rows(
        read_table(spark, data_dir, "stored_cells"), LARGEST_ROWS_LIMIT
    )


def range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum of the current values in each key range, to compare replicas without transferring data."""
    return profiles.range_checksums(
        read_table(spark, data_dir, "stored_cells"), read_split_points(spark, data_dir)
    )


def sample_rows_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 complete rows per key range for manual review. The sample is deterministic across replicas."""
    stored_df = read_table(spark, data_dir, "stored_cells")
    return profiles.audit_sample(
        stored_df, read_split_points(spark, data_dir), AUDITED_ROWS_PER_RANGE
    )


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the target with the latest feed values, counting equal, different, missing and extra cells per column."""
    feed_df = read_keyed_feed(spark, data_dir).select(
        "rowkey", *FEED_ORDER, *RECONCILED_COLUMNS
    )
    mapping = ColumnMapping(feed_df.schema, order_by=FEED_ORDER, unstored=FEED_ORDER)
    stored_df = comparison.filter_columns(
        read_table(spark, data_dir, "stored_cells"), mapping.family, RECONCILED_COLUMNS
    )
    return comparison.reconcile(
        to_cells(feed_df, mapping, WritePath.UPSERT, LOAD_TS), stored_df
    )


def unhonoured_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows still stored after a delete request, and count the versions written before and after the request."""
    requests_df = read_table(spark, data_dir, "delete_requests").select(
        "rowkey", epoch_millis("requested_at").alias("ts")
    )
    return retention.find_unapplied_deletes(
        read_table(spark, data_dir, "stored_cells"), requests_df
    )
