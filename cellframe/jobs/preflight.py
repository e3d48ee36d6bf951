"""Preflight checks that profile and validate a source before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellframe.jobs.warehouse import (
    CONTRACT_KEY_SQL,
    CUTOFF,
    FEED_ORDER,
    KEY_FIELDS,
    LOAD_TS,
    read_keyed_feed,
    read_keyed_updates,
    read_table,
    register_tables,
)
from cellframe.jobs.workspace import Workspace
from cellframe.operators import cells, comparison, source_checks
from cellframe.operators.mapping import ColumnMapping
from cellframe.sources.local import create_report_df

SEGMENT_TWO_PHONES_SQL = f"""
    SELECT {CONTRACT_KEY_SQL} AS rowkey, record_id, phone FROM segment_feed WHERE segment_code = '2'
"""


def source_count_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a source query's row count and its first ten rows in key order."""
    register_tables(spark, data_dir, "segment_feed")
    return source_checks.preview(
        spark.sql(SEGMENT_TWO_PHONES_SQL), ["rowkey", "record_id"]
    )


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the connector's JSON column mapping for the updates, and return each mapped column's non-null count."""
    updates_df = read_table(spark, data_dir, "contract_updates")
    mapping = ColumnMapping(updates_df.schema)
    workspace = Workspace(spark)
    mapping_json_df = create_report_df(
        spark, [{"value": mapping.to_json(workspace.name())}], "value STRING"
    )
    mapping_json_df.write.text(workspace.folder("mapping"))
    return source_checks.mapping_report(updates_df, mapping)


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find composite keys on which different contracts collide because a key field contains the separator."""
    return source_checks.find_key_collisions(
        read_table(spark, data_dir, "segment_feed"), KEY_FIELDS, "record_id"
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one row per contract, as a bulk load would, and count the rows dropped per key."""
    columns = (
        "rowkey",
        "record_id",
        "ref_date",
        "phone",
        "segment_code",
        "cluster_note",
    )
    deduped_df = cells.dedup_by_key(
        read_keyed_feed(spark, data_dir).select(*columns), "rowkey", FEED_ORDER
    )
    return deduped_df.selectExpr(*columns, "source_rows - 1 AS rows_dropped")


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys and columns with conflicting updates, where the deduplication order affects the result."""
    return source_checks.find_key_conflicts(*read_keyed_updates(spark, data_dir))


def compare_write_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update values that the upsert and bulk write paths would store differently."""
    return source_checks.write_path_differences(*read_keyed_updates(spark, data_dir))


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visible cells that the pending updates would add, change or remove for each mode and write path."""
    stored_df = read_table(spark, data_dir, "stored_cells")
    return comparison.summarize_load_effects(
        *read_keyed_updates(spark, data_dir), stored_df, LOAD_TS, CUTOFF
    )
