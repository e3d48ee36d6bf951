"""Load jobs for each load mode and write path, run against an already populated target table."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions.keys import composite_key, key_validation_error
from cellframe.jobs.warehouse import (
    ALL_UPDATES_SQL,
    CONTRACT_KEY_SQL,
    KEY_FIELDS,
    KEYED_UPDATES_SQL,
    UPDATE_DEDUP_OPTIONS,
    LOAD_TS,
    FEED_DEDUP_OPTIONS,
    RETENTION_DAYS,
    read_keyed_feed,
    read_keyed_updates,
    read_split_points,
    read_table,
    register_tables,
    updates_to_cells,
)
from cellframe.jobs.workspace import Workspace
from cellframe.model import WritePath
from cellframe.operators.mapping import ColumnMapping
from cellframe.plans import incremental
from cellframe.plans.load import BadKeysError
from cellframe.plans.settings import Mode
from cellframe.storage.staging import WriteLayout

log = logging.getLogger(__name__)

# Contracts in payment segment 2, aliased to the column names that downstream applications expect.
SEGMENT_TWO_SQL = f"""
    SELECT {CONTRACT_KEY_SQL} AS rowkey, record_id,
           phone AS cellPhone, segment_code AS codDefault, segment_name AS dscDefault,
           account_id AS contractNumber, ref_date AS datReferenc, tax_id AS numCpf,
           operator_code AS operatorCode, origin, cluster_code AS codCluster,
           cluster_desc AS descCluster, cluster_note AS descClusterCompl
    FROM segment_feed
    WHERE segment_code = '2' AND {CONTRACT_KEY_SQL} IS NOT NULL
"""


def segment_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the target with the latest non-null values of every contract in segment 2."""
    register_tables(spark, data_dir, "segment_feed")
    workspace = Workspace(spark)
    workspace.seeded(data_dir)
    target = workspace.load(
        SEGMENT_TWO_SQL,
        mode=Mode.TRUNCATE,
        path=WritePath.UPSERT,
        order_by=("datReferenc", "record_id"),
        unstored=("record_id",),
    )
    return target.versions()


def load_append_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending updates: non-null values overwrite stored ones, and all other cells are unchanged."""
    return _upsert_updates(spark, data_dir)


def load_purge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every row that has a cell older than the retention period, then upsert the pending updates."""
    return _upsert_updates(
        spark, data_dir, mode=Mode.PURGE, retention_days=RETENTION_DAYS
    )


def _upsert_updates(spark: SparkSession, data_dir: str, **mode: Any) -> DataFrame:
    register_tables(spark, data_dir, "contract_updates")
    workspace = Workspace(spark)
    workspace.seeded(data_dir)
    return workspace.load(
        KEYED_UPDATES_SQL, path=WritePath.UPSERT, **UPDATE_DEDUP_OPTIONS, **mode
    ).current()


def load_append_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the latest update per key as a full row, so that its nulls mask stored values."""
    return _bulk_load_updates(spark, data_dir)


def load_truncate_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the target with the latest update per key, preserving its key ranges."""
    return _bulk_load_updates(spark, data_dir, mode=Mode.TRUNCATE)


def load_purge_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every row that has a cell older than the retention period, then bulk-load the latest update per key."""
    return _bulk_load_updates(
        spark, data_dir, mode=Mode.PURGE, retention_days=RETENTION_DAYS
    )


def _bulk_load_updates(spark: SparkSession, data_dir: str, **mode: Any) -> DataFrame:
    register_tables(spark, data_dir, "contract_updates")
    workspace = Workspace(spark)
    workspace.seeded(data_dir, read_split_points(spark, data_dir))
    return workspace.load(KEYED_UPDATES_SQL, **UPDATE_DEDUP_OPTIONS, **mode).current(
        with_range=True
    )


def load_refused_on_bad_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to overwrite the target with the unfiltered updates. Any null or empty key fails the whole load, and
    the returned row and cell counts show that the target lost no data."""
    register_tables(spark, data_dir, "contract_updates")
    workspace = Workspace(spark)
    target = workspace.seeded(data_dir)
    try:
        workspace.load(ALL_UPDATES_SQL, mode=Mode.TRUNCATE, **UPDATE_DEDUP_OPTIONS)
        status, null_keys, empty_keys = "loaded", 0, 0
    except BadKeysError as error:
        log.info("load refused: %s", error)
        status, null_keys, empty_keys = "refused", error.null_keys, error.empty_keys
    cell_counts_df = (
        target.versions()
        .groupBy("rowkey")
        .agg(F.count_distinct("family", "qualifier").alias("cells"))
    )
    return cell_counts_df.selectExpr(
        f"'{status}' AS status",
        f"{null_keys}L AS null_keys",
        f"{empty_keys}L AS empty_keys",
        "count(*) AS target_rows",
        "coalesce(sum(cells), 0) AS target_cells",
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed rows with valid key fields, quarantine the rest, and return the outcome for every record."""
    feed_df = read_table(spark, data_dir, "segment_feed")
    workspace = Workspace(spark)
    quarantine_table = workspace.name("quarantine")
    settings = workspace.settings(path=WritePath.UPSERT, **FEED_DEDUP_OPTIONS)
    incremental.load_with_quarantine(feed_df, KEY_FIELDS, settings, quarantine_table)
    loaded_df = feed_df.filter(key_validation_error(*KEY_FIELDS).isNull()).select(
        "record_id",
        F.lit("loaded").alias("outcome"),
        composite_key(*KEY_FIELDS).alias("rowkey"),
    )
    rejected_df = spark.table(str(quarantine_table)).selectExpr(
        "record_id", "reason AS outcome"
    )
    outcomes_df = loaded_df.unionByName(rejected_df, allowMissingColumns=True)
    return outcomes_df.groupBy("record_id", "outcome", "rowkey").agg(
        F.count("*").alias("copies")
    )


def load_second_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three feed columns into the new column family ``e``. The table is schemaless, so it needs no migration."""
    workspace = Workspace(spark)
    workspace.seeded(data_dir)
    source_df = read_keyed_feed(spark, data_dir).select(
        "rowkey", "record_id", "ref_date", "segment_code", "cluster_note"
    )
    return workspace.load(
        source_df, family="e", path=WritePath.UPSERT, **FEED_DEDUP_OPTIONS
    ).current()


def backfill_with_source_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates with event time as the cell timestamp, so that late-arriving data cannot mask newer values."""
    target = Workspace(spark).seeded(data_dir)
    target.append(
        updates_to_cells(
            read_table(spark, data_dir, "contract_updates"), undated_ts=LOAD_TS
        ),
        WriteLayout.BY_RANGE,
    )
    return target.current()


def load_changed_cells_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the values that differ from the target's current values, and return those changes."""
    target = Workspace(spark).seeded(data_dir)
    return incremental.upsert_changes(
        target, *read_keyed_updates(spark, data_dir), LOAD_TS
    ).selectExpr(
        "rowkey",
        "qualifier",
        "IF(stored_value IS NULL, 'insert', 'update') AS change",
        "stored_value AS old_value",
        "value AS new_value",
    )


def sync_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the target to the feed's latest snapshot without truncating it, and return the action taken per key."""
    target = Workspace(spark).seeded(data_dir)
    latest_ref_date = (
        read_table(spark, data_dir, "segment_feed").agg(F.max("ref_date")).scalar()
    )
    snapshot_df = (
        read_keyed_feed(spark, data_dir)
        .filter(F.col("ref_date") == latest_ref_date)
        .select("rowkey", "record_id", "phone", "segment_code", "cluster_code")
    )
    mapping = ColumnMapping(
        snapshot_df.schema, order_by=("record_id",), unstored=("record_id",)
    )
    return incremental.sync_to_snapshot(target, snapshot_df, mapping, LOAD_TS)
