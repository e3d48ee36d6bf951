"""Warehouse table schemas, plus constants and readers shared across jobs.

A contract's row key is ``origin|tax_id|operator_code|account_id``. Unidentified contracts all share one
placeholder key, which is therefore a hot key in every table. Timestamps have no time zone and are interpreted as UTC.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cellframe.functions.keys import composite_key, has_valid_key
from cellframe.functions.times import epoch_millis, retention_cutoff, to_millis
from cellframe.model import CELL_SCHEMA, DEFAULT_FAMILY
from cellframe.operators.cells import to_timestamped_cells
from cellframe.operators.mapping import ColumnMapping
from cellframe.sources.local import collect_bounded

SCHEMAS = {
    # Initial contents of the contract segment table, one row per cell version.
    "stored_cells": CELL_SCHEMA,
    # Month-end snapshots of each contract's payment segment.
    "segment_feed": """record_id BIGINT, origin STRING, tax_id STRING, operator_code STRING, account_id BIGINT,
        phone STRING, segment_code STRING, segment_name STRING, ref_date DATE, cluster_code STRING,
        cluster_desc STRING, cluster_note STRING""",
    # Pending updates by row key, delivered at least once. A null means "not supplied".
    "contract_updates": """update_id BIGINT, run_id BIGINT, changed_at TIMESTAMP_NTZ, rowkey STRING, phone STRING,
        segment_code STRING, cluster_code STRING, credit_limit DECIMAL(12, 2), note STRING""",
    # Raw CSV files, one row per line.
    "csv_lines": "file_id BIGINT, line_no INT, line STRING",
    # Row keys to delete.
    "delete_requests": "request_id BIGINT, rowkey STRING, requested_at TIMESTAMP_NTZ, reason STRING",
    # Read requests from applications: 'get', 'prefix' or 'range'.
    "lookups": "lookup_id BIGINT, kind STRING, start_key STRING, stop_key STRING, asked_at TIMESTAMP_NTZ",
    # Old and new row keys of rekeyed contracts.
    "key_changes": "change_id BIGINT, old_key STRING, new_key STRING, changed_at TIMESTAMP_NTZ",
    # One row per contract account.
    "accounts": """account_id BIGINT, holder STRING, active BOOLEAN, opened_on DATE, line_count INT,
        balance DECIMAL(12, 2), value DOUBLE, ts TIMESTAMP_NTZ, device_tag BINARY, services ARRAY<STRING>,
        address STRUCT<city: STRING, zone: INT>, attrs STRING, defaulted INT""",
    # Monthly invoices, delivered at least once.
    "invoices": "invoice_id BIGINT, account_id BIGINT, due_on DATE, amount DECIMAL(12, 2), paid_at TIMESTAMP_NTZ",
    # A remote replica of the stored cells that has drifted out of sync.
    "replica_cells": CELL_SCHEMA,
    # Increments to the monthly counters, delivered at least once.
    "counter_increments": "increment_id BIGINT, rowkey STRING, qualifier STRING, amount BIGINT",
    # Scheduled runs of the load job, with their raw, unparsed settings.
    "load_runs": "run_id BIGINT, run_at TIMESTAMP_NTZ, target STRING, ingestion STRING, use_api BOOLEAN, family STRING",
    # The boundaries of the segment table's key ranges.
    "split_points": "split_key STRING, added_on DATE",
}

MAX_SPLIT_POINTS = 100_000

RUN_AT = datetime(2024, 7, 12, tzinfo=UTC)
LOAD_TS = to_millis(RUN_AT)
RETENTION_DAYS = 90
CUTOFF = retention_cutoff(RUN_AT.date(), RETENTION_DAYS)

KEY_FIELDS = ("origin", "tax_id", "operator_code", "account_id")
CONTRACT_KEY_SQL = "concat(origin, '|', tax_id, '|', operator_code, '|', account_id)"
FEED_ORDER = ("ref_date", "record_id")
FEED_DEDUP_OPTIONS = {"order_by": FEED_ORDER, "unstored": ("record_id",)}

UPDATE_COLUMNS = ("phone", "segment_code", "cluster_code", "credit_limit", "note")
ALL_UPDATES_SQL = (
    f"SELECT rowkey, update_id, {', '.join(UPDATE_COLUMNS)} FROM contract_updates"
)
KEYED_UPDATES_SQL = f"{ALL_UPDATES_SQL} WHERE rowkey IS NOT NULL AND rowkey <> ''"
UPDATE_DEDUP_OPTIONS = {"order_by": ("update_id",), "unstored": ("update_id",)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table, using its declared schema if it has one to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def register_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register each warehouse table as a temporary view of the same name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def read_split_points(
    spark: SparkSession, data_dir: str, added_before: date | None = None
) -> list[str]:
    rows = collect_bounded(
        read_table(spark, data_dir, "split_points"), MAX_SPLIT_POINTS, "split points"
    )
    return sorted(
        row.split_key
        for row in rows
        if added_before is None or row.added_on < added_before
    )


def read_keyed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the segment feed and add the composite ``rowkey``, dropping rows with a missing key field."""
    feed_df = read_table(spark, data_dir, "segment_feed")
    return feed_df.withColumn("rowkey", composite_key(*KEY_FIELDS)).filter(
        "rowkey IS NOT NULL"
    )


def read_keyed_updates(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, ColumnMapping]:
    """Return updates with a valid key and a last-write-wins mapping. ``columns`` defaults to all value columns."""
    updates_df = read_table(spark, data_dir, "contract_updates").filter(has_valid_key())
    source_df = updates_df.selectExpr(
        "rowkey", "update_id", *(columns or UPDATE_COLUMNS)
    )
    return source_df, ColumnMapping(source_df.schema, **UPDATE_DEDUP_OPTIONS)


def updates_to_cells(updates_df: DataFrame, undated_ts: int | None = None) -> DataFrame:
    """Convert updates to cells timestamped with ``changed_at``. Updates with a null ``changed_at`` use
    ``undated_ts``, or are dropped if it is not set."""
    keyed_df = updates_df.filter(has_valid_key()).select(
        "rowkey", *UPDATE_COLUMNS, epoch_millis("changed_at").alias("ts")
    )
    timestamped_df = (
        keyed_df.dropna(subset=["ts"])
        if undated_ts is None
        else keyed_df.fillna(undated_ts, ["ts"])
    )
    return to_timestamped_cells(timestamped_df, DEFAULT_FAMILY, "rowkey", "ts")
