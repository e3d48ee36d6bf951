"""Streaming jobs that run against a replay of the warehouse tables.

Each table is split into several deliveries. After each delivery, the query restarts from its checkpoint, processes
all available data and stops, as it would under a scheduler. Unless a job requires ordered input, rows are assigned
to deliveries by hashing their file position, so duplicates span deliveries and events arrive out of order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellframe.functions.keys import has_valid_key
from cellframe.functions.times import epoch_millis
from cellframe.jobs.files import file_id
from cellframe.jobs.warehouse import (
    CUTOFF,
    RUN_AT,
    UPDATE_COLUMNS,
    read_keyed_updates,
    read_split_points,
    read_table,
    updates_to_cells,
)
from cellframe.jobs.workspace import Workspace
from cellframe.model import DEFAULT_FAMILY, WritePath
from cellframe.operators.mapping import ColumnMapping
from cellframe.operators.rows import to_rows
from cellframe.plans.load import get_or_create_table
from cellframe.sources.csv_files import write_csv_files
from cellframe.sources.replay import Replay
from cellframe.storage.batch_table import BatchTable
from cellframe.streaming import feeds, loads, monitors
from cellframe.streaming.runner import catch_up

NUM_DELIVERIES = 3


class _StreamReplayWorkspace(Workspace):
    """A workspace that replays tables into a streaming query."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self.data_dir = data_dir
        self.replays: list[Replay] = []

    def replay(self) -> Replay:
        self.replays.append(Replay(self.spark, self.path))
        return self.replays[-1]

    def stream(self, table: str, delivery: Column | None = None) -> DataFrame:
        if delivery is None:
            delivery = F.expr(
                f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {NUM_DELIVERIES})"
            )
        return self.replay().of_rows(
            read_table(self.spark, self.data_dir, table), delivery
        )

    def batch_table(
        self, name: str, schema: str, numbered_by: str = "batch_id"
    ) -> BatchTable:
        return BatchTable(self.spark, self.name(name), schema, numbered_by)

    def run(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None = None
    ) -> None:
        for delivery_id in range(NUM_DELIVERIES):
            for replay in self.replays:
                replay.deliver(delivery_id)
            catch_up(self.spark, writer, self.folder("checkpoint"), settings)


def stream_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming updates into the target, using each update's event time as the cell timestamp."""
    workspace = _StreamReplayWorkspace(spark, data_dir)
    target = workspace.seeded(data_dir)
    workspace.run(
        loads.append_cells(
            updates_to_cells(workspace.stream("contract_updates")), target, "updates"
        )
    )
    return target.current()


def stream_upserts_and_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply out-of-order updates and deletes to an empty target, without late updates restoring deleted rows."""
    workspace = _StreamReplayWorkspace(spark, data_dir)
    target = get_or_create_table(
        spark, workspace.name(), read_keyed_updates(spark, data_dir)[0]
    )
    cells = updates_to_cells(workspace.stream("contract_updates"))
    deletes = workspace.stream("delete_requests").select(
        "rowkey", epoch_millis("requested_at").alias("ts")
    )
    workspace.run(
        loads.append_with_deletes(cells, deletes, target, "updates and deletes")
    )
    return target.current()


def stream_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incoming CSV file exactly once and return the load log with per-file counts."""
    workspace = _StreamReplayWorkspace(spark, data_dir)
    replay = workspace.replay()
    lines = read_table(spark, data_dir, "csv_lines")
    # Deliver each file whole so that it is never split across micro-batches.
    write_csv_files(
        lines.select(
            _assign_ordered_deliveries("file_id", lines).alias("delivery"), "*"
        ),
        replay.waiting,
        1 << 31,
    )
    load_log = workspace.batch_table(
        "load_log", f"file_id BIGINT, {loads.FILE_COUNTS_SCHEMA}"
    )
    settings = workspace.settings(path=WritePath.UPSERT)
    workspace.run(
        loads.load_csv_drops(
            spark, replay.landing, settings, file_id(), load_log, "drops", _batch_time
        )
    )
    return load_log.read().drop("batch_id")


def stream_invoice_totals_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's holder and running invoice totals, deduplicating redelivered invoices.

    Holders are read once into the aggregation state. A stream-static join would rescan their table every micro-batch.
    """
    workspace = _StreamReplayWorkspace(spark, data_dir)
    holders = read_table(spark, data_dir, "accounts").selectExpr(
        "STRING(account_id) AS rowkey", "holder"
    )
    invoices = feeds.deduplicate_stream(
        workspace.stream("invoices").filter("account_id IS NOT NULL"), "invoice_id"
    )
    totals = (
        invoices.selectExpr(
            "STRING(account_id) AS rowkey", "true AS is_invoice", "amount", "paid_at"
        )
        .unionByName(
            workspace.replay().of_rows(holders, F.lit(0)), allowMissingColumns=True
        )
        .groupBy("rowkey")
        .agg(
            F.expr("count(is_invoice) AS invoice_count"),
            F.expr("coalesce(sum(amount), 0.00) AS billed"),
            F.expr("coalesce(sum(IF(paid_at IS NULL, amount, NULL)), 0.00) AS unpaid"),
            F.expr("max(holder) AS holder"),
        )
        .filter("invoice_count > 0")
    )
    target = get_or_create_table(spark, workspace.name("invoice_totals"), holders)
    workspace.run(
        loads.upsert_results(
            totals, target, ColumnMapping(totals.schema), "totals", _batch_time
        )
    )
    return to_rows(
        target.versions(),
        DEFAULT_FAMILY,
        ["holder", "invoice_count", "billed", "unpaid"],
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate updates and route each to the load feed, or to quarantine if it has no row key."""
    workspace = _StreamReplayWorkspace(spark, data_dir)
    updates = workspace.stream("contract_updates")
    output_dir = workspace.folder("updates")
    workspace.run(feeds.drop_redeliveries(updates, "update_id", output_dir))
    output_df = spark.read.schema(
        updates.withColumn("destination", F.lit("")).schema
    ).parquet(output_dir)
    return output_df.select(
        "update_id", "destination", "run_id", "rowkey", "phone", "segment_code"
    )


def stream_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a change event for each update that changes a contract's segment, ignoring no-op updates."""
    workspace = _StreamReplayWorkspace(spark, data_dir)
    delivery_by_run = _assign_ordered_deliveries(
        "run_id", read_table(spark, data_dir, "contract_updates")
    )
    segments = (
        workspace.stream("contract_updates", delivery_by_run)
        .filter(has_valid_key() & F.col("segment_code").isNotNull())
        .selectExpr("rowkey", "run_id", "update_id", "segment_code AS value")
    )
    changes = workspace.batch_table(
        "segment_changes", feeds.CHANGE_SCHEMA, numbered_by="run_id"
    )
    inbox = workspace.batch_table("inbox", feeds.UPDATE_SCHEMA)
    workspace.run(
        feeds.capture_changes(segments, inbox, changes, workspace.folder("state"))
    )
    return changes.read().selectExpr(
        "update_id", "rowkey", "old_value AS old_code", "value AS new_code", "change_no"
    )


def stream_range_write_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming updates and their non-null values per key range and hour, to detect write hotspots."""
    workspace = _StreamReplayWorkspace(spark, data_dir)
    writes = (
        workspace.stream("contract_updates")
        .filter(has_valid_key() & F.col("changed_at").isNotNull())
        .select(
            "rowkey",
            epoch_millis("changed_at").alias("ts"),
            _count_non_null(UPDATE_COLUMNS).alias("cells"),
        )
    )
    rates = workspace.batch_table("write_rates", monitors.WRITE_RATE_SCHEMA)
    workspace.run(
        monitors.count_range_writes(writes, read_split_points(spark, data_dir), rates)
    )
    return rates.latest(["range_id", "hour_ms"])


def stream_expiry_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor writes to the target and track which rows the next purge would delete."""
    workspace = _StreamReplayWorkspace(spark, data_dir)
    row_ages = workspace.batch_table("row_ages", monitors.ROW_AGE_SCHEMA)
    cells = workspace.stream("stored_cells")
    (replay,) = workspace.replays
    replay.deliver(0)
    writer = monitors.watch_expiry(
        cells, CUTOFF, row_ages, first_writes=replay.arrived(cells.schema)
    )
    workspace.run(writer, monitors.EXPIRY_WATCH_SETTINGS)
    return row_ages.latest(["rowkey"])


def _assign_ordered_deliveries(order_col: str, df: DataFrame) -> Column:
    """Bucket rows into deliveries by ascending numeric ``order_col``, keeping equal values in the same delivery."""
    low, high = df.agg(F.min(order_col), F.max(order_col)).collect()[0]
    bucket_width = ((high or 0) - (low or 0)) // NUM_DELIVERIES + 1
    return F.expr(
        f"(CAST({order_col} AS DECIMAL(20, 0)) - {low or 0}) DIV {bucket_width}"
    )


def _count_non_null(columns: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"INT({name} IS NOT NULL)" for name in columns))


def _batch_time(batch_id: int) -> datetime:
    return RUN_AT + timedelta(seconds=batch_id)
