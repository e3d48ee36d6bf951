"""Monitor a table from its stream of writes, without scanning the table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellframe.functions.quoting import text_literal
from cellframe.functions.ranges import range_of
from cellframe.functions.times import HOUR_MS
from cellframe.operators.retention import row_ages
from cellframe.operators.versions import current_times
from cellframe.storage.batch_table import BatchTable
from cellframe.streaming.batches import write_batch

WRITE_RATE_SCHEMA = "range_id INT, hour_ms BIGINT, writes BIGINT, cells BIGINT"
ROW_AGE_SCHEMA = "rowkey STRING, column_count BIGINT, oldest_ts BIGINT, expired BOOLEAN"
# By default Spark rejects chained aggregations in update mode, since a downstream one could drop upstream rows as
# late or double-count them. The expiry monitor has no watermark, and its set and max aggregates are idempotent.
EXPIRY_WATCH_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}
# Number of shards for a row's column names, used to spread very wide rows across tasks. Shard IDs are stored in the
# checkpoint, so this value must not change when resuming.
ROW_SHARDS = 4096
# Number of most frequently written columns that share one state entry per row. At most 64, the bit width of a long.
USUAL_COLUMNS = 32
_USUAL_PROPERTY = "cellframe.usual_columns"


def count_range_writes(
    writes: DataFrame, split_points: Sequence[str], rates_table: BatchTable
) -> DataStreamWriter:
    """Count writes (``rowkey``, ``ts`` and a ``cells`` count) per key range and UTC hour.

    Each batch appends its updated counts to ``rates_table`` (:data:`WRITE_RATE_SCHEMA`). Hourly windows never close,
    so late writes are still counted, at the cost of one state row per range and hour.
    """
    hourly = writes.groupBy(
        range_of(split_points).alias("range_id"),
        F.expr(f"ts - pmod(ts, {HOUR_MS}) AS hour_ms"),
    )
    counts = hourly.agg(F.count("*").alias("writes"), F.sum("cells").alias("cells"))
    return counts.writeStream.outputMode("update").foreachBatch(
        partial(write_batch, rates_table)
    )


def watch_expiry(
    cells: DataFrame,
    cutoff: int,
    ages_table: BatchTable,
    first_writes: DataFrame | None = None,
) -> DataStreamWriter:
    """Track which rows a purge at ``cutoff`` would delete. Start the query with :data:`EXPIRY_WATCH_SETTINGS`.

    Rows updated by a batch are re-evaluated and appended to ``ages_table`` (:data:`ROW_AGE_SCHEMA`). Their cell
    timestamps are looked up by key in Spark's state store, so a batch reads no state for other rows.

    Each cell needs two state entries, but the most frequently written columns in ``first_writes``, a static DataFrame,
    share one entry per row. This affects performance only, not results. These columns are selected when the monitor
    is first initialized and persisted with ``ages_table``, since the checkpoint depends on them.
    """
    initial_columns = (
        []
        if first_writes is None or ages_table.is_claimed()
        else _most_written_columns(first_writes)
    )
    hot_columns = json.loads(
        ages_table.settle(_USUAL_PROPERTY, json.dumps(initial_columns))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(ages_table, row_ages(batch_df, cutoff, current=True), batch_id)

    return (
        _max_ts_for_updated_rows(cells, hot_columns)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )


def _most_written_columns(cells: DataFrame) -> list[tuple[str, str]]:
    counts = (
        cells.select("family", "qualifier")
        .dropna()
        .groupBy("family", "qualifier")
        .count()
    )
    top_columns = counts.orderBy(F.desc("count"), "family", "qualifier").limit(
        USUAL_COLUMNS
    )
    return [(row.family, row.qualifier) for row in top_columns.collect()]


def _max_ts_for_updated_rows(
    cells: DataFrame, hot_columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the running max ``ts`` of every cell in the rows a batch updates, including cells not in the batch.

    An aggregation emits only the groups updated by the batch. To emit every cell, each row is expanded to its shards
    and each shard to its columns, and each column then triggers an update of its cell with a null timestamp.
    ``hot_columns`` skip this expansion because each has a fixed slot in the row's state. Every write updates both the
    slot and the shard aggregations for its row.
    """
    names = [
        (text_literal(family), text_literal(qualifier))
        for family, qualifier in hot_columns
    ]
    cases = " ".join(
        f"WHEN qualifier = {q} AND family = {f} THEN {slot}"
        for slot, (f, q) in enumerate(names)
    )
    slotted_df = cells.withColumn(
        "slot", F.expr(f"CASE {cases} END" if names else "INT(NULL)")
    )
    shard_expr = (
        f"IF(slot IS NULL, pmod(hash(family, qualifier), {ROW_SHARDS}), NULL) AS shard"
    )
    writes = slotted_df.selectExpr(
        "rowkey", "slot", shard_expr, "struct(family, qualifier) AS name", "ts"
    )
    union_with_writes = partial(
        writes.filter("slot IS NULL").unionByName, allowMissingColumns=True
    )
    shards = _accumulate_group_members(writes, ["rowkey"], "shard")
    columns = _accumulate_group_members(
        union_with_writes(shards), ["rowkey", "shard"], "name"
    )
    timestamps = current_times(
        union_with_writes(columns).select("rowkey", "name.*", "ts")
    )
    return (
        timestamps.unionByName(_max_ts_by_slot(writes, names)) if names else timestamps
    )


def _max_ts_by_slot(writes: DataFrame, names: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the max ``ts`` of each populated slot in the rows a batch updates. ``names`` holds SQL literals."""
    max_ts_exprs = (
        F.expr(f"max(IF(slot = {slot}, ts, NULL)) AS ts_{slot}")
        for slot in range(len(names))
    )
    wide_df = writes.groupBy("rowkey").agg(
        F.expr("bit_or(shiftleft(1L, slot)) AS filled"), *max_ts_exprs
    )
    slots = ", ".join(
        f"{slot}, {f}, {q}, ts_{slot}" for slot, (f, q) in enumerate(names)
    )
    long_df = wide_df.selectExpr(
        "rowkey",
        "filled",
        f"stack({len(names)}, {slots}) AS (slot, family, qualifier, ts)",
    )
    return long_df.filter("bit_get(filled, slot) = 1").drop("filled", "slot")


def _accumulate_group_members(
    stream: DataFrame, group: Sequence[str], column: str
) -> DataFrame:
    """For each group a batch updates, emit one row per distinct non-null value of ``column`` seen so far."""
    return (
        stream.groupBy(*group)
        .agg(F.collect_set(column).alias(column))
        .withColumn(column, F.explode(column))
    )
