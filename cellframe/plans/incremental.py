"""Loads that write a subset of their source: changed values, new rows, or rows with a valid key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions.keys import composite_key, key_validation_error
from cellframe.functions.times import SourceTimeColumn
from cellframe.model import CELL_COLUMNS, TableName, WritePath
from cellframe.operators.cells import row_cells, to_cells
from cellframe.operators.comparison import (
    filter_columns,
    compute_snapshot_actions,
    with_stored_value,
)
from cellframe.operators.mapping import ColumnMapping
from cellframe.operators.skew import prefilter_by_keys
from cellframe.plans.ledger import LoadLedger
from cellframe.plans.load import validate_keys, run_load
from cellframe.plans.maintenance import stage_delete_matching
from cellframe.plans.reports import LoadReport, preview_source
from cellframe.plans.settings import LoadSettings, Mode
from cellframe.scratch import materialize
from cellframe.storage.batch_table import BatchTable
from cellframe.storage.table import CellTable, StepListener


def upsert_changes(
    table: CellTable, source: DataFrame, mapping: ColumnMapping, ts: int
) -> DataFrame:
    """Upsert only the cells that differ from the table's current values, and return them with ``stored_value``."""
    with table.change() as change:
        column_versions_df = filter_columns(
            table.versions(), mapping.family, mapping.qualifiers
        )
        stored_df = prefilter_by_keys(column_versions_df, mapping.text_rows(source))
        compared_df = with_stored_value(
            to_cells(source, mapping, WritePath.UPSERT, ts), stored_df
        )
        changed_cells = materialize(compared_df.filter("NOT value <=> stored_value"))
        change.add(changed_cells)
    return changed_cells.rows


def load_since_watermark(
    table: CellTable,
    source: str | DataFrame,
    time_column: str,
    overlap: timedelta,
    *,
    watermark_name: str = "high water",
    on_step: StepListener | None = None,
    **load_options: Any,
) -> LoadReport:
    """Load rows from ``overlap`` before the high watermark onward, using each row's own time as its cell timestamp.

    The time column may hold timestamps, dates or epoch milliseconds. It is compared without a cast, so the filter can
    be pushed down to the source. Rows with a null time are never loaded. Existing versions are not rewritten and the
    watermark is committed with the cells, so an interrupted run is safe to retry. ``load_options`` accepts the ``key``,
    ``family``, ``preview_rows``, ``staging_dir`` and ``load_id`` fields of :class:`LoadSettings`.
    """
    settings = LoadSettings(
        table.name, mode=Mode.APPEND, path=WritePath.UPSERT, **load_options
    )
    ledger = LoadLedger(table)
    source_df = table.spark.sql(source) if isinstance(source, str) else source
    mapping = ColumnMapping(
        source_df.schema, settings.key, settings.family, [time_column], [time_column]
    )
    columns = tuple(name for name in source_df.columns if name in mapping.slots)
    if ledger.has_applied(settings, on_step):
        return LoadReport(settings, columns, done_before=True)

    watermark = table.mark(watermark_name)
    stored_df = table.versions()
    start_ts = (
        None if watermark is None else watermark - overlap // timedelta(milliseconds=1)
    )
    invalid_key_metrics = {
        "null_keys": F.expr("count_if(rowkey IS NULL)"),
        "empty_keys": F.expr("count_if(rowkey = '')"),
    }
    with materialize(
        rows_since(source_df, mapping, start_ts),
        latest=F.max("ts"),
        **invalid_key_metrics,
    ) as batch:
        renamed_df = batch.rows.select("rowkey", *map(mapping.slots.get, columns)).toDF(
            mapping.key, *columns
        )
        preview = preview_source(renamed_df, batch.count, mapping, settings)
        validate_keys(mapping.key, batch)
        cells_df = row_cells(
            batch.rows, mapping, WritePath.UPSERT, F.col("ts")
        ).distinct()
        existing_df = (
            stored_df if start_ts is None else stored_df.filter(F.col("ts") >= start_ts)
        ).distinct()
        new_cells_df = cells_df.join(existing_df, list(CELL_COLUMNS), "left_anti")
        with materialize(new_cells_df) as new_cells, ledger.change(
            settings, on_step
        ) as change:
            change.add(new_cells)
            if batch.count:
                max_ts = batch.measures["latest"]
                change.save_mark(
                    watermark_name,
                    max_ts if watermark is None else max(watermark, max_ts),
                )
            write_stats = {
                "cells_written": new_cells.count,
                "partitions": tuple(change.publication.added),
            }
            return ledger.record(
                change,
                LoadReport(
                    settings, columns, batch.count, preview=preview, **write_stats
                ),
            )


def rows_since(
    source: DataFrame, mapping: ColumnMapping, start_ts: int | None
) -> DataFrame:
    """Return the mapping's text rows from ``start_ts`` onward, with its single ordering column converted to ``ts``."""
    (column_name,), (slot,) = mapping.order_by, mapping.order_slots
    source_time = SourceTimeColumn(slot, source.schema[column_name].dataType)
    time_filter = (
        F.col(slot).isNotNull()
        if start_ts is None
        else source_time.at_or_after(start_ts)
    )
    return (
        mapping.text_rows(source)
        .filter(time_filter)
        .withColumn("ts", source_time.millis())
        .drop(slot)
    )


def sync_to_snapshot(
    table: CellTable, snapshot: DataFrame, mapping: ColumnMapping, ts: int
) -> DataFrame:
    """Sync the table to the snapshot's keys and values, leaving rows that already match untouched.

    Returns the ``action`` for each key. If a stored cell has a timestamp at or after ``ts``, the row's new cells are
    timestamped just after it so that they are not shadowed.
    """
    with table.change() as change:
        actions_df = materialize(
            compute_snapshot_actions(snapshot, mapping, table.versions())
        ).rows
        stage_delete_matching(
            change, actions_df.filter("action = 'delete'").select("rowkey")
        )
        write_ts = F.greatest(F.lit(ts), F.col("stored_ts") + 1)
        change.add(
            row_cells(
                actions_df.filter("action IN ('insert', 'update')"),
                mapping,
                WritePath.UPSERT,
                write_ts,
            )
        )
    return actions_df.select("rowkey", "action")


def load_with_quarantine(
    source: DataFrame,
    key_fields: Sequence[str],
    settings: LoadSettings,
    quarantine_table: TableName,
) -> LoadReport:
    """Load the rows whose ``key_fields`` form an unambiguous composite key, using it as the row key.

    Rejected rows are written in full to ``quarantine_table``, with a ``reason`` and the load timestamp in ``load_ts``.
    """
    spark = source.sparkSession
    key_error = key_validation_error(*key_fields)
    rejected_df = source.withColumn("reason", key_error).filter("reason IS NOT NULL")
    BatchTable(
        spark, quarantine_table, rejected_df.schema.toDDL(), numbered_by="load_ts"
    ).write(rejected_df, settings.ts)
    valid_df = source.filter(key_error.isNull()).withColumn(
        settings.key, composite_key(*key_fields)
    )
    return run_load(spark, valid_df, settings)
