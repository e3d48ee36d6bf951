"""Load job: run a query, convert its rows to cells and publish them in append, truncate or purge mode."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.model import (
    DEFAULT_FAMILY,
    DEFAULT_KEY,
    DEFAULT_NAMESPACE,
    NEW_TABLE_RANGES,
    TableName,
    WritePath,
)
from cellframe.operators.cells import row_cells, resolve_source_rows
from cellframe.operators.mapping import ColumnMapping
from cellframe.operators.splits import estimate_split_points
from cellframe.plans.ledger import LoadLedger
from cellframe.plans.maintenance import stage_purge
from cellframe.plans.reports import LoadReport, preview_source
from cellframe.plans.settings import (
    InvalidSettingsError,
    LoadSettings,
    Mode,
    parse_ingestion,
)
from cellframe.scratch import Materialized, materialize
from cellframe.storage.connector import write_to_connector
from cellframe.storage.spreading import spread
from cellframe.storage.staging import WriteLayout, target_files_per_range
from cellframe.storage.table import CellTable, StepListener

log = logging.getLogger(__name__)

_SAMPLE_KEYS_PER_RANGE = 1_000


class BadKeysError(ValueError):
    """Raised when the source contains null or empty keys. The table is left unchanged."""

    def __init__(self, key: str, null_keys: int, empty_keys: int):
        super().__init__(
            f"the key column {key!r} is null in {null_keys} rows and empty in {empty_keys} rows"
        )
        self.null_keys = null_keys
        self.empty_keys = empty_keys


def ingest(
    spark: SparkSession,
    source: str | DataFrame,
    table: str,
    *,
    namespace: str | None = None,
    key: str | None = None,
    family: str | None = None,
    ingestion: str | None = None,
    use_api: bool | None = None,
    partitions: int | None = None,
    staging_dir: str | None = None,
    on_step: StepListener | None = None,
    **extra_settings: Any,
) -> LoadReport:
    """Run a load from raw scheduler arguments, using the default for any that are None.

    ``table`` may be ``namespace:table``. ``ingestion`` is ``append``, ``truncate`` or ``expurgo|N``, and
    ``use_api`` selects upserts instead of a bulk load. ``extra_settings`` accepts any other
    :class:`LoadSettings` field.
    """
    mode, retention_days = parse_ingestion(ingestion)
    settings = LoadSettings(
        TableName.parse(table, DEFAULT_NAMESPACE if namespace is None else namespace),
        key=DEFAULT_KEY if key is None else key,
        family=DEFAULT_FAMILY if family is None else family,
        mode=mode,
        retention_days=retention_days,
        path=WritePath.UPSERT if use_api else WritePath.BULK,
        partitions=partitions,
        staging_dir=staging_dir,
        **extra_settings,
    )
    return run_load(spark, source, settings, on_step)


def run_load(
    spark: SparkSession,
    source: str | DataFrame,
    settings: LoadSettings,
    on_step: StepListener | None = None,
) -> LoadReport:
    """Load a DataFrame or the result of a SQL query, creating the table if it does not exist.

    The source is evaluated once and materialized as one row per key plus a sample of the original rows, so the
    preview, key validation and write all use the same data. The table and its ledger are updated together, only after
    everything is staged. A failed load leaves both unchanged.
    """
    source_df = spark.sql(source) if isinstance(source, str) else source
    mapping = ColumnMapping(
        source_df.schema,
        settings.key,
        settings.family,
        settings.order_by,
        settings.unstored,
    )
    columns = tuple(name for name in source_df.columns if name in mapping.slots)
    if settings.output_format:
        return _load_through_connector(source_df, mapping, columns, settings)
    if not spark.catalog.databaseExists(settings.table.namespace):
        raise InvalidSettingsError(
            f"there is no namespace {settings.table.namespace!r}"
        )
    # The source may read from the target table, so complete any partially published change first.
    table = CellTable.find(spark, settings.table)
    if table and LoadLedger(table).has_applied(settings, on_step):
        log.info(
            "%s already holds the load %s",
            settings.table,
            settings.load_id or settings.receipt,
        )
        return LoadReport(settings, columns, done_before=True)

    deduped, sample_df = _materialize_source(source_df, mapping, settings)
    with deduped:
        preview_df = sample_df.select(
            "rowkey", *(mapping.slots[name] for name in columns)
        ).toDF(mapping.key, *columns)
        preview = preview_source(
            preview_df, deduped.measures["source_rows"], mapping, settings
        )
        validate_keys(mapping.key, deduped)
        table = table or get_or_create_table(
            spark, settings.table, deduped.rows, deduped.count, settings.ranges
        )
        bulk = settings.path is WritePath.BULK
        ledger = LoadLedger(table)
        sorted_df = sort_by_key(deduped, table.split_points, bulk, settings.partitions)
        cells = row_cells(sorted_df, mapping, settings.path, F.lit(settings.ts))
        with ledger.change(settings, on_step) as change:
            rows_purged = (
                stage_purge(change, settings.cutoff)
                if settings.mode is Mode.PURGE
                else 0
            )
            if settings.mode is Mode.TRUNCATE:
                change.clear()
            staged = change.add(cells, WriteLayout.AS_GIVEN, bulk=bulk)
            load_partitions = tuple(
                p for p in change.publication.added if p.load_id == staged.name
            )
            counts = (
                deduped.measures["source_rows"],
                deduped.count,
                deduped.measures["cells"],
                rows_purged,
            )
            report = ledger.record(
                change,
                LoadReport(
                    settings,
                    columns,
                    *counts,
                    partitions=load_partitions,
                    preview=preview,
                ),
            )
    log.info("wrote %d cells to %s", report.cells_written, settings.table)
    return report


def get_or_create_table(
    spark: SparkSession,
    name: TableName,
    df: DataFrame,
    key_count: int | None = None,
    ranges: int = NEW_TABLE_RANGES,
) -> CellTable:
    """Return the table, creating it if needed with ranges that split the keys of ``df`` roughly evenly."""
    if table := CellTable.find(spark, name):
        return table
    if ranges == 1:
        return CellTable.create(spark, name)
    split_points_df = estimate_split_points(
        df, ranges, ranges * _SAMPLE_KEYS_PER_RANGE, key_count
    )
    return CellTable.create(
        spark, name, (row.split_key for row in split_points_df.collect())
    )


def sort_by_key(
    materialized: Materialized,
    split_points: Sequence[str],
    bulk: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Range-partition rows by key so that each key's cells stay together and output files do not overlap.

    Unless ``partitions`` is set, the number of tasks (and therefore files) per range depends on its size in bytes.
    For a ``bulk`` load, that number is capped by the per-range file limit.
    """
    if partitions is not None:
        return materialized.rows.repartitionByRange(partitions, "rowkey")
    return spread(
        materialized.rows,
        F.col("rowkey"),
        split_points,
        materialized.size,
        target_files_per_range() if bulk else None,
    )


def validate_keys(key: str, materialized: Materialized) -> None:
    """Raise :class:`BadKeysError` if any ``null_keys`` or ``empty_keys`` were counted during materialization."""
    if materialized.measures["null_keys"] or materialized.measures["empty_keys"]:
        raise BadKeysError(
            key, materialized.measures["null_keys"], materialized.measures["empty_keys"]
        )


def _load_through_connector(
    df: DataFrame,
    mapping: ColumnMapping,
    columns: tuple[str, ...],
    settings: LoadSettings,
) -> LoadReport:
    """Materialize and validate the source, then write every row to the sink, which applies them individually."""
    text_df = mapping.stored_text(df)
    positional_df = text_df.toDF(*(f"_{i}" for i in range(len(text_df.columns))))
    key = F.col(f"_{text_df.columns.index(mapping.key)}")
    with materialize(
        positional_df,
        null_keys=F.count_if(key.isNull()),
        empty_keys=F.count_if(key == ""),
    ) as materialized:
        source_df = materialized.rows.toDF(*text_df.columns)
        preview = preview_source(source_df, materialized.count, mapping, settings)
        validate_keys(mapping.key, materialized)
        write_to_connector(
            source_df,
            ColumnMapping(source_df.schema, mapping.key, mapping.family),
            settings.table,
            settings.output_format,
            settings.partitions,
            truncate=settings.mode is Mode.TRUNCATE,
            source_size=materialized.size,
            **{"newtable": str(settings.ranges), **settings.output_options},
        )
    return LoadReport(
        settings, columns, source_rows=materialized.count, preview=preview
    )


def _materialize_source(
    df: DataFrame, mapping: ColumnMapping, settings: LoadSettings
) -> tuple[Materialized, DataFrame]:
    """Materialize the source in one pass. Return the deduplicated rows with metrics and a sample from the same files."""
    if settings.path is WritePath.BULK:
        cell_count_expr = str(len(mapping.slots) + 1)
    else:
        cell_count_expr = (
            " + ".join(f"INT({slot} IS NOT NULL)" for slot in mapping.slots.values())
            or "0"
        )
    metric_exprs = {
        "row_keys": "1",
        "cells": cell_count_expr,
        "source_rows": "source_rows",
        "null_keys": "IF(rowkey IS NULL, source_rows, 0)",
        "empty_keys": "IF(rowkey = '', source_rows, 0)",
    }
    materialized = materialize(
        resolve_source_rows(df, mapping, settings.path, settings.preview_rows),
        **{
            name: F.expr(f"coalesce(sum(IF(sample_no IS NULL, {expr}, 0)), 0)")
            for name, expr in metric_exprs.items()
        },
    )
    deduped_df = materialized.rows.filter("sample_no IS NULL").drop("sample_no")
    return replace(
        materialized, rows=deduped_df, count=materialized.measures["row_keys"]
    ), materialized.rows.filter("sample_no IS NOT NULL")
