"""Loads from CSV files whose columns are discovered from their headers."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql.types import StringType, StructField, StructType

from cellframe.model import WritePath
from cellframe.operators.mapping import ColumnMapping
from cellframe.plans.ledger import LoadLedger
from cellframe.plans.load import get_or_create_table
from cellframe.plans.reports import LoadReport, preview_rows
from cellframe.plans.settings import InvalidSettingsError, LoadSettings, Mode
from cellframe.scratch import materialize
from cellframe.sources.csv_files import CsvFiles
from cellframe.storage.table import CellTable

# The mapping preview lists the previewed rows' columns plus up to this many others. All columns are still loaded.
MAX_PREVIEW_COLUMNS = 200


def upsert_csv(
    files: CsvFiles, settings: LoadSettings, label: str = "load"
) -> CellTable:
    """Upsert the CSV rows that have a key, creating the table if needed. Header names become column qualifiers."""
    if (settings.mode, settings.path) != (
        Mode.APPEND,
        WritePath.UPSERT,
    ) or settings.output_format:
        raise InvalidSettingsError(
            "files are loaded by upserts in append mode, into a cell table"
        )
    spark = files.files.sparkSession
    table = CellTable.find(spark, settings.table)
    if table and LoadLedger(table).has_applied(settings):
        return table
    if settings.preview_rows:
        _show_preview(files, settings)
    with materialize(files.cells(settings.key, settings.family, settings.ts)) as cells:
        ledger = LoadLedger(
            table
            or get_or_create_table(
                spark, settings.table, cells.rows, ranges=settings.ranges
            )
        )
        with ledger.change(settings) as change:
            change.add(cells, label=label)
            write_stats = {
                "cells_written": cells.count,
                "partitions": tuple(change.publication.added),
            }
            ledger.record(
                change, LoadReport(settings, (), files.line_count, **write_stats)
            )
    return ledger.table


def _show_preview(files: CsvFiles, settings: LoadSettings) -> None:
    records = [
        dict(zip(line.names, line.fields))
        for line in files.lines.take(settings.preview_rows)
    ]
    header_names = {
        name for (name,) in files.names.orderBy("name").take(MAX_PREVIEW_COLUMNS)
    }.union(*records)
    columns = [settings.key, *sorted(header_names - {None, settings.key})]
    schema = StructType([StructField(name, StringType()) for name in columns])
    preview = [Row(*columns)(*map(record.get, columns)) for record in records]
    preview_rows(
        columns,
        preview,
        files.line_count,
        ColumnMapping(schema, settings.key, settings.family),
        settings,
    )
