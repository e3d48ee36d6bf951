"""Incrementally update a cell table from streams of cells, aggregation results, deletes and files."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellframe.functions.times import to_millis
from cellframe.model import WritePath
from cellframe.operators.cells import row_cells
from cellframe.operators.mapping import ColumnMapping
from cellframe.operators.skew import join_unique
from cellframe.plans.file_loads import upsert_csv
from cellframe.plans.maintenance import stage_delete_until
from cellframe.plans.settings import LoadSettings
from cellframe.scratch import materialize, scratch_scope
from cellframe.sources.csv_files import CsvFiles, read_csv_files
from cellframe.storage.batch_table import BatchTable
from cellframe.storage.staging import WriteLayout
from cellframe.storage.table import CellTable
from cellframe.streaming.batches import (
    FIRST_TIER,
    batch_receipt,
    compact_batches,
    write_batch,
)

FILE_COUNTS_SCHEMA = (
    "data_rows BIGINT, skipped_rows BIGINT, row_keys BIGINT, supplied_values BIGINT"
)
FILES_PER_BATCH = 1_000
_FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

BatchClock = Callable[[int], datetime]


def wall_clock(_batch_id: int) -> datetime:
    return datetime.now(UTC)


def append_cells(cells: DataFrame, table: CellTable, name: str) -> DataStreamWriter:
    """Append a stream of timestamped cells. Late or out-of-order arrival does not affect which version is current."""

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipt = batch_receipt(name, batch_df, batch_id)
        if not table.has_applied(receipt):
            with table.change(receipt) as change:
                change.add(batch_df, WriteLayout.BY_RANGE, FIRST_TIER)
        compact_batches(table)

    return cells.writeStream.foreachBatch(process_batch)


def upsert_results(
    results: DataFrame,
    table: CellTable,
    mapping: ColumnMapping,
    name: str,
    clock: BatchClock = wall_clock,
) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation. ``clock`` must increase with each batch."""

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipt = batch_receipt(name, batch_df, batch_id)
        if table.has_applied(receipt):
            # Spark commits the aggregation state only if the batch is fully consumed.
            batch_df.write.save(format="noop", mode="append")
            return
        cells = row_cells(
            mapping.text_rows(batch_df),
            mapping,
            WritePath.UPSERT,
            F.lit(to_millis(clock(batch_id))),
        )
        with table.change(receipt) as change:
            change.add(cells, WriteLayout.BY_RANGE, FIRST_TIER)
        compact_batches(table)

    return results.writeStream.outputMode("update").foreachBatch(process_batch)


def append_with_deletes(
    cells: DataFrame, deletes: DataFrame, table: CellTable, name: str
) -> DataStreamWriter:
    """Append a stream of cells and apply a stream of deletes, each removing the cells of ``rowkey`` up to ``ts``.

    Deletes are applied in the batch they arrive in by rewriting the affected files. Each row's latest delete
    timestamp is retained in streaming state as a tombstone to filter out older, late-arriving cells. Each batch
    receives tombstones only for its own keys.
    """
    delete_requests = deletes.select(
        "rowkey", F.col("ts").alias("deleted_until")
    ).dropna()
    affected_keys = cells.select("rowkey").unionByName(
        delete_requests, allowMissingColumns=True
    )
    latest_deletes = affected_keys.groupBy("rowkey").agg(
        F.max("deleted_until").alias("deleted_until")
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipt = batch_receipt(name, batch_df, batch_id)
        with materialize(batch_df) as batch:
            if table.has_applied(receipt):
                return
            new_cells = batch.rows.filter("kind = 'cell'").drop("deleted_until")
            tombstones = batch.rows.filter(
                "kind = 'mark' AND deleted_until IS NOT NULL"
            ).select("rowkey", "deleted_until")
            joined_df = join_unique(
                new_cells, tombstones, ["rowkey"], "left", batch.size
            )
            deletes_by_key = batch.rows.filter("kind = 'delete'").groupBy("rowkey")
            with table.change(receipt) as change:
                stage_delete_until(
                    change,
                    deletes_by_key.agg(F.max("deleted_until").alias("deleted_until")),
                )
                change.add(
                    joined_df.filter("(ts <= deleted_until) IS NOT TRUE"),
                    WriteLayout.BY_RANGE,
                    FIRST_TIER,
                )
        compact_batches(table)

    combined_df = cells.withColumn("kind", F.lit("cell"))
    for kind, df in (("delete", delete_requests), ("mark", latest_deletes)):
        combined_df = combined_df.unionByName(
            df.withColumn("kind", F.lit(kind)), allowMissingColumns=True
        )
    return combined_df.writeStream.outputMode("update").foreachBatch(process_batch)


def load_csv_drops(
    spark: SparkSession,
    landing: str,
    settings: LoadSettings,
    file_id: Column,
    load_log: BatchTable,
    name: str,
    clock: BatchClock = wall_clock,
) -> DataStreamWriter:
    """Ingest each CSV file in the landing directory once, skipping rows without a key.

    ``file_id`` is an expression over the path column ``_file``. Within a batch, the highest ID takes precedence.
    ``load_log`` records ``file_id`` and :data:`FILE_COUNTS_SCHEMA`. Files must be fully written before being moved
    into the directory. A backlog is processed oldest first, in batches of :data:`FILES_PER_BATCH`.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark treats every path as a glob pattern, so escape glob metacharacters.
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        with read_csv_files(spark, paths, file_id) as csv_files:
            write_batch(
                load_log, _count_rows_per_file(csv_files, settings.key), batch_id
            )
            batch_settings = replace(
                settings,
                run_at=clock(batch_id),
                receipt=batch_receipt(name, batch_df, batch_id),
            )
            compact_batches(upsert_csv(csv_files, batch_settings, FIRST_TIER))

    # Stream only the paths of new files, since each file must be parsed with its own header.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return (
        reader.load(landing, "binaryFile", _FILE_LISTING_SCHEMA)
        .select("path")
        .writeStream.foreachBatch(process_batch)
    )


def _count_rows_per_file(csv_files: CsvFiles, key: str) -> DataFrame:
    lines = csv_files.keyed_lines(key).selectExpr(
        "file", "rowkey", "size(supplied) AS supplied"
    )
    return (
        lines.unionByName(csv_files.files, allowMissingColumns=True)
        .groupBy(F.col("file").alias("file_id"))
        .agg(
            F.expr("count(supplied) AS data_rows"),
            F.expr("count(supplied) - count(rowkey) AS skipped_rows"),
            F.expr("count(DISTINCT rowkey) AS row_keys"),
            F.expr("sum(IF(rowkey IS NULL, 0, supplied)) AS supplied_values"),
        )
    )
