"""Ingestion jobs: cell file imports, counter increments, incremental loads and writes to an external sink."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.jobs.warehouse import (
    CONTRACT_KEY_SQL,
    LOAD_TS,
    UPDATE_COLUMNS,
    read_keyed_updates,
    read_split_points,
    read_table,
    register_tables,
)
from cellframe.jobs.workspace import Workspace
from cellframe.model import CELL_KEY, CELL_COLUMNS
from cellframe.operators.versions import current_cells
from cellframe.plans import imports
from cellframe.plans.counters import Counters
from cellframe.plans.incremental import load_since_watermark
from cellframe.plans.load import ingest, get_or_create_table
from cellframe.storage.table import ChangeStep

SEGMENT_SQL = f"""
    SELECT {CONTRACT_KEY_SQL} AS rowkey, phone AS cellPhone, segment_code AS codDefault, segment_name AS dscDefault,
           account_id AS contractNumber, ref_date AS datReferenc, tax_id AS numCpf, operator_code AS operatorCode,
           origin, cluster_code AS codCluster, cluster_desc AS descCluster, cluster_note AS descClusterCompl
    FROM segment_feed WHERE segment_code = '{{segment}}' AND {CONTRACT_KEY_SQL} IS NOT NULL
"""
DELIVERED_UPDATES_SQL = f"""
    SELECT rowkey, changed_at, {", ".join(UPDATE_COLUMNS)} FROM contract_updates
    WHERE run_id <= {{run_id}} AND rowkey <> '' AND changed_at IS NOT NULL
"""


class _SimulatedCrashError(Exception):
    """Raised to simulate a process crash partway through a table change."""


def import_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the replica's cells as sorted files, import them into the target, and report the effect on each cell."""
    workspace = Workspace(spark)
    target = workspace.seeded(data_dir, read_split_points(spark, data_dir))
    export_dir = workspace.folder("export")
    num_files = max(spark.sparkContext.defaultParallelism, 2)
    read_table(spark, data_dir, "replica_cells").repartition(
        num_files
    ).sortWithinPartitions(*CELL_KEY).write.parquet(export_dir)
    imports.import_cell_files(target, export_dir)
    before_df = current_cells(read_table(spark, data_dir, "stored_cells")).selectExpr(
        *CELL_KEY, "value AS old"
    )
    effect_expr = "CASE WHEN old IS NULL THEN 'added' WHEN old <> value THEN 'changed' ELSE 'kept' END AS effect"
    joined_df = target.current(with_range=True).join(before_df, list(CELL_KEY), "left")
    return joined_df.selectExpr(*CELL_COLUMNS, "range_id", effect_expr)


def increment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply increments to the monthly counters exactly once, despite a simulated crash and a duplicate submission."""
    workspace = Workspace(spark)
    increments_df = read_table(spark, data_dir, "counter_increments")
    counters = Counters(workspace.seeded(data_dir), "u", workspace.folder("ledger"))
    with suppress(_SimulatedCrashError):
        counters.add(increments_df, LOAD_TS, _crash_when_attached)
    for _ in ("the restart", "a second submission"):
        counters.add(increments_df, LOAD_TS)
    counts_df = (
        counters.taken()
        .groupBy("rowkey", "qualifier")
        .agg(F.count("*").alias("increments"))
    )
    return (
        counters.current()
        .join(counts_df, ["rowkey", "qualifier"], "left")
        .fillna(0, ["increments"])
    )


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch incrementally from the watermark with a one-day lookback, simulating a crash in one run."""
    register_tables(spark, data_dir, "contract_updates")
    target = get_or_create_table(
        spark, Workspace(spark).name(), read_keyed_updates(spark, data_dir)[0]
    )
    run_ids_df = spark.sql(
        "SELECT DISTINCT run_id FROM contract_updates ORDER BY run_id"
    )
    for run_index, (run_id,) in enumerate(run_ids_df.toLocalIterator()):
        load_args = (
            target,
            DELIVERED_UPDATES_SQL.format(run_id=run_id),
            "changed_at",
            timedelta(days=1),
        )
        if run_index == 1:
            with suppress(_SimulatedCrashError):
                load_since_watermark(*load_args, on_step=_crash_when_attached)
        load_since_watermark(*load_args)
    return target.versions()


def load_through_connector(
    spark: SparkSession, data_dir: str, output_format: str = "parquet"
) -> DataFrame:
    """Append segment 1, overwrite it with segment 2 and append segment 3, using a file format as a mock sink."""
    register_tables(spark, data_dir, "segment_feed")
    sink = Workspace(spark).name()
    for segment, ingestion_mode in (
        ("1", "append"),
        ("2", "truncate"),
        ("3", "append"),
    ):
        settings = {
            "namespace": sink.namespace,
            "ingestion": ingestion_mode,
            "output_format": output_format,
        }
        ingest(spark, SEGMENT_SQL.format(segment=segment), sink.name, **settings)
    return spark.table(str(sink))


def _crash_when_attached(step: ChangeStep) -> None:
    if step is ChangeStep.ATTACHED:
        raise _SimulatedCrashError
