"""Jobs that run scheduled loads and exercise crash recovery."""

from __future__ import annotations

import re
from contextlib import suppress
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.jobs.warehouse import (
    KEYED_UPDATES_SQL,
    UPDATE_DEDUP_OPTIONS,
    LOAD_TS,
    RETENTION_DAYS,
    read_table,
    register_tables,
)
from cellframe.jobs.workspace import TARGET_TABLE, Workspace
from cellframe.plans.ledger import ENTRY_SCHEMA, LoadLedger
from cellframe.plans.load import run_load
from cellframe.plans.reports import LoadReport
from cellframe.plans.schedule import ScheduledLoad, run_schedule
from cellframe.plans.settings import Mode
from cellframe.sources.local import create_report_df
from cellframe.storage.table import CellTable, ChangeStep, StepListener

_REPORT_SCHEMA = """run_id BIGINT, status STRING, mode STRING, retention_days INT, path STRING, family STRING,
    source_rows BIGINT, row_keys BIGINT, cells_written BIGINT"""


class _SimulatedCrashError(Exception):
    """Aborts a run at a chosen step, leaving the same state as a killed process."""


def load_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each scheduled load against initially empty targets and report its settings and counts, or that it was
    rejected as invalid."""
    workspace = Workspace(spark)
    loads, _ = _read_schedule(workspace, data_dir)
    report_rows = (
        {"run_id": run_id, **_describe(report)}
        for run_id, report in _run(workspace, loads).items()
    )
    return create_report_df(spark, report_rows, _REPORT_SCHEMA)


def load_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the schedule, simulate a crash halfway, rerun it, and return the current cells of all targets.

    The rerun skips runs that are recorded as completed.
    """
    workspace = Workspace(spark)
    workspace.seeded(data_dir)
    loads, table_names = _read_schedule(workspace, data_dir)
    with suppress(_SimulatedCrashError):
        _run(
            workspace,
            loads,
            _make_crash_listener(ChangeStep.PUBLISHED, after=len(loads) // 2),
        )
    _run(workspace, loads)
    tables = {
        target: CellTable.find(spark, workspace.name(name))
        for target, name in table_names.items()
    }
    dfs = [
        table.current().select(F.lit(target).alias("target"), "*")
        for target, table in tables.items()
        if table
    ]
    return reduce(DataFrame.unionByName, dfs)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets' ledger entries after a schedule crashes while publishing a run and is restarted.
    Every valid run appears exactly once, with its settings and counts."""
    workspace = Workspace(spark)
    loads, table_names = _read_schedule(workspace, data_dir)
    with suppress(_SimulatedCrashError):
        _run(
            workspace,
            loads,
            _make_crash_listener(ChangeStep.ATTACHED, after=len(loads) // 2),
        )
    _run(workspace, loads)
    history = create_report_df(spark, [], f"target STRING, {ENTRY_SCHEMA}")
    for target, name in table_names.items():
        if table := CellTable.find(spark, workspace.name(name)):
            history = history.unionByName(
                LoadLedger(table).entries().withColumn("target", F.lit(target))
            )
    return history.drop("rows_purged", "stored_as", "staged_at")


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise crash recovery for a purge-mode bulk load: crash after staging, crash while publishing, run to
    completion, then rerun. Return per-row counts of the stored cells written by this load and by other loads.
    """
    register_tables(spark, data_dir, "contract_updates")
    workspace = Workspace(spark)
    target = workspace.seeded(data_dir)
    settings = workspace.settings(
        mode=Mode.PURGE,
        retention_days=RETENTION_DAYS,
        load_id="purge and load",
        **UPDATE_DEDUP_OPTIONS,
    )
    for on_step in (
        _make_crash_listener(ChangeStep.STAGED),
        _make_crash_listener(ChangeStep.ATTACHED),
        None,
        None,
    ):
        with suppress(_SimulatedCrashError):
            run_load(spark, KEYED_UPDATES_SQL, settings, on_step)
    is_from_load = F.col("ts") == LOAD_TS
    return (
        target.versions()
        .groupBy("rowkey")
        .agg(
            F.count_if(is_from_load).alias("load_cells"),
            F.count_if(~is_from_load).alias("other_cells"),
        )
    )


def _read_schedule(
    workspace: Workspace, data_dir: str
) -> tuple[list[ScheduledLoad], dict[str, str]]:
    """Return the scheduled loads, each filtered to its own run's updates, and the table name for each target."""
    register_tables(workspace.spark, data_dir, "contract_updates")
    runs = list(read_table(workspace.spark, data_dir, "load_runs").toLocalIterator())
    table_names = {
        target: _get_table_name(target)
        for target in (TARGET_TABLE, *(run.target for run in runs))
    }
    loads = [
        ScheduledLoad(
            run.run_id,
            run.run_at,
            f"{KEYED_UPDATES_SQL} AND run_id = {run.run_id}",
            f"{workspace.namespace}:{table_names[run.target]}",
            run.ingestion,
            run.use_api,
            run.family,
        )
        for run in runs
    ]
    return loads, table_names


def _get_table_name(target: str) -> str:
    """Hex-encode unsafe names to avoid collisions, as catalogs are case-insensitive and restrict the character set."""
    return (
        target
        if re.fullmatch("[a-z][a-z0-9]*", target)
        else f"target_{target.encode().hex()}"
    )


def _run(
    workspace: Workspace,
    loads: list[ScheduledLoad],
    on_step: StepListener | None = None,
) -> dict[int, LoadReport | None]:
    staging_dir = workspace.folder("staging")
    return run_schedule(
        workspace.spark,
        loads,
        staging_dir=staging_dir,
        on_step=on_step,
        **UPDATE_DEDUP_OPTIONS,
    )


def _describe(report: LoadReport | None) -> dict[str, object]:
    if report is None:
        return {"status": "invalid"}
    return {
        "status": "loaded",
        "mode": report.settings.mode.value,
        "retention_days": report.settings.retention_days,
        "path": report.settings.path.value,
        "family": report.settings.family,
        "source_rows": report.source_rows,
        "row_keys": report.row_keys,
        "cells_written": report.cells_written,
    }


def _make_crash_listener(crash_step: ChangeStep, after: int = 1) -> StepListener:
    """Return a listener that simulates a crash once ``crash_step`` has been reached ``after`` times."""
    counter = count(1)

    def on_step(step: ChangeStep) -> None:
        if step is crash_step and next(counter) >= after:
            raise _SimulatedCrashError

    return on_step
