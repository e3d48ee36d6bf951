"""Table maintenance: deletes, retention, restores, compaction, resplitting and rekeying.

Each operation is applied as a single table change and rewrites only the affected partitions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe import folders
from cellframe.functions.keys import key_prefix
from cellframe.functions.quoting import text_literal
from cellframe.functions.times import is_expired
from cellframe.model import CELL_KEY, CELL_COLUMNS, CELL_SCHEMA
from cellframe.operators.key_graphs import resolve_key_changes
from cellframe.operators.profiles import range_checksums
from cellframe.operators.retention import columns_lost, expired_rows
from cellframe.operators.skew import join_unique
from cellframe.operators.versions import latest_versions
from cellframe.plans.row_keys import RowKeys
from cellframe.scratch import materialize
from cellframe.sources.local import create_report_df
from cellframe.storage.partitions import Partition, prune_partitions
from cellframe.storage.staging import WriteLayout
from cellframe.storage.table import CellTable, StepListener, TableChange


def delete_rows(
    table: CellTable, keys: DataFrame, on_step: StepListener | None = None
) -> None:
    """Delete all cell versions for each ``rowkey`` in ``keys``."""
    with table.change(on_step=on_step) as change:
        stage_delete_matching(
            change, keys.selectExpr("STRING(rowkey) AS rowkey").dropna().distinct()
        )


def delete_by_prefix(table: CellTable, prefixes: DataFrame, fields: int) -> DataFrame:
    """Delete the rows matching each distinct ``prefix`` (the first ``fields`` fields of a key, including their
    separators). Return the prefixes with ``rows_deleted`` and ``cells_deleted`` counts.
    """
    targets = materialize(prefixes)
    with table.change() as change:
        candidates_df = table.versions_in(
            prune_partitions(table.partitions(), targets.rows, "prefix", as_prefix=True)
        )
        prefixed_df = candidates_df.select("rowkey", key_prefix(fields).alias("prefix"))
        matched_df = join_unique(
            prefixed_df, targets.rows, ["prefix"], "left_semi", targets.size
        )
        delete_keys = RowKeys(table, matched_df.groupBy("prefix", "rowkey").count())
        delete_keys.stage_removal(change)
    counts_df = delete_keys.rows.groupBy("prefix").agg(
        F.count("*").alias("rows_deleted"), F.sum("count").alias("cells_deleted")
    )
    return targets.rows.join(counts_df, "prefix", "left").fillna(
        0, ["rows_deleted", "cells_deleted"]
    )


def purge(table: CellTable, cutoff: int) -> int:
    """Delete every row with a current cell older than ``cutoff`` and return the number of rows deleted."""
    with table.change() as change:
        return stage_purge(change, cutoff)


def purge_to_archive(
    table: CellTable,
    cutoff: int,
    archive: str,
    archived_on: date,
    on_step: StepListener | None = None,
) -> int:
    """Like :func:`purge`, but first write all versions of the expired rows to ``archive``.

    The archive files are part of the same table change, so an interruption or retry cannot lose or duplicate rows.
    """
    with table.change(on_step=on_step) as change, _expired_keys(
        table, cutoff
    ) as expired_keys:
        if expired_keys.count:
            change.set_aside(
                expired_keys.versions(),
                f"{archive}/archived_on={archived_on.isoformat()}",
            )
            expired_keys.stage_removal(change)
    return expired_keys.count


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Return archived versions with their ``archived_on`` date, or an empty DataFrame if there is no archive."""
    schema = f"{CELL_SCHEMA}, archived_on DATE"
    if not folders.exists(spark, archive):
        return create_report_df(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(archive).select(*CELL_COLUMNS, "archived_on")
    )


def expire_cells(table: CellTable, cutoff: int) -> DataFrame:
    """Delete only the versions older than ``cutoff``. Return ``columns_lost`` for each affected row."""
    with table.change() as change, _keys_with_old_versions(
        table, cutoff
    ) as affected_keys:
        lost_columns = materialize(columns_lost(affected_keys.versions(), cutoff))
        _stage_delete_where(change, affected_keys.candidates, is_expired(cutoff))
    return lost_columns.rows


def restore(table: CellTable, restore_ts: int) -> DataFrame:
    """Delete versions written at or after ``restore_ts``. Return ``versions_undone`` for each affected cell."""
    with table.change() as change:
        newer_df = table.versions().filter(F.col("ts") >= restore_ts)
        reverted = RowKeys(
            table,
            newer_df.groupBy(*CELL_KEY).agg(
                F.count_distinct("ts").alias("versions_undone")
            ),
            CELL_KEY,
        )
        _stage_delete_where(change, reverted.candidates, F.col("ts") >= restore_ts)
    return reverted.rows


def compact(
    table: CellTable,
    keep: int = 1,
    ranges: Iterable[int] | None = None,
    on_step: StepListener | None = None,
) -> None:
    """Rewrite ``ranges`` (all by default) as a single sorted run, retaining each cell's latest ``keep`` versions."""
    if keep < 1:
        raise ValueError(f"compaction must keep at least one version, got {keep}")
    ranges = None if ranges is None else list(ranges)
    with table.change(on_step=on_step) as change:
        change.clear(ranges)
        with materialize(
            latest_versions(table.versions(ranges), keep).select(*CELL_COLUMNS)
        ) as retained:
            change.add(retained)


def fragmented_ranges(table: CellTable, max_loads: int) -> list[int]:
    """Return the ranges with cells from more than ``max_loads`` loads, which benefit most from :func:`compact`."""
    load_counts = Counter(
        range_id
        for _, range_id in {(p.load_id, p.range_id) for p in table.partitions()}
    )
    return sorted(
        range_id for range_id, count in load_counts.items() if count > max_loads
    )


def undo_load(table: CellTable, partitions: Iterable[Partition]) -> None:
    """Roll back a load by dropping its partitions, without reading any cells or affecting later loads.

    Data removed by a truncate or purge is not recovered. Once a rewrite has merged the load with others, only
    :func:`restore` can undo it.
    """
    with table.change() as change:
        partitions = set(partitions)
        if rewritten := partitions.difference(table.partitions()):
            raise ValueError(
                f"the ranges {sorted({p.range_id for p in rewritten})} were rewritten since that load"
            )
        change.drop(partitions)


def rename_columns(
    table: CellTable, names: Mapping[tuple[str, str], tuple[str, str]]
) -> None:
    """Rename ``(family, qualifier)`` pairs across all versions. If cells collide, the latest version is current."""
    if not names:
        return

    def to_struct_sql(family: str, qualifier: str) -> str:
        return f"struct({text_literal(family)} AS family, {text_literal(qualifier)} AS qualifier)"

    when_clauses = " ".join(
        f"WHEN {to_struct_sql(*old)} THEN {to_struct_sql(*new)}"
        for old, new in names.items()
    )
    renamed_col = F.expr(f"CASE struct(family, qualifier) {when_clauses} END")

    def rename(cells: DataFrame) -> DataFrame:
        renamed_df = cells.withColumn(
            "column", F.coalesce(renamed_col, F.struct("family", "qualifier"))
        )
        return renamed_df.select("rowkey", "column.*", "value", "ts", "slice_id")

    with table.change() as change:
        affected = table.partitions_holding(
            lambda cells: cells.filter(renamed_col.isNotNull()), table.partitions()
        )
        change.rewrite(affected, rename)


def repair_replica(primary: CellTable, replica: CellTable) -> list[int]:
    """Resync the replica ranges whose checksums differ from the primary, and return their ids."""
    with replica.change() as change:
        expected_df, actual_df = (
            range_checksums(table.versions(), replica.split_points)
            for table in (primary, replica)
        )
        mismatched_ranges = sorted(
            row.range_id for row in expected_df.subtract(actual_df).collect()
        )
        if primary.split_points == replica.split_points:
            change.replace(
                mismatched_ranges,
                primary.versions(mismatched_ranges),
                WriteLayout.AS_GIVEN,
            )
        else:
            change.replace(
                mismatched_ranges,
                primary.versions().filter(replica.range_of().isin(mismatched_ranges)),
            )
    return mismatched_ranges


def resplit(
    table: CellTable, split_points: Iterable[str], on_step: StepListener | None = None
) -> None:
    """Repartition the table by new split points without modifying any cells.

    Only ranges divided by a new split point are re-sorted. Files in other ranges are moved as is, so merging
    adjacent ranges does not read any cells.
    """
    with table.change(on_step=on_step) as change:
        old = table.split_points
        new = sorted(set(split_points))
        ranges_to_split = {
            bisect_right(old, point) for point in set(new).difference(old)
        }
        change.resplit(new)
        if ranges_to_split:
            change.add(table.versions(ranges_to_split))
        for partition in table.partitions():
            if partition.range_id not in ranges_to_split:
                change.carry(
                    partition,
                    (
                        bisect_right(new, old[partition.range_id - 1])
                        if partition.range_id
                        else 0
                    ),
                )


def rekey(table: CellTable, key_changes: DataFrame) -> None:
    """Move each row to the final key in its chain of key changes, merging colliding rows cell by cell.

    Rows whose chain does not terminate keep their current key.
    """
    resolved_df = (
        resolve_key_changes(key_changes)
        .filter("NOT endless")
        .selectExpr("old_key AS rowkey", "final_key")
    )
    with table.change() as change, RowKeys(table, resolved_df) as key_mapping:
        with materialize(
            key_mapping.versions("final_key").withColumn("rowkey", F.col("final_key"))
        ) as rekeyed:
            change.add(rekeyed)
        key_mapping.stage_removal(change)


def stage_purge(change: TableChange, cutoff: int) -> int:
    """Stage the deletion of expired rows and return their count."""
    with _expired_keys(change.table, cutoff) as expired_keys:
        expired_keys.stage_removal(change)
    return expired_keys.count


def stage_delete_matching(change: TableChange, deletes_df: DataFrame) -> int:
    """Stage the deletion of all versions matching ``deletes_df`` and return its row count.

    ``deletes_df`` must be distinct and contain ``rowkey``. Include ``family`` or ``qualifier`` to delete only part
    of a row.
    """
    with RowKeys(change.table, deletes_df, deletes_df.columns) as keys:
        keys.stage_removal(change)
    return keys.count


def stage_delete_until(change: TableChange, deletes_df: DataFrame) -> None:
    """Stage the deletion of versions up to and including ``deleted_until`` for each distinct ``rowkey``."""
    with RowKeys(change.table, deletes_df) as keys:
        keys.stage_removal(change, only=F.expr("ts <= deleted_until"))


def _keys_with_old_versions(table: CellTable, cutoff: int) -> RowKeys:
    """Return keys with a version older than ``cutoff``. Predicate pushdown skips newer Parquet row groups."""
    return RowKeys(
        table, table.versions().filter(is_expired(cutoff)).select("rowkey").distinct()
    )


def _expired_keys(table: CellTable, cutoff: int) -> RowKeys:
    """Return expired row keys. Only rows with an old version can expire, so only their current cells are resolved."""
    candidate_keys = _keys_with_old_versions(table, cutoff)
    if not candidate_keys.count:
        return candidate_keys
    with candidate_keys:
        return RowKeys(
            table, expired_rows(candidate_keys.versions(), cutoff).select("rowkey")
        )


def _stage_delete_where(
    change: TableChange, candidates: list[Partition], predicate: Column
) -> None:
    affected = change.table.partitions_holding(
        lambda cells: cells.filter(predicate), candidates
    )
    change.rewrite(affected, lambda cells: cells.filter(~predicate))
