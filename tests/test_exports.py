from __future__ import annotations

import uuid
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cellframe import CellTable, ColumnMapping, folders
from cellframe.plans import maintenance
from cellframe.plans.backups import BackupFolder, BrokenBackupError
from cellframe.plans.unload import unload
from tests.comparing import rows
from tests.large_paths import large_paths
from tests.stopping import Stopped
from tests.test_storage import local

A = ("a", "d", "q", "1", 5)
B = ("b", "d", "q", "2", 5)
Z = ("z", "d", "q", "3", 5)
LATE_CELL = ("a", "d", "q", "stamped long before the first backup", 0)


def test_incremental_backups_store_only_changes_and_restore_each_state(
    spark, frame, new_table, new_name, tmp_path
):
    table = new_table([A, A, B, Z])
    backups = BackupFolder(spark, str(tmp_path))
    backups.back_up(table)
    maintenance.delete_rows(table, frame([B]))
    table.append(frame([A, LATE_CELL]))
    (unchanged_file,) = map(local, table.versions([1]).inputFiles())
    original_bytes = unchanged_file.read_bytes()
    unchanged_file.write_bytes(b"corrupted on purpose, so that reading this file fails")
    second_backup = backups.back_up(table)
    unchanged_file.write_bytes(original_bytes)
    assert (second_backup.added, second_backup.removed, rows(backups.changes(2))) == (
        1,
        1,
        [(*LATE_CELL, 1, 0), (*B, -1, 0)],
    )
    table.append(frame([B]))
    maintenance.resplit(table, ["b"])
    assert rows(backups.changes(backups.back_up(table).number)) == [(*B, 1, 1)]
    assert backups.back_up(table).files == 0
    spark.sql(f"DROP TABLE {table.name}")

    for backup_no, split_points, versions in [
        (1, ["m"], [A, B, Z]),
        (2, ["m"], [A, LATE_CELL, Z]),
        (4, ["b"], [A, LATE_CELL, B, Z]),
    ]:
        name = new_name()
        restored = BackupFolder(spark, str(tmp_path)).restore(backup_no, name)
        assert (restored.split_points, rows(restored.versions())) == (
            split_points,
            versions,
        )
    assert rows(backups.restore(4, name).versions()) == versions
    with pytest.raises(ValueError, match="exists already"):
        backups.restore(3, name)


def test_restore_rejects_incomplete_backup_or_missing_base(
    spark, frame, new_table, new_name, tmp_path, monkeypatch
):
    table = new_table([A])
    backups = BackupFolder(spark, str(tmp_path / "backups"))
    name = new_name()
    backups.back_up(table)
    table.append(frame([Z]))

    def simulate_crash(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(folders, "write_file", simulate_crash)
        backups.back_up(table)
    with pytest.raises(BrokenBackupError, match="2 is unfinished"):
        backups.restore(2, name)
    third_backup = backups.back_up(table)
    assert (third_backup.number, third_backup.base[0], third_backup.added) == (3, 1, 1)

    next(tmp_path.glob("backups/backup_no=1/changes/*/*.parquet")).unlink()
    with pytest.raises(BrokenBackupError, match="1 no longer has its 1 files"):
        backups.restore(3, name)
    (tmp_path / "backups" / "backup_no=1").rename(tmp_path / "elsewhere")
    with pytest.raises(BrokenBackupError, match="1 is missing"):
        backups.restore(3, name)
    assert not spark.catalog.tableExists(str(name))
    assert backups.back_up(table).base is None


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the total shuffle records written across all stages of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)


def test_backup_and_restore_shuffle_each_version_at_most_once(
    spark, frame, new_table, new_name, tmp_path
):
    cells = [
        (f"{prefix}{n:03}", "d", "q", str(ts), ts)
        for prefix in "az"
        for n in range(500)
        for ts in range(4)
    ]
    table = new_table(cells)
    backups = BackupFolder(spark, str(tmp_path))
    names = [new_name(), new_name()]
    assert count_shuffled_rows(spark, lambda: backups.back_up(table)) < 1.2 * 4000
    maintenance.delete_rows(table, frame(cells[::8]))
    assert count_shuffled_rows(spark, lambda: backups.back_up(table)) < 1.2 * (
        2000 + 4000
    )
    assert count_shuffled_rows(spark, lambda: backups.restore(1, names[0])) == 0
    assert count_shuffled_rows(spark, lambda: backups.restore(2, names[1])) < 1.2 * (
        4000 + 2000
    )
    assert [rows(CellTable(spark, name).versions()) for name in names] == [
        cells,
        rows(table.versions()),
    ]


def test_multi_task_backups_are_exact_and_range_partitioned_by_key(
    spark, frame, new_table, new_name, tmp_path
):
    cells = [(f"k{n:02}", "d", "q", "", n) for n in range(60)] + [
        ("hot", "d", "q", str(n), n % 3) for n in range(90)
    ]
    table = new_table(cells + cells[::2] + [A] * 200)
    backups = BackupFolder(spark, str(tmp_path))
    with large_paths(spark):
        assert backups.back_up(table).added == 151
        maintenance.delete_rows(table, frame(cells[:10]))
        table.append(frame([Z, Z, *cells[5:70]]))
        second_backup = backups.back_up(table)
        restored = [
            rows(backups.restore(backup_no, new_name()).versions())
            for backup_no in (1, 2)
        ]
    assert (second_backup.added, second_backup.removed) == (1, 5)
    assert restored == [sorted([A, *cells]), sorted([A, Z, *cells[5:]])]
    file_bounds_df = (
        backups.changes(1)
        .groupBy("_metadata.file_path")
        .agg(F.min("rowkey"), F.max("rowkey"))
    )
    bounds = sorted(row[1:] for row in file_bounds_df.collect())
    assert len(bounds) > 2 and all(
        prev[1] <= curr[0] for prev, curr in pairwise(bounds)
    )


def test_unload_queries_latest_typed_rows_and_overwrites_output(
    spark, new_table, new_name
):
    cells = [
        A,
        LATE_CELL,
        B,
        ("c", "d", "q", "no number", 1),
        ("d", "d", "other", "", 1),
        ("e", "u", "q", "9", 1),
    ]
    table, output = new_table(cells), new_name()
    mapping = ColumnMapping(DataType.fromDDL("id STRING, q INT"), key="id")
    unload(
        table,
        mapping,
        f"SELECT id, q + 1 AS n FROM {table.name.name} -- all rows",
        output,
    )
    assert rows(spark.table(str(output))) == [
        ("a", 2),
        ("b", 3),
        ("c", None),
        ("d", None),
    ]
    cte = f"WITH known AS (SELECT * FROM {table.name.name} WHERE q > 0)"
    unload(
        table,
        mapping,
        f"{cte} SELECT id, n + q AS n FROM known JOIN {output} USING (id);",
        output,
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        unload(
            table,
            mapping,
            f"SELECT id, INT(1 / (q - 1)) AS n FROM {table.name.name}",
            output,
        )
    with pytest.raises(ValueError):
        unload(table, mapping, f"SELECT * FROM {table.name}", table.name)
    assert (rows(spark.table(str(output))), rows(table.versions())) == (
        [("a", 3), ("b", 5)],
        cells,
    )
