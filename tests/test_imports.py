"""Tests for cell file imports and for write task sizing across all table changes."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellframe.model import CELL_COLUMNS
from cellframe.plans import imports, maintenance
from cellframe.plans.imports import import_cell_files
from cellframe.scratch import row_size
from cellframe.storage import spreading, staging
from cellframe.storage.staging import TooManyFilesError
from tests.comparing import arrow_to_tuples, rows
from tests.large_paths import session_settings
from tests.test_storage import local


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes a Parquet file with one cell per key and returns all cells written so far."""
    written_cells = []

    def write_cell_file(name, keys, family="d", **options):
        cells = [(key, family, "q", name, 7) for key in keys]
        pq.write_table(
            pa.table(list(map(list, zip(*cells))), names=CELL_COLUMNS),
            tmp_path / name,
            **options,
        )
        written_cells.extend(cells)
        return sorted(written_cells)

    return write_cell_file


def files_per_range(table):
    return Counter(
        int(path.split("range_id=")[1].split("/")[0])
        for path in table.versions().inputFiles()
    )


def test_import_splits_only_files_spanning_ranges_and_avoids_shuffle(
    new_table, deliver, tmp_path, monkeypatch
):
    table = new_table(split_points=["f", "m"])
    deliver("inside", "abe")
    deliver("overlapping", "dc")
    cells = deliver("crossing", "efgz", family="e")
    monkeypatch.delattr(staging, "spread")
    report = import_cell_files(table, str(tmp_path), load_id="delivery")
    assert rows(
        report.files.withColumn("file", F.substring_index("file", "/", -1))
    ) == [
        ("crossing", 4, "e", "z", 0, 2, True),
        ("inside", 3, "a", "e", 0, 0, False),
        ("overlapping", 2, "c", "d", 0, 0, False),
    ]
    stored_files = (
        arrow_to_tuples(pq.ParquetFile(local(path)).read())
        for path in table.versions().inputFiles()
    )
    assert sorted("".join(cell[0] for cell in file) for file in stored_files) == [
        "abe",
        "cd",
        "e",
        "fg",
        "z",
    ]
    assert import_cell_files(table, str(tmp_path), load_id="delivery") is None
    assert rows(table.versions()) == cells and len(list(tmp_path.iterdir())) == 3


def test_import_merges_excess_fragments_in_a_range_but_not_unsplit_files(
    new_table, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(imports, "CUT_PIECES_PER_RANGE", 2)
    table = new_table(split_points=["f", "m"])
    for name, keys in (("1", "ag"), ("2", "bh"), ("3", "iz"), ("inside", "gk")):
        cells = deliver(name, keys)
    assert import_cell_files(table, str(tmp_path)).merged_ranges == [1]
    assert (rows(table.versions()), files_per_range(table)) == (
        cells,
        {0: 2, 1: 2, 2: 1},
    )


def test_import_is_rejected_only_when_source_files_exceed_limit(
    spark, new_table, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_FILES_PER_RANGE_AND_FAMILY", 2)
    monkeypatch.setattr(spreading, "MAX_TASK_BYTES", 2_000)
    table = new_table()
    deliver("large", [f"a{n:03}" for n in range(300)], row_group_size=25)
    deliver("other family", "a", family="e")
    cells = deliver("small", "b")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.shuffle.partitions": "12",
        },
    ):
        import_cell_files(table, str(tmp_path))
    assert rows(table.versions()) == cells and files_per_range(table)[0] <= 2
    deliver("one too many", "c")
    with pytest.raises(TooManyFilesError, match="family 'd' has 3"):
        import_cell_files(table, str(tmp_path))
    assert rows(table.versions()) == cells


def test_write_tasks_are_sized_by_range_bytes_regardless_of_shuffle_partitions(
    spark, new_table, monkeypatch
):
    monkeypatch.setattr(spreading, "MAX_TASK_BYTES", 200_000)
    # Both ranges have the same cell count, but one has large values and a third of its cells share a hot key.
    key_expr = "CASE WHEN id % 2 = 0 THEN concat('a', id) WHEN id % 3 = 0 THEN 'z5' ELSE concat('z', id) END AS rowkey"
    exprs = (
        key_expr,
        "'d' family",
        "STRING(id) qualifier",
        "repeat('v', INT(id % 2) * 1400) value",
        "id ts",
    )
    cells_df = spark.range(2000, numPartitions=2).selectExpr(*exprs)
    table = new_table()
    writers = (
        lambda: table.append(cells_df),
        lambda: maintenance.compact(table),
        lambda: maintenance.resplit(table, "mn"),
    )
    for write in writers:
        with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            write()
        sizes_df = (
            spark.table(str(table.name))
            .groupBy("range_id", "_metadata.file_path")
            .agg(F.sum(row_size(cells_df)))
        )
        (_, _, small_range_bytes), *other_files = rows(sizes_df)
        assert small_range_bytes < 200_000 and 6 <= len(other_files) <= 10
        assert all(
            range_id > 0 and 100_000 < size < 300_000
            for range_id, _, size in other_files
        )
    assert rows(table.versions()) == rows(cells_df)
