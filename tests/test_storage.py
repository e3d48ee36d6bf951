from __future__ import annotations

from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellframe import folders
from cellframe.model import TableName
from cellframe.scratch import materialize
from cellframe.storage.staging import WriteLayout, StagingFolder, TooManyFilesError
from cellframe.storage.table import CellTable, Receipt, ChangeStep
from tests.comparing import arrow_to_tuples, rows
from tests.large_paths import large_paths
from tests.stopping import Stopped, stop_after_call, stop_at

OLD_CELLS = [("a", "d", "q", "old", 1), ("z", "d", "q", "old", 1)]
NEW_CELLS = [("b", "d", "q", "new", 2), ("y", "d", "q", "new", 2)]


def local(location: str) -> Path:
    return Path(urlparse(location).path)


def test_table_name_parsing_and_validation():
    assert (
        TableName.parse("ns:t", "other")
        == TableName.parse("ns.t")
        == TableName.parse("t", "ns")
    )
    for name in ("", "a b", "ns:", "a:b:c", "t`; DROP TABLE x"):
        with pytest.raises(ValueError):
            TableName.parse(name)


def test_split_points_round_trip_and_survive_truncate(spark, new_table):
    split_points = ["", "a curl", "it's a \\ token ${x}", "\U0001f600"]
    table = new_table(OLD_CELLS, split_points[::-1])
    table.truncate()
    assert CellTable.create(spark, table.name, ["other"]).split_points == split_points
    assert rows(table.versions()) == []
    assert not list(local(table.location).rglob("*.parquet"))


def test_create_rejects_existing_non_cell_table(spark, new_name):
    name = new_name()
    spark.sql(f"CREATE TABLE {name} (x INT) USING parquet")
    with pytest.raises(ValueError, match="not a cell table"):
        CellTable.create(spark, name)


def test_table_location_supports_special_characters(spark, frame, new_name, tmp_path):
    namespace = new_name().name
    location = tmp_path / "it's 100% é=x"
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION :location", {"location": str(location)}
    )
    table = CellTable.create(spark, TableName(namespace, "t"), ["m"])
    table.append(frame(OLD_CELLS))
    assert rows(table.versions()) == OLD_CELLS
    assert list(tmp_path.iterdir()) == [location]


def test_append_preserves_existing_files(frame, new_table):
    table = new_table(OLD_CELLS)
    files_before = set(local(table.location).rglob("*.parquet"))
    table.append(frame(NEW_CELLS))
    assert files_before < set(local(table.location).rglob("*.parquet"))
    assert rows(table.versions([0])) == [OLD_CELLS[0], NEW_CELLS[0]]


def test_scan_returns_half_open_key_range(new_table):
    keys = ["", "a", "f", "g", "m", "n", "z"]
    table = new_table([(key, "d", "q", "", 1) for key in keys], ["f", "m"])
    for start, stop in [
        ("", None),
        ("f", "m"),
        ("a", "g"),
        ("g", "n"),
        ("m", None),
        ("n", "a"),
        ("", ""),
    ]:
        expected = [
            (key,) for key in keys if start <= key and (stop is None or key < stop)
        ]
        assert rows(table.scan(start, stop).select("rowkey")) == expected


def test_append_with_receipt_is_idempotent(frame, new_table):
    table = new_table()
    for receipt in (Receipt("a", 1), Receipt("a", 1), Receipt("a", 0), Receipt("b", 0)):
        table.append(frame(NEW_CELLS[:1]), receipt=receipt)
    assert rows(table.versions()) == NEW_CELLS[:1] * 2


def test_change_rolls_back_and_cleans_up_on_error(frame, new_table, tmp_path):
    table = new_table(OLD_CELLS)
    with pytest.raises(Stopped), table.change(staging_dir=str(tmp_path)) as change:
        change.clear()
        change.add(frame(NEW_CELLS))
        raise Stopped
    table.recover()
    assert rows(table.versions()) == OLD_CELLS
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("stop", [*ChangeStep, "first move"])
def test_next_writer_completes_interrupted_change_without_data_loss(
    spark, frame, new_table, monkeypatch, stop
):
    table = new_table(OLD_CELLS)
    if stop == "first move":
        stop_after_call(monkeypatch, folders, "move")
    with pytest.raises(Stopped), table.change(
        Receipt("job"), on_step=stop_at(stop)
    ) as change:
        change.replace([1], frame(NEW_CELLS[1:]))
        change.add(frame(NEW_CELLS[:1]))
    assert rows(table.versions()) in (
        OLD_CELLS,
        sorted(OLD_CELLS + NEW_CELLS),
        [OLD_CELLS[0], *NEW_CELLS],
    )

    reopened = CellTable(spark, table.name)
    assert reopened.has_applied(Receipt("job"))
    assert rows(reopened.versions()) == [OLD_CELLS[0], *NEW_CELLS]


@pytest.mark.parametrize("lost", ["the folder", "one file"])
def test_change_with_missing_staged_files_is_discarded(
    frame, new_table, tmp_path, lost
):
    table = new_table(OLD_CELLS)
    with pytest.raises(Stopped), table.change(
        Receipt("job"), str(tmp_path), stop_at(ChangeStep.STAGED)
    ) as change:
        change.clear()
        staging = change.add(frame(NEW_CELLS))
    if lost == "the folder":
        staging.remove()
    else:
        next(tmp_path.rglob("*.parquet")).unlink()
    assert not table.has_applied(Receipt("job"))
    assert rows(table.versions()) == OLD_CELLS


def test_append_casts_to_table_schema_and_rejects_nulls(frame, new_table):
    table = new_table()
    schema = "rowkey INT, family STRING, qualifier STRING, value DOUBLE, ts INT"
    table.append(frame([(1, "d", "q", 0.5, 2)], schema))
    with pytest.raises(Exception, match="the value of a cell must not be null"):
        table.append(frame([(1, "d", "q", None, 2)], schema))
    assert rows(table.versions()) == [("1", "d", "q", "0.5", 2)]


def test_move_resumes_partially_moved_directory(spark, tmp_path):
    for name in ("from/a/1", "from/a/2", "from/b/3", "to/a/1"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name[-1])
    folders.move(spark, str(tmp_path / "from"), str(tmp_path / "to"))
    assert sorted(path.read_text() for path in (tmp_path / "to").glob("*/[0-9]")) == [
        "1",
        "2",
        "3",
    ]


def test_staging_overwrites_only_its_own_directory(spark, frame, tmp_path):
    other_staging = StagingFolder(spark, str(tmp_path))
    other_staging.stage(frame(OLD_CELLS), ["m"])
    staging = StagingFolder(spark, str(tmp_path))
    staging.stage(frame(OLD_CELLS), ["m"])
    staging.stage(frame(NEW_CELLS[:1]), ["m"])
    assert rows(staging.cells()) == [(*NEW_CELLS[0], 0)]
    assert rows(other_staging.cells().drop("range_id")) == OLD_CELLS


@pytest.mark.parametrize("split_points", [[], ["3", "6"]])
@pytest.mark.parametrize("layout", WriteLayout)
def test_staged_files_are_sorted_compressed_and_range_partitioned(
    spark, tmp_path, layout, split_points
):
    cells_df = spark.range(3000, numPartitions=3).selectExpr(
        "STRING(id * 7919 % 1000) AS rowkey",
        "'d' AS family",
        "STRING(id % 11) AS qualifier",
        "'' AS value",
        "id AS ts",
    )
    staging = StagingFolder(spark, str(tmp_path))
    with large_paths(spark):
        staging.stage(
            cells_df.withColumn("slice_id", F.col("ts") % 2), split_points, layout
        )
    file_bounds = []
    for path in local(staging.path).glob("range_id=*/slice_id=*/*.parquet"):
        cell_keys = [cell[:3] for cell in arrow_to_tuples(pq.ParquetFile(path).read())]
        assert cell_keys == sorted(cell_keys)
        assert (
            pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "SNAPPY"
        )
        assert {
            f"range_id={sum(p <= key for p in split_points)}" for key, _, _ in cell_keys
        } == {path.parts[-3]}
        file_bounds.append((cell_keys[0], cell_keys[-1]))
    assert len(file_bounds) == staging.files_per_range.total() > 1
    if layout is WriteLayout.BY_CELL:
        assert all(
            previous[1] <= current[0]
            for previous, current in pairwise(sorted(file_bounds))
        )


def test_duplicate_cells_are_written_by_multiple_tasks(spark, tmp_path):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "'k' AS rowkey", "'d' AS family", "'q' AS qualifier", "'v' AS value", "1L AS ts"
    )
    staging = StagingFolder(spark, str(tmp_path))
    with large_paths(spark):
        staging.stage(duplicates_df, [])
    assert staging.files_per_range[0] >= 3


def test_file_limit_applies_per_range_and_family(spark, tmp_path):
    cells_df = spark.range(4, numPartitions=4).selectExpr(
        "'k' AS rowkey",
        "IF(id = 0, 'e', 'd') AS family",
        "'q' AS qualifier",
        "'' AS value",
        "id AS ts",
    )
    staging = StagingFolder(spark, str(tmp_path))
    staging.stage(cells_df, [], WriteLayout.AS_GIVEN)
    staging.check_file_limit(3)
    with pytest.raises(TooManyFilesError, match="family 'd' has 3 staged files"):
        staging.check_file_limit(2)


def test_materialize_collects_metrics_uses_shared_dir_and_cleans_up(spark, frame):
    with materialize(
        frame([("k", "d", "q", "é" * 5000, 7)] * 2), newest=F.max("ts")
    ) as materialized:
        assert (materialized.count, materialized.measures) == (2, {"newest": 7})
        assert 20_000 < materialized.size < 21_000
        assert local(materialized.folder.path).parent == local(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not local(materialized.folder.path).exists()


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
