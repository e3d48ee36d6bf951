"""Tests for the optimizations that keep loads and maintenance efficient on large tables, using scaled-down limits."""

from __future__ import annotations

import random
import re
import struct
from decimal import Decimal

import pytest
from pyspark.sql.types import DoubleType

from cellframe import CellTable, Receipt, folders, ingest
from cellframe.functions.text import as_text
from cellframe.operators.versions import scan_with_current_flag
from cellframe.plans import maintenance
from cellframe.storage import spreading, staging
from cellframe.storage.staging import WriteLayout, TooManyFilesError
from cellframe.storage.table import ChangeStep
from tests.comparing import rows
from tests.large_paths import large_paths
from tests.stopping import Stopped, stop_after_call, stop_at

INCREASING_KEYS_SQL = "SELECT concat('z', id) AS rowkey, id AS n FROM range(400)"


def file_names(table: CellTable) -> set[str]:
    return {path.rsplit("/", 1)[1] for path in table.versions().inputFiles()}


@pytest.fixture
def four_files(spark, new_table) -> CellTable:
    table = new_table()
    cells_df = spark.range(0, 40, numPartitions=4).selectExpr(
        "concat('a', 100 + id) AS rowkey",
        "'d' AS family",
        "'q' AS qualifier",
        "'v' AS value",
        "id AS ts",
    )
    table.append(cells_df, WriteLayout.AS_GIVEN)
    return table


def test_single_range_bulk_load_respects_file_limit_and_upsert_is_exempt(
    spark, new_table, monkeypatch
):
    monkeypatch.setattr(spreading, "MAX_TASK_BYTES", 2_000)
    monkeypatch.setattr(staging, "MAX_FILES_PER_RANGE_AND_FAMILY", 4)
    bulk_table, upsert_table = (
        new_table(split_points=("b", "c", "d", "e")) for _ in range(2)
    )
    ingest(spark, INCREASING_KEYS_SQL, bulk_table.name.name)
    ingest(spark, INCREASING_KEYS_SQL, upsert_table.name.name, use_api=True)
    assert len(file_names(bulk_table)) <= 4 < 10 < len(file_names(upsert_table))
    with pytest.raises(TooManyFilesError):
        ingest(spark, INCREASING_KEYS_SQL, bulk_table.name.name, partitions=8)


def test_load_prints_source_preview_and_accepts_range_count(spark, new_name, capsys):
    name = new_name()
    report = ingest(spark, INCREASING_KEYS_SQL, name.name, ranges=8)
    count, mapping, header, *preview_lines = capsys.readouterr().err.splitlines()[-13:]
    assert (count, header) == (
        "source rows: 400",
        "'rowkey' | 'n'",
    ) and '"col": "n"' in mapping
    assert (
        preview_lines == [f"'z{row.n}' | '{row.n}'" for row in report.preview]
        and len(preview_lines) == 10
    )
    assert len(CellTable(spark, name).split_points) == 7


def test_delete_rewrites_only_the_file_containing_the_key(
    frame, four_files, either_size
):
    files_before = file_names(four_files)
    maintenance.delete_rows(four_files, frame([("a105",)], "rowkey STRING"))
    assert (
        len(files_before & file_names(four_files)) == 3
        and four_files.versions().count() == 39
    )
    partitions_after_delete = four_files.partitions()
    maintenance.delete_rows(four_files, frame([("a105",), ("a1055",)], "rowkey STRING"))
    assert four_files.partitions() == partitions_after_delete


@pytest.mark.parametrize("moves", [1, 3, 4])
def test_crash_during_file_moves_loses_no_data(spark, four_files, moves):
    expected = rows(four_files.versions())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        stop_after_call(patch, folders, "move", moves)
        maintenance.resplit(four_files, [])
    spark.catalog.refreshTable(str(four_files.name))
    assert rows(four_files.versions()) == expected
    four_files.recover()
    assert (four_files.split_points, rows(four_files.versions())) == ([], expected)


def test_merging_ranges_moves_files_and_sorts_only_split_files(new_table):
    table = new_table([(key, "d", "q", "v", 1) for key in "acegi"], ("b", "d", "f"))
    unsplit_files = {
        path.rsplit("/", 1)[1] for path in table.versions(range(3)).inputFiles()
    }
    with pytest.raises(Stopped):
        maintenance.resplit(table, ["d", "f", "h"], stop_at(ChangeStep.ATTACHED))
    table.recover()
    assert rows(table.versions(with_range=True).select("rowkey", "range_id")) == list(
        zip("acegi", (0, 0, 1, 2, 3))
    )
    assert unsplit_files < file_names(table)


def test_receipts_are_never_evicted(new_table):
    table = new_table()
    table._set_properties(receipts={f"stream {n}": 0 for n in range(5_000)})
    with table.change(Receipt("new")):
        pass
    assert [
        table.has_applied(Receipt(writer)) for writer in ("stream 0", "new", "other")
    ] == [True, True, False]


def test_doubles_round_trip_with_same_digit_count_as_python_repr(frame):
    rng = random.Random(1)
    samples = [
        struct.unpack("d", struct.pack("Q", rng.getrandbits(62) * 2))[0]
        for _ in range(10_000)
    ]
    values = [4.962261100849342e18, *(-(2.0**power) for power in range(-1000, 1024))]
    values += [value for value in samples if value < float("inf")] + [
        rng.uniform(1e16, 1e19) for _ in range(20_000)
    ]
    for value, text in (
        frame([(v,) for v in values], "x DOUBLE")
        .select("x", as_text("x", DoubleType()))
        .collect()
    ):
        digits, expected_digits = (
            len(Decimal(literal).normalize().as_tuple().digits)
            for literal in (text, repr(value))
        )
        assert (float(text), digits) == (value, expected_digits), text


def test_scan_with_current_flag_does_not_recompute_latest_versions(
    frame, spark, tmp_path
):
    frame([("hot", "d", "q", str(ts), ts) for ts in range(50)]).write.parquet(
        str(tmp_path / "stored")
    )
    with large_paths(spark):
        scanned_df = scan_with_current_flag(
            spark.read.parquet(str(tmp_path / "stored")), 0, 99
        )
        plan = scanned_df._jdf.queryExecution().optimizedPlan().toString()
    # One scan for the hot keys, which are not shuffled, and one for all other keys.
    assert (
        len(re.findall(r"Relation \[rowkey#\d+,family#\d+,qualifier#\d+,value#", plan))
        == 2
    )
