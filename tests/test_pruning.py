"""Tests that the cost of deletes and purges scales with the affected data rather than table size."""

from __future__ import annotations

import random

import pytest

from cellframe import CellTable, folders
from cellframe.plans import maintenance
from cellframe.plans.row_keys import RowKeys
from cellframe.storage import partitions
from cellframe.storage import table as table_module
from cellframe.storage.partitions import Partition, key_mark, prune_partitions
from cellframe.storage.staging import WriteLayout
from cellframe.storage.table import ChangeStep
from tests.comparing import rows
from tests.stopping import Stopped, stop_at
from tests.test_plans import plan
from tests.test_storage import local


@pytest.fixture
def sliced(spark, new_table):
    """Return a factory for tables with N ten-key files in one range, with ascending keys (from a1000) and timestamps."""

    def create_table(num_files: int) -> CellTable:
        table = new_table()
        select_exprs = (
            "concat('a', 1000 + id, '|') rowkey",
            "'d' family",
            "'q' qualifier",
            "'v' value",
            "id ts",
        )
        table.append(
            spark.range(0, 10 * num_files, numPartitions=num_files).selectExpr(
                *select_exprs
            ),
            WriteLayout.AS_GIVEN,
        )
        return table

    return create_table


@pytest.mark.parametrize(("files", "by"), [(4, "key"), (40, "key"), (8, "prefix")])
def test_single_row_delete_reads_one_file_and_moves_one_directory(
    frame, sliced, monkeypatch, files, by
):
    table = sliced(files)
    move_calls = []
    original_move = folders.move
    (target_partition,) = (
        partition
        for partition in table.partitions()
        if partition.min_key == key_mark("a1020|")
    )
    other_files = {
        local(path)
        for path in table.versions().inputFiles()
        if target_partition.path not in path
    }
    original_contents = {path: path.read_bytes() for path in other_files}
    for path in other_files:
        path.write_bytes(b"corrupted on purpose, so that reading this file fails")
    monkeypatch.setattr(
        folders, "move", lambda *args: move_calls.append(original_move(*args))
    )
    if by == "key":
        maintenance.delete_rows(
            table, frame([("a1025|",), ("a1009|between two files",)], "rowkey STRING")
        )
    else:
        maintenance.delete_by_prefix(
            table, frame([("a1025|",)], "prefix STRING"), fields=1
        )
    assert (
        len(move_calls) == 1
        and len(other_files) == files - 1
        and all(path.exists() for path in other_files)
    )
    for path in other_files:
        path.write_bytes(original_contents[path])
    assert rows(table.versions().select("ts")) == [
        (ts,) for ts in range(10 * files) if ts != 25
    ]


@pytest.mark.parametrize("stop", [ChangeStep.STAGED, ChangeStep.ATTACHED])
def test_interrupted_delete_preserves_data_and_partition_load_ids(
    frame, sliced, monkeypatch, stop
):
    monkeypatch.setattr(table_module, "PARTITIONS_PER_STATEMENT", 1)
    table = sliced(4)
    initial_partitions = table.partitions()
    expected = rows(table.versions().filter("ts > 10"))
    with pytest.raises(Stopped):
        maintenance.delete_rows(
            table, table.versions().filter("ts <= 10"), stop_at(stop)
        )
    assert set(expected) < set(rows(table.versions()))
    table.recover()
    assert rows(table.versions()) == expected
    assert [
        partition._replace(folder=partition.load_id) for partition in table.partitions()
    ] == initial_partitions[1:]


@pytest.mark.parametrize("as_prefix", [False, True])
def test_pruning_by_key_bounds_matches_brute_force(frame, monkeypatch, as_prefix):
    rng = random.Random(3)
    all_keys = [
        "".join(rng.choices("a\0é\U0001f600", k=rng.randint(3, 6))) for _ in range(300)
    ] + ["", "z" * 70]
    all_keys.sort()
    key_bounds = [
        (all_keys[start], all_keys[min(start + rng.randrange(4), 301)])
        for start in range(0, 302, 7)
    ]
    all_partitions = [
        Partition("load", 0, n, "load", *map(key_mark, bounds))
        for n, bounds in enumerate(key_bounds)
    ]
    keys = [*rng.sample(all_keys[1:], 25), "z" * 70]

    def may_contain(bounds, key):
        return bounds[0] <= key <= bounds[1] or (
            as_prefix and bounds[0].startswith(key)
        )

    expected = [
        partition
        for partition, bounds in zip(all_partitions, key_bounds)
        if any(may_contain(bounds, key) for key in keys)
    ]
    keys_df = frame([(key,) for key in (*keys, None)], "key STRING")
    assert prune_partitions(
        all_partitions, keys_df, "key", as_prefix
    ) == expected and 3 < len(expected) < len(all_partitions)
    monkeypatch.setattr(partitions, "BOUNDS_PER_SEARCH", 20)
    assert set(prune_partitions(all_partitions, keys_df, "key", as_prefix)) >= set(
        expected
    )


def test_key_bounds_are_pushed_down_to_parquet(frame, sliced):
    versions_df = RowKeys(
        sliced(1), frame([("a1003|",), ("a1005|",)], "rowkey STRING")
    ).versions()
    assert "GreaterThanOrEqual(rowkey,a1003|), LessThanOrEqual(rowkey,a1005|)" in plan(
        versions_df
    )


def test_purge_evaluates_only_rows_with_versions_before_cutoff(
    frame, sliced, monkeypatch, either_size
):
    table = sliced(4)
    evaluated_timestamps = []
    original_expired_rows = maintenance.expired_rows
    table.append(frame([("a1001|", "d", "q", "refreshed", 99)]))

    def spy_expired_rows(versions_df, cutoff):
        evaluated_timestamps.append(
            sorted(ts for (ts,) in rows(versions_df.select("ts")))
        )
        return original_expired_rows(versions_df, cutoff)

    monkeypatch.setattr(maintenance, "expired_rows", spy_expired_rows)
    assert (maintenance.purge(table, 0), evaluated_timestamps) == (0, [])
    assert (maintenance.purge(table, 3), evaluated_timestamps) == (2, [[0, 1, 2, 99]])
    assert rows(table.versions().select("ts")) == [
        (ts,) for ts in (1, *range(3, 40), 99)
    ]
