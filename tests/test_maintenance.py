"""Tests for the table state after maintenance jobs, which the job reports alone do not show."""

from __future__ import annotations

from datetime import date

import pytest

from cellframe import CellTable, ColumnMapping, LoadSettings, run_load
from cellframe.functions.times import DAY_MS
from cellframe.plans import incremental, maintenance
from cellframe.plans.index import ValueIndex
from cellframe.storage.table import ChangeStep
from tests.comparing import rows
from tests.stopping import Stopped, stop_at

CUTOFF = 1704844800000
EXPIRED_CELLS = [
    ("edge_in", "d", "a", "", CUTOFF - 1),
    ("mixed", "d", "a", "", CUTOFF - DAY_MS),
    ("mixed", "e", "b", "", CUTOFF + 1000),
    ("old", "d", "a", "", 0),
    ("old", "d", "a", "", 0),
]
RETAINED_CELLS = [
    ("edge_out", "d", "a", "", CUTOFF),
    ("negative", "d", "a", "", -1),
    ("refreshed", "d", "a", "", CUTOFF - DAY_MS),
    ("refreshed", "d", "a", "", CUTOFF + 1000),
]


def test_purge_deletes_whole_rows_and_rewrites_only_affected_ranges(
    new_table, either_size
):
    table = new_table(EXPIRED_CELLS + RETAINED_CELLS, ["f", "n", "o", "p"])
    before = set(table.partitions())
    assert maintenance.purge(table, CUTOFF) == 3
    assert rows(table.versions()) == RETAINED_CELLS
    after = set(table.partitions())
    assert ({p.range_id for p in before & after}, {p.range_id for p in after}) == (
        {2, 4},
        {0, 2, 4},
    )
    assert maintenance.purge(table, CUTOFF) == 0
    assert set(table.partitions()) == after


@pytest.mark.parametrize("stop", ChangeStep)
def test_purged_versions_are_archived_exactly_once(
    spark, frame, new_table, tmp_path, stop
):
    table = new_table(EXPIRED_CELLS + RETAINED_CELLS)
    archive_path = str(tmp_path / "archive")
    archive_date = date(2024, 1, 10)
    with pytest.raises(Stopped):
        maintenance.purge_to_archive(
            table, CUTOFF, archive_path, archive_date, stop_at(stop)
        )
    archived_cells = rows(
        maintenance.read_archive(spark, archive_path).drop("archived_on")
    )
    assert set(archived_cells + rows(table.versions())) == set(
        EXPIRED_CELLS + RETAINED_CELLS
    )

    maintenance.purge_to_archive(table, CUTOFF, archive_path, archive_date)
    late_cell = ("very late", "d", "a", "", 5)
    table.append(frame([late_cell]))
    maintenance.purge_to_archive(table, CUTOFF, archive_path, archive_date)
    assert rows(maintenance.read_archive(spark, archive_path)) == [
        (*cell, archive_date) for cell in [*EXPIRED_CELLS, late_cell]
    ]
    assert rows(table.versions()) == RETAINED_CELLS


def test_expire_cells_and_restore_remove_only_matching_versions(new_table):
    table = new_table(EXPIRED_CELLS + RETAINED_CELLS)
    maintenance.expire_cells(table, CUTOFF)
    assert rows(table.versions()) == sorted(
        cell for cell in EXPIRED_CELLS + RETAINED_CELLS if not 0 <= cell[4] < CUTOFF
    )
    table = new_table(EXPIRED_CELLS + RETAINED_CELLS)
    maintenance.restore(table, CUTOFF)
    assert rows(table.versions()) == sorted(
        cell for cell in EXPIRED_CELLS + RETAINED_CELLS if cell[4] < CUTOFF
    )


@pytest.mark.parametrize("operation", ["delete", "restore", "rekey", "rename"])
def test_unaffected_loads_are_not_rewritten(frame, new_table, either_size, operation):
    initial_cells = [("a", "d", "q", "first", 1), ("z", "d", "q", "first", 1)]
    table = new_table(initial_cells)
    initial_partitions = set(table.partitions())
    table.append(frame([("b", "d", "r", "second", 9), ("c", "d", "q", "second", 2)]))
    updated_cells = []
    if operation == "delete":
        maintenance.delete_rows(table, frame([("b",)], "rowkey STRING"))
    elif operation == "restore":
        maintenance.restore(table, 9)
    elif operation == "rekey":
        maintenance.rekey(
            table,
            frame([(1, "b", "z")], "change_id INT, old_key STRING, new_key STRING"),
        )
        updated_cells = [("z", "d", "r", "second", 9)]
    else:
        maintenance.rename_columns(table, {("d", "r"): ("e", "s")})
        updated_cells = [("b", "e", "s", "second", 9)]
    assert rows(table.versions()) == sorted(
        [*initial_cells, ("c", "d", "q", "second", 2), *updated_cells]
    )
    assert initial_partitions < set(table.partitions())


def test_delete_by_prefix_treats_wildcards_as_literals(frame, new_table, either_size):
    table = new_table(
        [(key, "d", "q", "", 1) for key in ("a|%|1", "a|%|", "a|%", "a|b|1", "a|%b|1")]
    )
    maintenance.delete_by_prefix(
        table, frame([("a|%|",), ("a|_|",)], "prefix STRING"), fields=2
    )
    assert rows(table.versions().select("rowkey")) == [
        ("a|%",),
        ("a|%b|1",),
        ("a|b|1",),
    ]


@pytest.mark.parametrize("stop", ChangeStep)
def test_interrupted_compaction_preserves_current_values(new_table, stop):
    table = new_table(
        [("k", "d", "q", value, ts) for ts in range(5) for value in "ab"] * 2
    )
    with pytest.raises(Stopped):
        maintenance.compact(table, keep=2, on_step=stop_at(stop))
    assert rows(table.current()) == [("k", "d", "q", "b", 4)]
    maintenance.compact(table, keep=2)
    assert rows(table.versions()) == [("k", "d", "q", "b", 3), ("k", "d", "q", "b", 4)]


def test_resplit_persists_split_points_and_drops_old_ranges(spark, new_table):
    table = new_table(EXPIRED_CELLS + RETAINED_CELLS, ["a", "f", "n", "p"])
    maintenance.resplit(table, ["n"])
    reopened = CellTable(spark, table.name)
    assert reopened.split_points == ["n"]
    assert rows(reopened.versions(with_range=True)) == sorted(
        (*cell, cell[0] >= "n") for cell in EXPIRED_CELLS + RETAINED_CELLS
    )


def test_rekey_moves_all_versions_across_ranges(frame, new_table):
    table = new_table(
        [
            (key, "d", "q", str(ts), ts)
            for key, ts in [("a", 1), ("a", 3), ("b", 1), ("z", 2)]
        ]
    )
    maintenance.rekey(
        table,
        frame(
            [(1, "a", "y"), (2, "y", "z")],
            "change_id INT, old_key STRING, new_key STRING",
        ),
    )
    assert rows(
        table.versions(with_range=True).select("rowkey", "value", "range_id")
    ) == [
        ("b", "1", 0),
        ("z", "1", 1),
        ("z", "2", 1),
        ("z", "3", 1),
    ]


def test_upsert_changes_skips_unchanged_values(frame, new_table):
    existing_cells = [("k", "d", "a", "same", 1), ("k", "d", "b", "old", 1)]
    table = new_table(existing_cells)
    source_df = frame(
        [("k", "same", "new", "")], "rowkey STRING, a STRING, b STRING, c STRING"
    )
    incremental.upsert_changes(table, source_df, ColumnMapping(source_df.schema), ts=9)
    assert rows(table.versions()) == sorted(
        [*existing_cells, ("k", "d", "b", "new", 9), ("k", "d", "c", "", 9)]
    )


def test_sync_to_snapshot_is_idempotent(frame, new_table):
    table = new_table(
        [
            ("gone", "u", "x", "", 1),
            ("same", "d", "a", "1", 1),
            ("stamped ahead", "d", "a", "1", 99),
        ]
    )
    snapshot_df = frame(
        [("same", "1"), ("stamped ahead", "2"), ("new", None)],
        "rowkey STRING, a STRING",
    )
    mapping = ColumnMapping(snapshot_df.schema)
    incremental.sync_to_snapshot(table, snapshot_df, mapping, ts=9)
    assert rows(table.current().select("rowkey", "value", "ts")) == [
        ("new", "", 9),
        ("same", "1", 1),
        ("stamped ahead", "2", 100),
    ]
    assert {
        action
        for _, action in rows(
            incremental.sync_to_snapshot(table, snapshot_df, mapping, ts=10)
        )
    } == {"keep"}


def test_rejected_rows_are_quarantined_and_not_loaded(spark, frame, new_name):
    source_df = frame(
        [("a", "1", 1), ("a", None, 2), ("a|b", "1", 3), ("a|b", "1", 3)],
        "x STRING, y STRING, n INT",
    )
    settings = LoadSettings(new_name(), path="upsert")
    quarantine_table = new_name()
    for _ in range(2):
        incremental.load_with_quarantine(
            source_df, ["x", "y"], settings, quarantine_table
        )
    rejected_rows = rows(
        spark.table(str(quarantine_table))
        .filter(f"load_ts = {settings.ts}")
        .drop("load_ts")
    )
    assert rejected_rows == [
        ("a", None, 2, "null_field"),
        *[("a|b", "1", 3, "separator_in_field")] * 2,
    ]
    assert rows(
        CellTable(spark, settings.table).versions().select("rowkey").distinct()
    ) == [("a|1",)]


@pytest.mark.parametrize("stopped_in_between", [False, True])
def test_incremental_index_update_matches_full_rebuild(
    frame, new_table, new_name, monkeypatch, stopped_in_between
):
    # The phone numbers are synthetic. ('1|A', 'B') and ('1', 'A|B') collide on the same index key.
    existing_phones = {
        "B": "1|A",
        "A|B": "1",
        "same": "5",
        "emptied": "5",
        "ahead": "6",
        "blank": "",
    }
    incoming_phones = {
        "B": "2",
        "same": "5",
        "emptied": "",
        "ahead": "7",
        "blank": "8",
        "new": "5",
    }
    table = new_table(
        [
            (key, "d", "phone", phone, 99 if key == "ahead" else 1)
            for key, phone in existing_phones.items()
        ]
    )
    index = ValueIndex.build(table.versions(), new_name(), "d", "phone")
    updates_df = frame(
        [(key, "d", "phone", phone, 9) for key, phone in incoming_phones.items()]
    )
    if stopped_in_between:
        original_change = index.store.change
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(
                index.store,
                "change",
                lambda: original_change(on_step=stop_at(ChangeStep.ATTACHED)),
            )
            index.upsert(table, updates_df)
    index.upsert(table, updates_df)
    rebuilt_entries = rows(
        ValueIndex.build(table.versions(), new_name(), "d", "phone").entries()
    )
    assert rows(index.entries()) == rebuilt_entries
    assert ("1", "A|B", "1|A|B", 1) in rebuilt_entries and (
        "2",
        "B",
        "2|B",
        9,
    ) in rebuilt_entries


def test_only_fragmented_ranges_are_compacted(frame, new_table):
    table = new_table([("a", "d", "q", "", 1), ("z", "d", "q", "", 1)])
    table.append(frame([("z", "d", "q", "", 2)]))
    unaffected_partition = min(
        table.partitions(), key=lambda partition: partition.range_id
    )
    maintenance.compact(table, ranges=maintenance.fragmented_ranges(table, max_loads=1))
    assert unaffected_partition in table.partitions() and len(table.partitions()) == 2
    assert rows(table.versions().select("rowkey", "ts")) == [("a", 1), ("z", 2)]


def test_undo_load_preserves_earlier_and_later_loads(spark, frame, new_table):
    table = new_table(RETAINED_CELLS)
    later_cell = ("z", "d", "a", "later", 2**42)
    report = run_load(
        spark,
        "SELECT explode(array('edge_out', 'z')) AS rowkey, 'wrong' AS a",
        LoadSettings(table.name),
    )
    table.append(frame([later_cell]))
    maintenance.undo_load(table, report.partitions)
    assert rows(table.versions()) == [*RETAINED_CELLS, later_cell]


def test_undo_load_fails_after_partitions_are_rewritten(spark, new_table):
    table = new_table(RETAINED_CELLS)
    report = run_load(
        spark, "SELECT explode(array('a', 'z')) AS rowkey", LoadSettings(table.name)
    )
    maintenance.compact(table, keep=9, ranges=[1])
    with pytest.raises(ValueError, match=r"ranges \[1\] were rewritten"):
        maintenance.undo_load(table, report.partitions)
    assert table.versions().count() == len(RETAINED_CELLS) + 2


def test_rename_columns_supports_swapping_names(new_table):
    table = new_table(
        [("k", "d", "a", "1", 1), ("k", "e", "b", "2", 1), ("z", "d", "b", "3", 1)]
    )
    maintenance.rename_columns(table, {("d", "a"): ("e", "b"), ("e", "b"): ("d", "a")})
    assert rows(table.versions()) == [
        ("k", "d", "a", "2", 1),
        ("k", "e", "b", "1", 1),
        ("z", "d", "b", "3", 1),
    ]


@pytest.mark.parametrize("primary_points", [["m", "x"], ["c"]])
def test_repair_replica_rewrites_only_mismatched_ranges(new_table, primary_points):
    primary = new_table(
        [("a", "d", "q", "same", 1), ("p", "d", "q", "new", 2)], primary_points
    )
    replica = new_table(
        [("a", "d", "q", "same", 7), ("p", "d", "q", "old", 1), ("z", "d", "q", "", 1)],
        ["m", "x"],
    )
    assert maintenance.repair_replica(primary, replica) == [1, 2]
    assert rows(replica.versions(with_range=True)) == [
        ("a", "d", "q", "same", 7, 0),
        ("p", "d", "q", "new", 2, 1),
    ]
    assert maintenance.repair_replica(primary, replica) == []
