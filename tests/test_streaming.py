"""Streaming tests. Recovery cases fail a query between the sink write and the checkpoint commit, then restart it."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cellframe import CellTable, ColumnMapping, LoadSettings
from cellframe.model import CELL_SCHEMA
from cellframe.sources.csv_files import FILE_COLUMN
from cellframe.storage.batch_table import BatchTable
from cellframe.streaming import batches, feeds, loads, monitors
from cellframe.streaming.runner import catch_up
from tests.comparing import rows
from tests.stopping import stop_after_call


class LandingFolder:
    """A Parquet landing directory with a helper to append rows and a stream that reads them."""

    def __init__(self, spark, frame, folder, schema):
        folder.mkdir()
        self.add = lambda *records: frame(list(records), schema).write.parquet(
            str(folder), mode="append"
        )
        self.stream = spark.readStream.schema(schema).parquet(str(folder))


@pytest.fixture
def landing(spark, frame, tmp_path):
    return lambda schema=CELL_SCHEMA, name="landing": LandingFolder(
        spark, frame, tmp_path / name, schema
    )


@pytest.fixture
def run(spark, tmp_path):
    """Process all available input. With ``stop_after``, fail right after the given method call, then restart."""

    def run_stream(
        writer, stop_after: tuple | None = None, settings: dict | None = None
    ):
        if stop_after:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                stop_after_call(patch, *stop_after)
                catch_up(spark, writer, str(tmp_path / "checkpoint"), settings)
        return catch_up(spark, writer, str(tmp_path / "checkpoint"), settings)

    return run_stream


@pytest.fixture
def batch_table(spark, new_name):
    return lambda *table_args: BatchTable(spark, new_name(), *table_args)


@pytest.fixture
def capture(landing, batch_table, tmp_path):
    """Return the landing directory, change table and stream writer of a change data capture (CDC) pipeline."""
    updates = landing(feeds.UPDATE_SCHEMA)
    changes = batch_table(feeds.CHANGE_SCHEMA, "run_id")
    inbox = batch_table(feeds.UPDATE_SCHEMA)
    return (
        updates,
        changes,
        feeds.capture_changes(updates.stream, inbox, changes, str(tmp_path / "state")),
    )


PUBLISHED = (CellTable, "_publish")
BATCH_WRITE_METHOD = (BatchTable, "_replace")


def clock(batch_id: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=batch_id)


def test_append_cells_writes_exactly_once(landing, run, new_table):
    cells, table = landing(), new_table()
    writer = loads.append_cells(cells.stream, table, "cells")
    cells.add(("k", "d", "q", "new", 5))
    run(writer, PUBLISHED)
    cells.add(("k", "d", "q", "late", 1))
    run(writer)
    assert rows(table.versions()) == [
        ("k", "d", "q", "late", 1),
        ("k", "d", "q", "new", 5),
    ]


def test_upsert_results_is_idempotent_on_batch_replay(landing, run, new_table):
    amounts = landing("rowkey STRING, amount INT")
    table = new_table()
    totals_df = amounts.stream.groupBy("rowkey").agg(F.sum("amount").alias("total"))
    writer = loads.upsert_results(
        totals_df, table, ColumnMapping(totals_df.schema), "totals", clock
    )
    amounts.add(("k", 90), ("other", 1))
    run(writer, PUBLISHED)
    amounts.add(("k", -80))
    run(writer)
    stored_df = table.versions().select("rowkey", "ts", "value")
    assert rows(stored_df) == [("k", 0, "90"), ("k", 1000, "10"), ("other", 0, "1")]


def test_reusing_name_with_new_checkpoint_loses_no_data(
    spark, landing, new_table, batch_table, tmp_path
):
    table = new_table()
    rates = batch_table(monitors.WRITE_RATE_SCHEMA)
    for key in ("k0", "k1"):
        cells = landing(name=key)
        cells.add((key, "d", "q", "v", 1))
        catch_up(
            spark,
            loads.append_cells(cells.stream, table, "same"),
            str(tmp_path / f"checkpoint_{key}"),
        )
    assert rows(table.versions().select("rowkey")) == [("k0",), ("k1",)]
    writer = monitors.count_range_writes(
        cells.stream.withColumn("cells", F.lit(1)), [], rates
    )
    catch_up(spark, writer, str(tmp_path / "first"))
    with pytest.raises(StreamingQueryException, match="another stream"):
        catch_up(spark, writer, str(tmp_path / "second"))


def test_backlog_loads_in_bounded_batches_with_compaction(
    spark, run, new_name, batch_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(batches, "LOADS_PER_TIER", 2)
    landing_dir = tmp_path / "drops"
    settings = LoadSettings(new_name(), path="upsert", ranges=1)
    landing_dir.mkdir()
    for file_index in range(4):
        (landing_dir / str(file_index)).write_text(f"rowkey,x\nk{file_index},1\n")
    load_log = batch_table(f"file_id STRING, {loads.FILE_COUNTS_SCHEMA}")
    run(
        loads.load_csv_drops(
            spark,
            str(landing_dir),
            settings,
            F.col(FILE_COLUMN),
            load_log,
            "drops",
            clock,
        )
    )
    table = CellTable(spark, settings.table)
    assert rows(load_log.read().select("batch_id")) == [(0,), (1,), (2,), (3,)]
    assert table.versions().count() == 4 and len(table.partitions()) == 1


def test_deletes_remove_older_cells_in_each_batch_regardless_of_arrival_order(
    landing, run, new_table
):
    cells = landing()
    deletes = landing("rowkey STRING, ts BIGINT", "deletes")
    table = new_table([("a", "d", "q", "stored", 1)])
    writer = loads.append_with_deletes(cells.stream, deletes.stream, table, "both")
    cells.add(("a", "d", "r", "later", 6))
    deletes.add(("a", 5), ("z", 5), (None, 9))
    run(writer, PUBLISHED)
    assert rows(table.versions()) == [("a", "d", "r", "later", 6)]
    partitions_before = table.partitions()
    cells.add(
        ("a", "d", "q", "late", 4),
        ("z", "d", "q", "at the delete", 5),
        ("z", "d", "r", "later", 6),
    )
    deletes.add(("z", 2))
    run(writer)
    assert rows(table.versions()) == [
        ("a", "d", "r", "later", 6),
        ("z", "d", "r", "later", 6),
    ]
    assert set(partitions_before) < set(table.partitions())


def test_compaction_runs_when_each_batch_deletes_from_previous_batch(
    landing, run, new_table, monkeypatch
):
    monkeypatch.setattr(batches, "LOADS_PER_TIER", 2)
    cells = landing()
    deletes = landing("rowkey STRING, ts BIGINT", "deletes")
    table = new_table()
    writer = loads.append_with_deletes(cells.stream, deletes.stream, table, "both")
    for n in range(4):
        cells.add((f"kept {n}", "d", "q", "", 1), (f"gone {n}", "d", "q", "", 1))
        deletes.add((f"gone {n - 1}", 1))
        run(writer)
    assert len(table.partitions()) == 1
    assert rows(table.versions().select("rowkey")) == [
        ("gone 3",),
        *((f"kept {n}",) for n in range(4)),
    ]


@pytest.mark.parametrize("stop_after", [BATCH_WRITE_METHOD, PUBLISHED])
def test_csv_files_are_loaded_and_logged_exactly_once(
    spark, run, new_name, batch_table, tmp_path, stop_after
):
    landing_dir = tmp_path / "drops"
    settings = LoadSettings(new_name(), path="upsert")
    landing_dir.mkdir()
    load_log = batch_table(f"file_id STRING, {loads.FILE_COUNTS_SCHEMA}")
    file_name = F.substring_index(FILE_COLUMN, "/", -1)
    writer = loads.load_csv_drops(
        spark, str(landing_dir), settings, file_name, load_log, "drops", clock
    )
    (landing_dir / "a").write_text("rowkey,x\nk,1\n,2\n")
    run(writer, stop_after)
    (landing_dir / "b [1] 50%").write_text("y,rowkey,x\n3,k,0\n")
    run(writer)
    assert rows(load_log.read()) == [
        ("a", 2, 1, 1, 1, 0),
        ("b%20%5B1%5D%2050%25", 1, 0, 1, 2, 1),
    ]
    stored_df = (
        CellTable(spark, settings.table).versions().select("qualifier", "ts", "value")
    )
    assert rows(stored_df) == [("x", 0, "1"), ("x", 1000, "0"), ("y", 1000, "3")]


def test_redeliveries_are_deduplicated_across_restarts(spark, landing, run, tmp_path):
    updates = landing("id INT, rowkey STRING")
    output_dir = str(tmp_path / "output")
    writer = feeds.drop_redeliveries(updates.stream, "id", output_dir)
    updates.add((1, "k"), (1, "k"), (2, ""))
    run(writer)
    # Simulate a failure after the sink writes its files but before the batch is committed to the checkpoint.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    updates.add((1, "k"), (3, " "), (2, ""))
    run(writer)
    assert rows(spark.read.parquet(output_dir)) == [
        (1, "k", "feed"),
        (2, "", "quarantine"),
        (3, " ", "feed"),
    ]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_hot_key_is_partially_deduplicated_before_final_shuffle(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    num_files = 4
    df = spark.range(0, 3000, numPartitions=num_files).selectExpr(
        "if(id % 3 = 0, -1, id) AS id", "'k' AS rowkey"
    )
    df.write.parquet(landing_dir)
    writer = feeds.drop_redeliveries(
        spark.readStream.schema(df.schema).parquet(landing_dir), "id", output_dir
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    final_operator = query.recentProgress[0].stateOperators[0]
    assert final_operator.customMetrics["numDroppedDuplicateRows"] < num_files
    assert rows(spark.read.parquet(output_dir).drop("destination")) == rows(
        df.distinct()
    )


@pytest.mark.parametrize(
    "stop",
    [
        (*BATCH_WRITE_METHOD, 1),
        (feeds, "_histories"),
        (*BATCH_WRITE_METHOD, 2),
        (feeds, "catch_up"),
    ],
)
def test_cdc_output_is_independent_of_batch_boundaries(capture, run, stop):
    updates, changes, writer = capture
    updates.add(("k", 1, 10, "a"), ("k", 2, 5, "b"), ("other", 1, 11, "a"))
    run(writer)
    updates.add(
        ("k", 2, 4, "b"), ("k", 1, 10, "a"), ("k", 3, 1, "a"), ("other", 3, 2, "a")
    )
    run(writer, stop)
    assert rows(changes.read()) == [
        ("k", 1, "b", "a", 3, 3),
        ("k", 4, "a", "b", 2, 2),
        ("k", 10, None, "a", 1, 1),
        ("other", 11, None, "a", 1, 1),
    ]


def test_cdc_processes_new_run_without_events_from_finalized_runs(spark, capture, run):
    updates, changes, writer = capture
    updates.add(("k", 1, 1, "a"), ("k", 1, 2, "b"), ("quiet", 1, 3, ""))
    run(writer)
    updates.add(("k", 2, 4, "c"))
    run(writer)
    spark.sql(
        f"ALTER TABLE {changes.name} DROP PARTITION (run_id = 1), PARTITION (run_id = 2)"
    )
    updates.add(
        ("k", 3, 5, "c"), ("k", 3, 6, "a"), ("quiet", 3, 7, ""), ("quiet", 3, 8, "z")
    )
    run(writer)
    assert rows(changes.read()) == [
        ("k", 6, "c", "a", 4, 3),
        ("quiet", 8, "", "z", 2, 3),
    ]


def test_cdc_rolls_back_state_on_late_update_to_finalized_run(capture, run):
    updates, changes, writer = capture
    for batch in (
        [("k", 1, 1, "a"), ("k", 2, 3, "b")],
        [("k", 3, 4, "c")],
        [("k", 2, 2, "c")],
    ):
        updates.add(*batch)
        run(writer)
    events = rows(changes.read().select("change_no", "update_id", "old_value", "value"))
    assert events == [
        (1, 1, None, "a"),
        (2, 2, "a", "c"),
        (3, 3, "c", "b"),
        (4, 4, "b", "c"),
    ]


def test_cdc_looks_up_only_keys_in_current_batch(capture, run, monkeypatch):
    (updates, changes, writer), lookup_progress = capture, []
    monkeypatch.setattr(
        feeds,
        "catch_up",
        lambda *args: lookup_progress.extend(catch_up(*args).recentProgress),
    )
    updates.add(*((f"k{n}", 1, n, "0") for n in range(2000)))
    run(writer)
    updates.add(
        ("new", 2, 2000, "a"), *(("k7", 2, 3000 + n, str(n % 2)) for n in range(500))
    )
    run(writer)
    (operator,) = lookup_progress[-1].stateOperators
    assert (
        lookup_progress[-1].numInputRows,
        operator.numRowsUpdated,
        operator.numRowsTotal,
    ) == (2, 2, 2001)
    assert sorted(
        row.change_no for row in changes.read().filter("rowkey = 'k7'").collect()
    ) == list(range(1, 501))


def test_cdc_of_out_of_order_updates_matches_sequential_processing(
    capture, run, either_size
):
    (updates, changes, writer), rng = capture, random.Random(5)
    keys = ["hot"] * 10 + [f"k{n}" for n in range(20)]
    values = ["a", "b", "", None]
    records = [
        (rng.choice(keys), rng.randrange(4), n, rng.choice(values)) for n in range(300)
    ]
    for batch in (records[:120], records[100:220], records[200:]):
        updates.add(*batch)
        run(writer)
    expected, state_by_key = Counter(), {}
    for key, run_id, update_id, value in sorted(records):
        old_value, change_count = state_by_key.get(key, (None, 0))
        if value not in (None, old_value):
            state_by_key[key] = value, change_count + 1
            expected[key, update_id, old_value, value, change_count + 1, run_id] += 1
    assert Counter(rows(changes.read())) == expected


def test_late_writes_are_counted_by_event_time_hour(landing, run, batch_table):
    writes = landing("rowkey STRING, ts BIGINT, cells INT")
    rates = batch_table(monitors.WRITE_RATE_SCHEMA)
    writer = monitors.count_range_writes(writes.stream, ["m"], rates)
    writes.add(("a", 1, 2), ("z", 3_600_000_000, 1))
    run(writer, BATCH_WRITE_METHOD)
    writes.add(("b", 3_599_999, 3), ("b", -1, 0))
    run(writer)
    hourly_counts_df = rates.latest(["range_id", "hour_ms"])
    assert rows(hourly_counts_df) == [
        (0, -3_600_000, 1, 0),
        (0, 0, 2, 5),
        (1, 3_600_000_000, 1, 1),
    ]


def test_newer_write_permanently_clears_cell_expiry(spark, landing, run, batch_table):
    cells = landing()
    ages = batch_table(monitors.ROW_AGE_SCHEMA)
    settings = monitors.EXPIRY_WATCH_SETTINGS
    writer = monitors.watch_expiry(cells.stream, 100, ages)
    cells.add(
        ("lifted", "d", "q", "", 1),
        ("fresh", "d", "q", "", 100),
        ("untouched", "d", "q", "", 99),
    )
    cells.add(
        ("half", "d", "q", "", 1),
        ("half", "D", "q", "", 5),
        ("half", "d", "undated", "", -1),
    )
    run(writer, BATCH_WRITE_METHOD, settings)
    cells.add(
        ("lifted", "d", "q", "", 200),
        ("fresh", "d", "q", "", 2),
        ("fresh", "d", "r", "", 300),
    )
    cells.add(("half", "d", "q", "", 200), ("half", "d", "q", "", 200))
    cell_ts_operator = (
        run(writer, BATCH_WRITE_METHOD, settings).recentProgress[0].stateOperators[0]
    )
    assert rows(ages.latest(["rowkey"])) == [
        ("fresh", 2, 100, False),
        ("half", 3, -1, True),
        ("lifted", 1, 200, False),
        ("untouched", 1, 99, True),
    ]
    assert cell_ts_operator.numRowsTotal == 7
    assert all(spark.conf.get(name, None) is None for name in settings)


def test_expiry_monitor_looks_up_only_rows_in_current_batch(
    landing, run, batch_table, monkeypatch
):
    monkeypatch.setattr(monitors, "ROW_SHARDS", 8)
    cells = landing()
    ages = batch_table(monitors.ROW_AGE_SCHEMA)
    settings = monitors.EXPIRY_WATCH_SETTINGS
    writer = monitors.watch_expiry(cells.stream, 100, ages)
    cells.add(
        *((f"k{n}", "d", "q", "", n) for n in range(2000)),
        *(("wide", "d", f"q{n}", "", n) for n in range(200)),
    )
    run(writer, settings=settings)
    cells.add(("wide", "d", "q0", "", 500), ("k7", "d", "q", "", 500))
    operators = run(writer, settings=settings).recentProgress[0].stateOperators
    # State operators, in order: per cell, per row shard, and per row.
    assert [(op.numRowsUpdated, op.numRowsTotal) for op in operators] == [
        (201, 2200),
        (9, 2008),
        (2, 2001),
    ]
    assert rows(ages.read().filter("batch_id = 1")) == [
        ("k7", 1, 500, False, 1),
        ("wide", 200, 1, True, 1),
    ]


def test_most_frequent_columns_share_one_state_entry_per_row(
    frame, landing, run, batch_table, monkeypatch
):
    monkeypatch.setattr(monitors, "USUAL_COLUMNS", 2)
    cells = landing()
    ages = batch_table(monitors.ROW_AGE_SCHEMA)
    settings = monitors.EXPIRY_WATCH_SETTINGS
    first_batch = [
        (f"k{n}", "d", qualifier, "", 100 + n)
        for n in range(50)
        for qualifier in ("it's", "q")
    ]
    first_batch += [
        ("mixed", "d", "q", "", 1),
        ("mixed", "D", "q", "", 5),
        ("rare", "d", "r", "", 7),
    ]
    first_batch += [
        ("undated", "d", "q", "", None),
        ("lifted", "d", "q", "", 3),
        ("lifted", "d", "r", "", 400),
    ]
    cells.add(*first_batch)
    run(
        monitors.watch_expiry(cells.stream, 100, ages, frame(first_batch)),
        BATCH_WRITE_METHOD,
        settings,
    )

    second_batch = [("mixed", "d", "q", "", 200), ("lifted", "d", "q", "", 300)]
    second_batch += [("k7", "d", "r", "", 9), ("k8", "d", "q", "", 2)]
    cells.add(*second_batch)
    # When recreated with a different sample of writes, the monitor must keep the columns its checkpoint was built with.
    progress = run(
        monitors.watch_expiry(cells.stream, 100, ages, frame(second_batch)),
        BATCH_WRITE_METHOD,
        settings,
    ).recentProgress[0]
    # State operators, in order: cells of infrequent columns, their shards, rows with shards, and rows with slots.
    state_row_counts = [
        (op.numRowsUpdated, op.numRowsTotal) for op in progress.stateOperators
    ]
    assert state_row_counts == [(3, 4), (3, 4), (4, 54), (4, 54)]
    expected = {f"k{n}": (2, 100 + n, False) for n in range(50)}
    expected |= {
        "k7": (3, 9, True),
        "mixed": (2, 5, True),
        "lifted": (2, 300, False),
        "rare": (1, 7, True),
    }
    expected["undated"] = (1, None, None)
    assert {
        key: tuple(age) for key, *age in ages.latest(["rowkey"]).collect()
    } == expected
