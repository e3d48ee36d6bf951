from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from cellframe import CellTable, LoadLedger, LoadSettings, folders, ingest
from cellframe.plans.file_loads import upsert_csv
from cellframe.plans.schedule import ScheduledLoad, run_schedule
from cellframe.sources.csv_files import read_csv_files
from cellframe.storage.table import ChangeStep
from tests.comparing import rows
from tests.stopping import Stopped, stop_after_call, stop_at

EPOCH = datetime(1970, 1, 1)


def test_ledger_query_returns_one_row_per_load_with_or_without_load_id(
    spark, new_table, tmp_path
):
    table = new_table([("old", "d", "q", "", 1)])
    source = "SELECT * FROM VALUES ('a', 1), ('a', 2), ('z', NULL) AS t(rowkey, n)"
    report = ingest(
        spark,
        source,
        table.name.name,
        ingestion="expurgo|1",
        run_at=EPOCH + timedelta(days=9),
    )
    ledger_query = (
        f"SELECT * EXCEPT (stored_as, staged_at) FROM {table.name.name}__loads"
    )
    first_entry = (None, 777_600_000, "purge", 1, "bulk", "d", 3, 2, 4, 1)
    assert rows(spark.sql(ledger_query)) == [first_entry]
    assert rows(LoadLedger(table).entries().select("stored_as")) == [
        (report.partitions[0].load_id,)
    ]

    (tmp_path / "drop.csv").write_text("rowkey,x\nk,1\n\n,2\n")
    settings = LoadSettings(
        table.name, family="e", path="upsert", run_at=EPOCH, load_id="it's a/url"
    )
    for _ in range(2):
        upsert_csv(read_csv_files(spark, [str(tmp_path)]), settings)
    assert rows(spark.sql(ledger_query)) == [
        first_entry,
        ("it's a/url", 0, "append", None, "upsert", "e", 2, None, 1, 0),
    ]


@pytest.mark.parametrize(
    "stop",
    [ChangeStep.STAGED, "between the cells and their entry", ChangeStep.ATTACHED],
)
def test_load_and_ledger_entry_are_committed_together_exactly_once(
    spark, new_table, monkeypatch, stop
):
    table = new_table()
    args = spark, "SELECT 'k' AS rowkey", table.name.name
    if stop not in list(ChangeStep):
        stop_after_call(monkeypatch, folders, "move")
    with pytest.raises(Stopped):
        ingest(*args, load_id="monday", on_step=stop_at(stop))
    assert ingest(*args, load_id="monday").done_before
    assert table.versions().count() == LoadLedger(table).entries().count() == 1


def test_ledger_omits_rejected_loads_and_resets_when_table_is_recreated(
    spark, new_table
):
    name = new_table().name
    with pytest.raises(ValueError):
        ingest(spark, "SELECT '' AS rowkey", name.name, load_id="monday")
    assert not ingest(
        spark, "SELECT 'k' AS rowkey", name.name, load_id="monday"
    ).done_before
    spark.sql(f"DROP TABLE {name}")
    assert not ingest(
        spark, "SELECT 'k' AS rowkey", name.name, load_id="monday", ranges=1
    ).done_before
    assert LoadLedger(CellTable(spark, name)).entries().count() == 1


def test_resumed_schedule_skips_completed_runs_and_leaves_table_properties_unchanged(
    spark, new_table
):
    table = new_table()
    properties = rows(spark.sql(f"SHOW TBLPROPERTIES {table.name}"))
    loads = [
        ScheduledLoad(
            n,
            EPOCH + timedelta(days=n),
            f"SELECT 'k{n}' AS rowkey",
            table.name.name,
            ingestion,
        )
        for n, ingestion in enumerate(["truncate", "append", "append"])
    ]
    run_schedule(spark, loads[:2])
    assert [report.done_before for report in run_schedule(spark, loads).values()] == [
        True,
        True,
        False,
    ]
    assert rows(table.versions().select("rowkey")) == [("k0",), ("k1",), ("k2",)]
    assert rows(spark.sql(f"SHOW TBLPROPERTIES {table.name}")) == properties
    assert not run_schedule(spark, loads[2:], name="another schedule")[2].done_before
