from __future__ import annotations

import json
from dataclasses import replace
from datetime import UTC, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cellframe import (
    BadKeysError,
    CellTable,
    InvalidSettingsError,
    LoadSettings,
    Mode,
    Receipt,
    TableName,
    WritePath,
    cli,
    ingest,
    run_load,
    to_rows,
)
from cellframe.plans.schedule import ScheduledLoad, run_schedule
from cellframe.plans.settings import parse_ingestion
from cellframe.storage.staging import StagingFolder, TooManyFilesError
from cellframe.storage.table import ChangeStep
from tests.comparing import sort_rows, rows
from tests.stopping import Stopped, stop_after_call, stop_at

PEOPLE_SCHEMA = "rowkey STRING, name STRING, city STRING"
FIRST_DAY = datetime(2024, 1, 1)
TENTH_DAY = datetime(2024, 1, 10)
EXISTING_CELLS = [("a", "d", "q", "expired", 1), ("z", "d", "q", "fresh", 2**42)]
MODES = [(Mode.APPEND, None), (Mode.TRUNCATE, None), (Mode.PURGE, 9)]


@pytest.mark.parametrize("path", WritePath)
@pytest.mark.parametrize(("mode", "days"), [*MODES, (Mode.PURGE, 10)])
def test_every_load_mode_on_both_write_paths(spark, frame, new_name, mode, days, path):
    first_settings = LoadSettings(new_name(), path=path, run_at=FIRST_DAY)
    run_load(
        spark,
        frame([("k1", "Ana", "Rio"), ("k2", "Bia", "Natal")], PEOPLE_SCHEMA),
        first_settings,
    )
    second_settings = replace(
        first_settings, mode=mode, retention_days=days, run_at=TENTH_DAY
    )
    report = run_load(
        spark,
        frame([("k1", "Anna", None), ("k3", "Caio", "Recife")], PEOPLE_SCHEMA),
        second_settings,
    )

    retains_existing = mode is Mode.APPEND or days == 10
    is_bulk = path is WritePath.BULK
    city = "" if is_bulk else "Rio" if retains_existing else None
    expected = [
        ("k1", "Anna", city),
        *[("k2", "Bia", "Natal")] * retains_existing,
        ("k3", "Caio", "Recife"),
    ]
    assert (
        rows(
            to_rows(
                CellTable(spark, first_settings.table).versions(), "d", ["name", "city"]
            )
        )
        == expected
    )
    assert (report.source_rows, report.row_keys, report.cells_written) == (
        2,
        2,
        6 if is_bulk else 3,
    )
    assert report.rows_purged == (2 if days == 9 else 0)


@pytest.mark.parametrize(
    ("mode", "days", "left"),
    [
        (Mode.APPEND, None, EXISTING_CELLS),
        (Mode.TRUNCATE, None, []),
        (Mode.PURGE, 9, EXISTING_CELLS[1:]),
    ],
)
def test_empty_source_only_applies_load_mode(spark, frame, new_table, mode, days, left):
    table = new_table(EXISTING_CELLS)
    run_load(
        spark,
        frame([], PEOPLE_SCHEMA),
        LoadSettings(table.name, mode=mode, retention_days=days),
    )
    assert rows(table.versions()) == left


@pytest.mark.parametrize(("mode", "days"), MODES)
def test_null_or_empty_key_fails_load_before_modifying_table(
    spark, frame, new_table, mode, days
):
    table = new_table(EXISTING_CELLS)
    source_df = frame(
        [
            ("k", "x", "y"),
            (None, "x", "y"),
            (None, "x", "y"),
            ("", "x", "y"),
            (" ", "x", "y"),
        ],
        PEOPLE_SCHEMA,
    )
    with pytest.raises(BadKeysError, match="null in 2 rows and empty in 1 rows"):
        run_load(
            spark, source_df, LoadSettings(table.name, mode=mode, retention_days=days)
        )
    assert rows(table.versions()) == EXISTING_CELLS


def test_exceeding_file_limit_fails_bulk_load_before_modifying_table(
    spark, new_table, monkeypatch
):
    monkeypatch.setattr(StagingFolder.check_file_limit, "__defaults__", (2,))
    table = new_table(EXISTING_CELLS)
    with pytest.raises(TooManyFilesError):
        run_load(
            spark,
            "SELECT id AS rowkey FROM range(90)",
            LoadSettings(table.name, mode="truncate", partitions=3),
        )
    assert rows(table.versions()) == EXISTING_CELLS


@pytest.mark.parametrize(
    ("source", "options"),
    [
        ("SELECT 1 AS RowKey", {}),
        ("SELECT 1 AS rowkey, 2 AS a, 3 AS a", {}),
        ("SELECT 1 AS rowkey", {"order_by": ["missing"]}),
        ("SELECT 1 AS rowkey", {"ingestion": "merge"}),
        ("SELECT 1 AS rowkey", {"partitions": 0}),
        ("SELECT 1 AS rowkey", {"zone": "Atlantis"}),
        ("SELECT 1 AS rowkey", {"namespace": "missing"}),
    ],
)
def test_invalid_settings_fail_before_creating_table(spark, new_name, source, options):
    name = new_name()
    with pytest.raises(ValueError):
        ingest(spark, source, name.name, **options)
    assert CellTable.find(spark, name) is None


@pytest.mark.parametrize(
    ("mode", "days"), [("purge", None), ("purge", -1), ("append", 3), ("merge", None)]
)
def test_rejects_invalid_mode_and_retention_days_combinations(mode, days):
    with pytest.raises(InvalidSettingsError):
        LoadSettings(TableName("ns", "t"), mode=mode, retention_days=days)


def test_parse_ingestion_accepts_only_valid_mode_strings():
    assert [
        parse_ingestion(text) for text in (None, "APPEND", "Truncate", "Expurgo|0075")
    ] == [
        (Mode.APPEND, None),
        (Mode.APPEND, None),
        (Mode.TRUNCATE, None),
        (Mode.PURGE, 75),
    ]
    for text in (
        "",
        " append",
        "append\n",
        "expurgo",
        "expurgo|",
        "expurgo|-1",
        "expurgo|12345",
        "expurgo|٧",
    ):
        with pytest.raises(InvalidSettingsError):
            parse_ingestion(text)


def test_purge_cutoff_uses_local_date():
    late_evening = datetime(2024, 1, 11, 1, tzinfo=UTC)
    settings = LoadSettings(
        TableName("ns", "t"), mode="purge", retention_days=1, run_at=late_evening
    )
    assert replace(settings, zone="America/Sao_Paulo").cutoff == 1704855600000
    assert settings.cutoff == 1704931200000


def test_new_table_has_five_balanced_ranges_and_non_overlapping_files(spark, new_name):
    settings = LoadSettings(new_name(), partitions=7)
    run_load(
        spark, "SELECT IF(id % 3 = 0, 0, id) AS rowkey, id FROM range(30000)", settings
    )
    stored_df = spark.table(str(settings.table))
    range_sizes = rows(stored_df.groupBy("range_id").agg(F.count_distinct("rowkey")))
    assert len(range_sizes) == 5 and all(
        3600 < key_count < 4400 for _, key_count in range_sizes
    )
    key_bounds = rows(
        stored_df.groupBy("_metadata.file_path")
        .agg(F.min("rowkey"), F.max("rowkey"))
        .drop("file_path")
    )
    assert len(key_bounds) >= 7 and all(
        previous[1] < current[0] for previous, current in pairwise(key_bounds)
    )


def test_source_is_evaluated_once(spark, new_name):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    source_df = (
        spark.range(100, numPartitions=2)
        .toDF("rowkey")
        .mapInArrow(count_rows, "rowkey BIGINT")
    )
    run_load(spark, source_df, LoadSettings(new_name()))
    assert rows_evaluated.value == 100


@pytest.mark.parametrize("path", WritePath)
def test_load_previews_source_rows_before_deduplication(
    spark, frame, new_table, path, capsys
):
    people = [
        ("k", None, "Rio"),
        ("k", "Ana", None),
        ("k", "Ana", None),
        ("z", None, None),
    ]
    report = run_load(
        spark, frame(people, PEOPLE_SCHEMA), LoadSettings(new_table().name, path=path)
    )
    assert (
        sort_rows(map(tuple, report.preview)),
        report.source_rows,
        report.row_keys,
    ) == (people, 4, 2)
    with pytest.raises(BadKeysError):
        run_load(spark, frame([("", "no key", None)], PEOPLE_SCHEMA), report.settings)
    assert "'' | 'no key' | None" in capsys.readouterr().err


def test_table_can_be_overwritten_by_query_on_itself(spark, new_table):
    table = new_table(EXISTING_CELLS)
    source = f"SELECT upper(rowkey) AS rowkey, value AS was FROM {table.name}"
    run_load(spark, source, LoadSettings(table.name, mode="truncate", path="upsert"))
    assert rows(table.versions().drop("ts")) == [
        ("A", "d", "was", "expired"),
        ("Z", "d", "was", "fresh"),
    ]


@pytest.mark.parametrize("stop", ["while staging", *ChangeStep])
def test_restarted_load_matches_uninterrupted_load(
    spark, new_table, monkeypatch, tmp_path, stop
):
    table = new_table(
        [*EXISTING_CELLS, ("b", "d", "q", "survives beside an expired row", 2**42)]
    )
    settings = LoadSettings(
        table.name,
        mode="purge",
        retention_days=1,
        run_at=TENTH_DAY,
        staging_dir=str(tmp_path),
        receipt=Receipt("load"),
    )
    source = "SELECT 'a' AS rowkey"
    if stop == "while staging":
        stop_after_call(monkeypatch, StagingFolder, "stage", call=2)
        # Disable cleanup to simulate a killed process.
        monkeypatch.setattr(StagingFolder, "remove", lambda _: None)
    with pytest.raises(Stopped):
        run_load(spark, source, settings, stop_at(stop))
    assert run_load(spark, source, settings).done_before == (stop != "while staging")
    assert run_load(spark, source, settings).done_before
    assert [(key, qualifier) for key, _, qualifier, *_ in rows(table.versions())] == [
        ("a", "rowkey"),
        ("b", "q"),
        ("z", "q"),
    ]


def test_schedule_resumes_from_first_incomplete_run(spark, new_name):
    name = new_name()
    loads = [
        ScheduledLoad(
            run_id,
            datetime(2024, 1, day),
            f"SELECT 'k{run_id}' AS rowkey",
            name.name,
            ingestion,
        )
        for run_id, day, ingestion in [
            (3, 2, None),
            (9, 1, "truncate"),
            (4, 2, "merge"),
        ]
    ]
    with pytest.raises(Stopped):
        run_schedule(spark, loads, on_step=stop_at(ChangeStep.ATTACHED))
    reports = run_schedule(spark, loads)
    assert [
        (run_id, report and report.done_before) for run_id, report in reports.items()
    ] == [
        (9, True),
        (3, False),
        (4, None),
    ]
    assert rows(CellTable(spark, name).versions().select("rowkey")) == [
        ("k3",),
        ("k9",),
    ]


def test_cli_runs_load_and_rejects_invalid_ingestion_mode(spark, new_name, capsys):
    name = new_name()
    source = "SELECT * FROM VALUES (7, 1, 'old'), (7, 2, 'new') AS t(id, seq, v)"
    args = [
        "--source",
        source,
        "--table",
        f"default:{name.name}",
        "--key",
        "id",
        "--family",
        "e",
        "--upsert",
    ]
    args += [
        "--order-by",
        "seq",
        "--unstored",
        "seq",
        "--run-at",
        "1970-01-01T00:00:05",
        "--load-id",
        "first",
    ]
    assert cli.main(args) == 0
    assert json.loads(capsys.readouterr().out)["cells_written"] == 1
    assert rows(CellTable(spark, name).versions()) == [("7", "e", "v", "new", 5000)]
    assert cli.main([*args, "--ingestion", "expurgo"]) == 1
    assert "load refused" in capsys.readouterr().err
