"""Tests for watermark-based incremental loads and counters, using hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from cellframe import BadKeysError, ColumnMapping
from cellframe.plans.counters import Counters
from cellframe.plans.incremental import load_since_watermark, rows_since
from cellframe.storage.table import ChangeStep
from tests.comparing import rows
from tests.large_paths import session_settings
from tests.stopping import Stopped, stop_at
from tests.test_plans import plan

CHANGES_SCHEMA = "rowkey STRING, at BIGINT, v STRING"
INCREMENTS_SCHEMA = (
    "increment_id BIGINT, rowkey STRING, qualifier STRING, amount BIGINT"
)


@pytest.mark.parametrize(
    ("times", "earliest", "taken"),
    [
        (
            "TIMESTAMP_NTZ '1970-01-02 00:00:00.000999', TIMESTAMP_NTZ '1970-01-02 00:00:00.001'",
            86_400_001,
            86_400_001,
        ),
        (
            "TIMESTAMP_NTZ '1969-12-31 23:59:59.9989', TIMESTAMP_NTZ '1969-12-31 23:59:59.9995'",
            -1,
            -1,
        ),
        (
            "TIMESTAMP '1970-01-01 00:00:00.0049Z', TIMESTAMP '1970-01-01 00:00:00.005Z'",
            5,
            5,
        ),
        ("DATE '1970-01-01', DATE '1970-01-02'", 1, 86_400_000),
        ("4, 5", 5, 5),
    ],
)
def test_watermark_filter_is_pushed_down_on_source_column(
    spark, tmp_path, times, earliest, taken
):
    spark.sql(
        f"SELECT 'k' AS rowkey, explode(array({times}, NULL)) AS at"
    ).write.parquet(str(tmp_path / "source"))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        source_df = spark.read.parquet(str(tmp_path / "source"))
        filtered_df = rows_since(
            source_df,
            ColumnMapping(source_df.schema, order_by=["at"], unstored=["at"]),
            earliest,
        )
        assert "PushedFilters: [IsNotNull(at), GreaterThanOrEqual(at," in plan(
            filtered_df
        )
        assert rows(filtered_df) == [("k", taken)]


def test_incremental_load_includes_new_rows_and_late_rows_within_overlap(
    frame, new_table, capsys
):
    table, changes = new_table(), [
        ("a", 100, "first"),
        ("a", 100, "first"),
        ("b", 10, "early"),
        ("c", None, "never"),
    ]

    def run(**options):
        return load_since_watermark(
            table,
            frame(changes, CHANGES_SCHEMA),
            "at",
            timedelta(milliseconds=10),
            **options,
        )

    with pytest.raises(Stopped):
        run(on_step=stop_at(ChangeStep.STAGED))
    changes += [
        ("a", 100, "same time"),
        ("b", 90, "just in time"),
        ("b", 89, "too late"),
        ("z", 95, None),
    ]
    capsys.readouterr()
    report = run()
    assert (report.source_rows, report.cells_written, table.mark("high water")) == (
        5,
        2,
        100,
    )
    assert (
        "source rows: 5\ncolumn mapping: " in capsys.readouterr().err
        and ("z", None) in report.preview
    )
    changes += [("", 500, "no key")]
    with pytest.raises(BadKeysError):
        run()
    expected = [
        ("a", 100, "first"),
        ("a", 100, "same time"),
        ("b", 10, "early"),
        ("b", 90, "just in time"),
    ]
    assert (
        rows(table.versions().select("rowkey", "ts", "value")),
        table.mark("high water"),
    ) == (expected, 100)


def test_counter_increments_are_deduplicated_across_batches(frame, new_table, tmp_path):
    existing_cells = [
        ("a", "u", "calls", "007", 1),
        ("ahead", "u", "calls", "-1", 99),
        ("text", "u", "calls", "1.5", 1),
    ]
    counters = Counters(
        new_table([*existing_cells, ("a", "d", "calls", "5", 1)]),
        "u",
        str(tmp_path / "ledger"),
    )
    batch_1 = [
        (1, "a", "calls", 3),
        (1, "a", "calls", 3),
        (5, "ahead", "calls", 1),
        (3, "text", "calls", 1),
    ]
    with pytest.raises(Stopped):
        counters.add(frame(batch_1, INCREMENTS_SCHEMA), 10, stop_at(ChangeStep.STAGED))
    batch_2 = [
        (5, "ahead", "calls", 1),
        (4, "a", "calls", -12),
        (6, "new", "calls", 2**62),
        (7, "new", "calls", 2**62),
    ]
    counters.add(
        frame(
            [*batch_2, (8, "a", "", 1), (9, "a", "calls", None), batch_1[0]],
            INCREMENTS_SCHEMA,
        ),
        20,
    )
    assert rows(counters.current()) == [
        ("a", "calls", "-2", 20),
        ("ahead", "calls", "0", 100),
        ("new", "calls", str(2**63), 20),
        ("text", "calls", "1.5", 1),
    ]
    assert rows(counters.taken().select("increment_id")) == [
        (1,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]
