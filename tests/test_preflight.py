"""Tests for pre-load checks, with expected results computed by hand or by brute force."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from cellframe.functions.times import DAY_MS
from cellframe.operators import comparison, source_checks, splits
from cellframe.operators.mapping import ColumnMapping
from tests.comparing import sort_rows, rows


@pytest.fixture
def source(frame):
    """Return source rows where key a's latest phone is null, b has no phone, and c is duplicated."""
    records = [
        ("a", "basic", "11", 1),
        ("a", "plus", None, 2),
        ("b", "basic", None, 1),
        *[("c", "plus", "33", 1)] * 2,
    ]
    return frame(records, "id STRING, plan STRING, phone STRING, seq INT")


@pytest.fixture
def mapping(source):
    return ColumnMapping(source.schema, "id", "d", order_by=["seq"], unstored=["seq"])


def test_preview_sorts_nulls_last_and_counts_all_source_rows(source):
    preview_df = source_checks.preview(source, ["phone", "id"], 4).select(
        "row_no", "id", "phone", "source_rows"
    )
    assert rows(preview_df) == [
        (1, "a", "11", 5),
        (2, "c", "33", 5),
        (3, "c", "33", 5),
        (4, "a", None, 5),
    ]


def test_mapping_report_counts_non_null_values_in_stored_columns(source, mapping):
    assert rows(source_checks.mapping_report(source, mapping)) == [
        ("id", "rowkey", "id", "string", 5),
        ("phone", "d", "phone", "string", 3),
        ("plan", "d", "plan", "string", 5),
    ]


def test_key_collisions_require_distinct_fields_with_same_concatenation(frame):
    records = [
        (4, "A|B", "C"),
        (2, "A", "B|C"),
        (3, "A", "B|C"),
        (5, "X|", "Y"),
        (6, "X|", "Y"),
        (7, None, "A|B|C"),
    ]
    source_df = frame(records, "line INT, origin STRING, account STRING")
    assert rows(
        source_checks.find_key_collisions(source_df, ["origin", "account"], "line")
    ) == [("A|B|C", 2, 3, 2)]


def test_key_conflicts_include_value_and_null_mismatches_but_not_duplicates(
    source, mapping
):
    assert rows(source_checks.find_key_conflicts(source, mapping)) == [
        ("a", "phone", 1, 1, 2),
        ("a", "plan", 2, 0, 2),
    ]


def test_write_paths_differ_when_latest_row_has_null(source, mapping):
    assert rows(source_checks.write_path_differences(source, mapping)) == [
        ("a", "phone", "11", "", "earlier_value_hidden"),
        ("b", "phone", None, "", "null_stored_as_empty"),
    ]


def test_load_effects_for_each_mode_and_write_path(source, mapping, frame):
    existing_cells = [
        ("a", "d", "plan", "basic", 60),
        ("a", "d", "phone", "11", 60),
        ("b", "d", "plan", "gold", 200),
        ("expired", "d", "plan", "basic", 10),
        ("recent", "d", "plan", "basic", 70),
    ]
    # A bulk load also writes each key as a cell and stores nulls as empty strings.
    expected = {
        ("append", "upsert"): {
            "added": 2,
            "changed": 1,
            "unchanged": 3,
            "overruled": 1,
        },
        ("purge", "upsert"): {
            "added": 2,
            "changed": 1,
            "unchanged": 2,
            "overruled": 1,
            "removed": 1,
        },
        ("truncate", "upsert"): {
            "added": 2,
            "changed": 2,
            "unchanged": 1,
            "removed": 2,
        },
        ("append", "bulk"): {"added": 6, "changed": 2, "unchanged": 2, "overruled": 1},
        ("purge", "bulk"): {
            "added": 6,
            "changed": 2,
            "unchanged": 1,
            "overruled": 1,
            "removed": 1,
        },
        ("truncate", "bulk"): {"added": 6, "changed": 3, "removed": 2},
    }
    effects_df = comparison.summarize_load_effects(
        source, mapping, frame(existing_cells), ts=100, cutoff=50
    )
    assert rows(effects_df) == sort_rows(
        (*scenario, *count)
        for scenario, counts in expected.items()
        for count in counts.items()
    )


def test_growth_forecast_fits_linear_trend_including_days_without_writes(frame):
    rng = random.Random(5)
    increasing_writes = [
        ("a", rng.choice([-1, 2, 5, 5, 8, 9, 9, 9, 10])) for _ in range(200)
    ]
    decreasing_writes = [("x", day) for day in (0, 0, 0, 0, 1, 1, 3)]
    cells = [
        (key, "d", "q", "v", (day + 1) * DAY_MS + rng.randrange(DAY_MS))
        for key, day in increasing_writes + decreasing_writes
    ]
    forecast_df = splits.growth_forecast(
        frame(cells), ["m"], date(1970, 1, 2), days=10, days_ahead=4
    )

    actual = rows(forecast_df.select("cells", "slope", "intercept", "forecast_cells"))
    for row, writes in zip(actual, (decreasing_writes, increasing_writes), strict=True):
        writes_by_day = Counter(day for _, day in writes)
        daily_counts = [writes_by_day[day] for day in range(10)]
        slope, intercept = np.polyfit(range(10), daily_counts, 1)
        projected_cells = sum(intercept + slope * day for day in range(10, 14))
        assert row == pytest.approx(
            (sum(daily_counts), slope, intercept, max(projected_cells, 0))
        )
    assert actual[0][-1] == 0
