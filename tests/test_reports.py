"""Tests for reads and reports, with expected results computed by hand or by brute force."""

from __future__ import annotations

import hashlib
import random
from datetime import date
from fractions import Fraction

import pytest

from cellframe.functions.times import DAY_MS
from cellframe.operators import (
    comparison,
    lookups,
    profiles,
    retention,
    splits,
    versions,
)
from tests.comparing import sort_rows, rows

CELLS = [
    ("a", "d", "q", "one", 1),
    ("a", "d", "q", "one", 2),
    ("a", "d", "q", "two", 5),
    ("a", "d", "q", "one", 9),
    ("a", "u", "n", "7", 3),
    ("ab", "d", "q", "x", DAY_MS),
    ("ab", "d", "q", "y", DAY_MS),
    ("b", "u", "n", "", 3 * DAY_MS),
]


@pytest.fixture
def cells(frame):
    return frame(CELLS)


def test_get_rows_returns_current_values_and_finds_rows_in_any_family(
    cells, frame, either_size
):
    requests_df = frame(
        [(1, "a"), (2, "ab"), (3, "b"), (4, "c"), (5, None)],
        "lookup_id BIGINT, rowkey STRING",
    )
    expected = [
        (1, True, "one"),
        (2, True, "y"),
        (3, True, None),
        (4, False, None),
        (5, False, None),
    ]
    assert rows(lookups.get_rows(cells, requests_df, "d", ["q"])) == expected


def test_get_as_of_returns_latest_version_at_requested_time(cells, frame):
    requests = [(1, "a", 0), (2, "a", 6), (3, "a", 10), (4, "b", 10)]
    requests_df = frame(requests, "lookup_id BIGINT, rowkey STRING, ts BIGINT")
    result_df = lookups.get_as_of(cells, requests_df, "d", "q").select(
        "lookup_id", "value", "ts"
    )
    assert rows(result_df) == [
        (1, None, None),
        (2, "two", 5),
        (3, "one", 9),
        (4, None, None),
    ]


def test_range_and_prefix_scans_match_brute_force(frame, either_size):
    rng = random.Random(1)

    def generate_key(min_length):
        return "".join(rng.choices("abé\U0010ffff", k=rng.randint(min_length, 4)))

    keys = sorted({generate_key(1) for _ in range(150)})
    cells_df = frame([(key, "d", "q", "v", len(key)) for key in keys])
    requests = [
        (lookup_id, generate_key(0), generate_key(0)) for lookup_id in range(60)
    ]
    requests_df = frame(requests, "lookup_id BIGINT, start_key STRING, stop_key STRING")

    def summarize(lookup_id, matched_keys):
        return (
            lookup_id,
            len(matched_keys),
            min(matched_keys, default=None),
            max(matched_keys, default=None),
        )

    expected_by_range = [
        summarize(n, [k for k in keys if start <= k and (not stop or k < stop)])
        for n, start, stop in requests
    ]
    assert [
        row[:4] for row in rows(lookups.scan_ranges(cells_df, requests_df))
    ] == expected_by_range
    expected_by_prefix = [
        summarize(n, [k for k in keys if k.startswith(start)])
        for n, start, _ in requests
    ]
    prefix_scan_df = lookups.scan_prefixes(
        cells_df, requests_df.withColumnRenamed("start_key", "prefix")
    )
    assert [(*row[:2], *row[3:]) for row in rows(prefix_scan_df)] == expected_by_prefix


def test_value_history_current_flag_and_changes_between(cells):
    history_df = versions.value_history(
        cells.filter("rowkey = 'a' AND family = 'd'")
    ).drop("rowkey", "family", "qualifier")
    assert rows(history_df) == [("one", 1, 5, 2), ("one", 9, None, 1), ("two", 5, 9, 1)]
    scan_df = versions.scan_with_current_flag(cells, 2, 9).select("ts", "is_current")
    assert rows(scan_df) == [(2, False), (3, True), (5, False)]
    changes_df = versions.changes_between(cells, 3, 6).select(
        "qualifier", "change", "old_value", "new_value"
    )
    assert rows(changes_df) == [
        ("n", "added", None, "7"),
        ("q", "changed", "one", "two"),
    ]


def test_bisection_stops_at_small_ranges_and_single_keys(frame):
    cells_df = frame([(key, "d", "q", "v", 1) for key in "abcdefgh" + "h" * 8])
    ranges_df = splits.bisect_oversized_ranges(cells_df, [], Fraction(1, 4))
    expected = [("a", "d", 1, 4), ("e", "f", 2, 2), ("g", "g", 3, 1), ("h", "h", 3, 9)]
    assert rows(ranges_df.select("first_key", "last_key", "depth", "cells")) == expected


def test_small_adjacent_ranges_merge_left_to_right(cells):
    assert splits.merged_split_points(cells, ["ab", "b", "c"], Fraction(1, 2)) == ["ab"]


def test_purge_impact_and_calendar_forecast_deletions(cells):
    impact_df = retention.purge_impact(cells, date(1970, 1, 4), ["UTC"], [0, 2, 3, 4])
    assert rows(impact_df.select("days", "rows_deleted", "rows_kept")) == [
        (0, 3, 0),
        (2, 2, 1),
        (3, 1, 2),
        (4, 0, 3),
    ]
    calendar_df = retention.purge_calendar(cells, 10).select(
        "purge_date", "row_keys", "cells", "rows_left"
    )
    assert rows(calendar_df) == [
        (date(1970, 1, 11), 1, 2, 2),
        (date(1970, 1, 12), 1, 1, 1),
        (date(1970, 1, 14), 1, 1, 0),
    ]


def test_column_profile_largest_rows_and_audit_sample(cells):
    profile_df = profiles.column_profile(cells).select(
        "qualifier", "stored_rows", "first_ts", "last_ts"
    )
    assert rows(profile_df) == [("n", 2, 3, 3 * DAY_MS), ("q", 6, 1, DAY_MS)]
    largest_df = profiles.largest_rows(cells, 2).select(
        "rowkey", "stored_bytes", "stored_rows", "column_count"
    )
    assert rows(largest_df) == [("a", 28, 5, 2), ("ab", 10, 2, 1)]
    expected_key = min(
        ("a", "ab"), key=lambda key: hashlib.md5(key.encode()).hexdigest()
    )
    sample_df = (
        profiles.audit_sample(cells, ["b"], 1)
        .select("range_id", "rowkey", "range_keys")
        .distinct()
    )
    assert rows(sample_df) == [(0, expected_key, 2), (1, "b", 1)]


def test_reconciliation_and_unapplied_deletes(cells, frame):
    expected_df = frame(
        [("a", "d", "q", "one", 0), ("ab", "d", "q", "x", 0), ("c", "d", "q", "x", 0)]
    )
    outcomes = [
        ("n", "extra", 2, "a"),
        ("q", "different", 1, "ab"),
        ("q", "equal", 1, "a"),
        ("q", "missing", 1, "c"),
    ]
    assert rows(comparison.reconcile(expected_df, cells)) == sort_rows(outcomes)
    deletes_df = frame(
        [("a", 2), ("a", 4), ("c", 9), (None, 9)], "rowkey STRING, ts BIGINT"
    )
    unapplied_df = retention.find_unapplied_deletes(cells, deletes_df).select(
        "rowkey", "versions_left", "versions_since"
    )
    assert rows(unapplied_df) == [("a", 3, 2)]
