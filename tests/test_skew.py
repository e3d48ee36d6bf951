"""Tests for skew-handling operators against plain Python, using data where a third of the rows share a hot key."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellframe.operators.ordered import MAX_SLICES, OrderedGroups
from cellframe.operators.skew import join_unique
from cellframe.scratch import materialize
from tests.comparing import sort_rows, rows
from tests.large_paths import large_paths


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_unique_matches_native_join_for_each_strategy(frame, either_size, how):
    keys = (
        ["hot"] * 30
        + ["hot and unknown"] * 20
        + [None] * 10
        + [f"k{n}" for n in range(30)]
    )
    left_df = frame([(key, 1) for key in keys], "key STRING, a INT")
    right_df = frame(
        [("hot", 1), (None, 2), *((f"k{n}", n) for n in range(20, 40))],
        "key STRING, b INT",
    )
    expected = rows(left_df.join(right_df, "key", how))
    assert rows(join_unique(left_df, right_df, ["key"], how)) == expected
    assert (
        rows(join_unique(left_df, right_df, ["key"], how, other_size=1000)) == expected
    )


def test_hot_key_rows_stay_distributed_across_tasks(spark):
    with large_paths(spark):
        left_df = spark.range(9000, numPartitions=6).selectExpr(
            "IF(id % 3 = 0, -1, id) AS key"
        )
        joined_df = join_unique(left_df, left_df.groupBy("key").count(), ["key"])
        partition_counts_df = (
            joined_df.filter("key = -1").groupBy(F.spark_partition_id()).count()
        )
        assert [count for _, count in rows(partition_counts_df)] == [500] * 6


@pytest.mark.parametrize(
    ("grouped", "most_slices"), [(True, False), (False, False), (True, True)]
)
def test_ordered_scans_match_python_reference(frame, monkeypatch, grouped, most_slices):
    if most_slices:
        monkeypatch.setattr(
            "cellframe.operators.ordered._SLICES_PER_PARTITION", MAX_SLICES
        )
    rng = random.Random(11)
    data = [
        (
            rng.choice(["hot", "hot", None, f"g{n % 40}", f"g{n % 400}"]),
            rng.choice([None, 0, n % 50]),
            n,
            value,
        )
        for n in range(4000)
        # Generate long runs of nulls so that some slices contain only null values.
        for value in [n if rng.random() < 0.01 else None]
    ]
    ordered_groups = OrderedGroups(
        materialize(frame(data, "g STRING, major INT, minor INT, value INT")),
        ["g"] * grouped,
        ["major", "minor"],
    )
    scan_df = ordered_groups.scan(
        ordered_groups.rows, {"total": "value"}, {"before": "value"}, {"after": "value"}
    )
    result_df = ordered_groups.scan(
        scan_df.filter("minor % 2 = 0"), totals={"evens": "1"}
    )

    groups, expected = defaultdict(list), []
    for group, _, minor, value in sorted(
        data, key=lambda row: (row[1] is not None, row[1], row[2])
    ):
        groups[group if grouped else None].append((minor, value))
    for group_rows in groups.values():
        non_null_values = [
            (position, value)
            for position, (_, value) in enumerate(group_rows)
            if value is not None
        ]
        even_rows = [
            (position, minor)
            for position, (minor, _) in enumerate(group_rows)
            if minor % 2 == 0
        ]
        for preceding_even_count, (position, minor) in enumerate(even_rows):
            preceding = [v for p, v in non_null_values if p < position]
            following = [v for p, v in non_null_values if p > position]
            expected.append(
                (
                    minor,
                    sum(preceding),
                    (preceding or [None])[-1],
                    (following or [None])[0],
                    preceding_even_count,
                )
            )
    assert rows(
        result_df.select("minor", "total", "before", "after", "evens")
    ) == sort_rows(expected)


def test_skewed_group_is_split_into_balanced_slices(spark):
    source_df = spark.range(60_000).selectExpr("IF(id % 3 = 0, -1, id) AS g", "id")
    slice_counts_df = (
        OrderedGroups(materialize(source_df), ["g"], ["id"])
        .rows.groupBy("g", "_slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 60_000 / 8
