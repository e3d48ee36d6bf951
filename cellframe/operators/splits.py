"""Split point selection and size monitoring for key ranges."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import date, datetime, time
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.functions.ranges import bucket_index, range_of
from cellframe.functions.times import DAY_MS, to_millis
from cellframe.operators.ordered import OrderedGroups, compute_quantile_boundaries
from cellframe.scratch import materialize

# At this sample size, the probability that any split point is off by 1% of all keys is below one in ten million.
PRECISE_SAMPLE_KEYS = 100_000


def estimate_split_points(
    df: DataFrame,
    num_ranges: int,
    sample_size: int = PRECISE_SAMPLE_KEYS,
    key_count: int | None = None,
) -> DataFrame:
    """Estimate split points (``split_no``, ``split_key``) that divide distinct keys evenly into ``num_ranges`` ranges.

    Keys are sampled by hash, so each is equally likely regardless of its row count. Only the sample, at most about
    twice ``sample_size`` keys, is shuffled. Passing ``key_count`` skips the pass that estimates it.
    """
    if key_count is None:
        key_count = df.agg(F.approx_count_distinct("rowkey")).collect()[0][0]
    sample_df = df.filter(
        f"pmod(xxhash64(rowkey), {max(key_count // sample_size, 1)}) = 0"
    )
    return compute_quantile_boundaries(sample_df, "rowkey", num_ranges).toDF(
        "split_no", "split_key"
    )


def compute_even_ranges(df: DataFrame, num_ranges: int) -> DataFrame:
    """Divide distinct keys into exactly even ranges and return each one's key bounds, key count and source row count."""
    key_counts = materialize(
        df.groupBy("rowkey").agg(F.count("*").alias("source_rows"))
    )
    ordered_keys = OrderedGroups(key_counts, group=[], order=["rowkey"])
    return (
        ordered_keys.scan(ordered_keys.rows, totals={"position": "1"})
        .groupBy(
            F.expr(
                f"INT(position * {num_ranges:d} DIV {max(key_counts.count, 1)}) AS range_id"
            )
        )
        .agg(*_key_range_aggregates(), F.sum("source_rows").alias("source_rows"))
    )


def bisect_oversized_ranges(
    versions: DataFrame, split_points: Sequence[str], max_share: Fraction
) -> DataFrame:
    """Recursively bisect by key count each range with over ``max_share`` of the stored rows, and return all ranges.

    Keys are ranked once, not once per bisection. A marker is placed at every n-th stored row, where n is the
    smallest size over the limit, so every oversized range contains one. The only candidate splits are therefore the
    midpoints on the binary search path to a marker: at most 63 / ``max_share``, whose row offsets are collected together.
    """
    with materialize(
        versions.groupBy("rowkey").agg(F.count("*").alias("cells")),
        total=F.sum("cells"),
    ) as key_counts:
        split_threshold = (
            math.floor((key_counts.measures["total"] or 0) * max_share) + 1
        )
        ordered_keys = OrderedGroups(key_counts, group=[], order=["rowkey"])
        ranked_df = materialize(
            ordered_keys.scan(
                ordered_keys.rows, totals={"position": "1", "before": "cells"}
            ).select(
                "rowkey",
                "cells",
                "position",
                "before",
                range_of(split_points).alias("range_id"),
            )
        ).rows

    is_marker = f"(before + cells) DIV {split_threshold} > before DIV {split_threshold}"
    bounds_df = ranked_df.groupBy("range_id").agg(
        F.expr("min(position) AS low"),
        F.expr("max(position) + 1 AS high"),
        F.expr("min(before) AS before_low"),
        F.expr("max(before + cells) AS before_high"),
        F.expr(f"collect_list(position) FILTER (WHERE {is_marker}) AS markers"),
    )
    range_bounds = sorted(bounds_df.collect())
    midpoints = {
        mid
        for bounds in range_bounds
        for marker in bounds.markers
        for mid in _bisection_midpoints(marker, bounds.low, bounds.high)
    }
    offsets_df = ranked_df.filter(
        f"position IN ({', '.join(map(str, midpoints)) or 'NULL'})"
    ).select("position", "before")
    row_offsets = dict(offsets_df.collect())
    for bounds in range_bounds:
        row_offsets |= {bounds.low: bounds.before_low, bounds.high: bounds.before_high}

    def bisect_range(low: int, high: int, depth: int) -> Iterator[tuple[int, int]]:
        if high - low < 2 or row_offsets[high] - row_offsets[low] < split_threshold:
            yield low, depth
        else:
            yield from bisect_range(low, (low + high) // 2, depth + 1)
            yield from bisect_range((low + high) // 2, high, depth + 1)

    depth_by_start = dict(
        subrange
        for bounds in range_bounds
        for subrange in bisect_range(bounds.low, bounds.high, 0)
    )
    subrange_index = bucket_index(
        F.col("position"),
        _long_array_literal(list(depth_by_start)),
        len(depth_by_start),
    )
    depth = F.element_at(
        _long_array_literal(list(depth_by_start.values())), F.col("piece_no")
    ).cast("int")
    return (
        ranked_df.groupBy("range_id", subrange_index.alias("piece_no"))
        .agg(*_key_range_aggregates(), F.sum("cells").alias("cells"))
        .select(
            "first_key",
            "last_key",
            "range_id",
            depth.alias("depth"),
            "row_keys",
            "cells",
        )
    )


def _bisection_midpoints(position: int, low: int, high: int) -> Iterator[int]:
    while high - low >= 2:
        mid = (low + high) // 2
        yield mid
        low, high = (low, mid) if position < mid else (mid, high)


def _long_array_literal(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _key_range_aggregates() -> list[Column]:
    return [
        F.expr("min(rowkey) AS first_key"),
        F.expr("max(rowkey) AS last_key"),
        F.expr("count(*) AS row_keys"),
    ]


def merged_split_points(
    versions: DataFrame, split_points: Sequence[str], max_share: Fraction
) -> list[str]:
    """Return the split points that remain after greedily merging adjacent ranges from left to right, as long as
    each merged range holds at most ``max_share`` of the stored rows."""
    range_sizes = Counter(
        dict(versions.groupBy(range_of(split_points)).count().collect())
    )
    max_size = range_sizes.total() * max_share
    retained_points = []
    merged_size = range_sizes[0]
    for range_id, split_point in enumerate(sorted(split_points), 1):
        if merged_size + range_sizes[range_id] > max_size:
            retained_points.append(split_point)
            merged_size = 0
        merged_size += range_sizes[range_id]
    return retained_points


def range_origins(versions: DataFrame, old_split_points: Sequence[str]) -> DataFrame:
    """Summarize cells and keys per pair of old and new range. ``versions`` must include the new ``range_id``."""
    key_counts_df = versions.groupBy("range_id", "rowkey").count()
    return key_counts_df.groupBy(
        range_of(old_split_points).alias("old_range_id"),
        F.col("range_id").alias("new_range_id"),
    ).agg(
        F.sum("count").alias("cells"),
        F.count("*").alias("row_keys"),
        F.min("rowkey").alias("min_key"),
        F.max("rowkey").alias("max_key"),
    )


def growth_forecast(
    versions: DataFrame,
    split_points: Sequence[str],
    first_day: date,
    days: int,
    days_ahead: int,
) -> DataFrame:
    """Fit a least-squares line to each range's daily write counts and forecast its writes over ``days_ahead`` days.

    The fit needs only the write count and the sum of the writes' day indexes. Days without writes contribute to
    neither, so a single aggregation is enough and missing dates need no filling.
    """
    if days < 2:
        raise ValueError(f"a trend needs at least two days, got {days}")
    start_ms = to_millis(datetime.combine(first_day, time.min))
    mean_day = (days - 1) / 2
    sum_sq_deviations = days * (days * days - 1) / 12
    mean_forecast_day = days + (days_ahead - 1) / 2
    return (
        versions.filter(f"ts >= {start_ms} AND ts < {start_ms + days * DAY_MS}")
        .groupBy(range_of(split_points).alias("range_id"))
        .agg(
            F.expr("count(*) AS cells"),
            F.expr(f"sum((ts - {start_ms}) DIV {DAY_MS}) AS day_sum"),
        )
        .selectExpr(
            "range_id",
            "cells",
            f"(day_sum - {mean_day}D * cells) / {sum_sq_deviations}D AS slope",
        )
        .selectExpr("*", f"cells / {days} - slope * {mean_day}D AS intercept")
        .selectExpr(
            "*",
            f"greatest({days_ahead} * (intercept + slope * {mean_forecast_day}D), 0D) AS forecast_cells",
        )
    )
