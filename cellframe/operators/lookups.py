"""Batch read operators: point lookups, as-of lookups, prefix scans and range scans.

``lookup_id`` is unique within each batch of requests, and every request produces exactly one output row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.operators.ordered import OrderedGroups
from cellframe.operators.rows import current_value
from cellframe.operators.skew import join_unique, prefilter_by_keys
from cellframe.scratch import materialize

# The byte 0xFF never occurs in UTF-8, so it sorts after every key and after any suffix appended to a prefix.
_MAX_KEY_SENTINEL = "X'FF'"


def get_rows(
    versions: DataFrame, requests: DataFrame, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """For each (``lookup_id``, ``rowkey``), return whether the row exists in any family and its current values."""
    values = (current_value(family, qualifier) for qualifier in qualifiers)
    rows = materialize(
        prefilter_by_keys(versions, requests)
        .groupBy("rowkey")
        .agg(F.lit(True).alias("found"), *values)
    )
    results = join_unique(
        requests.select("lookup_id", "rowkey"), rows.rows, ["rowkey"], "left", rows.size
    )
    return results.drop("rowkey").fillna(False, ["found"])


def get_as_of(
    versions: DataFrame, requests: DataFrame, family: str, qualifier: str
) -> DataFrame:
    """For each (``lookup_id``, ``rowkey``, ``ts``), return one column's ``value`` and ``ts`` as of that time.

    Writes and requests are unioned into one timeline per key, and each request takes the preceding write.
    This requires a sort, but avoids a join on the key that would match every request with every version.
    """
    filtered = versions.filter(
        (F.col("family") == family) & (F.col("qualifier") == qualifier)
    )
    writes = (
        prefilter_by_keys(filtered, requests)
        .groupBy("rowkey", "ts")
        .agg(F.max("value").alias("value"))
    )
    events = writes.unionByName(
        requests.select("rowkey", "ts", "lookup_id"), allowMissingColumns=True
    )
    # Writes have a null lookup_id, so they sort before requests with the same timestamp.
    timeline = OrderedGroups(
        materialize(events), group=["rowkey"], order=["ts", "lookup_id"]
    )
    matched = timeline.scan(
        timeline.rows,
        previous={"seen": "IF(lookup_id IS NULL, struct(value, ts), NULL)"},
    )
    return matched.filter("lookup_id IS NOT NULL").select(
        "lookup_id", "seen.value", "seen.ts"
    )


def scan_prefixes(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """For each (``lookup_id``, ``prefix``), return the matching row and cell counts and the min and max keys."""
    keys = versions.groupBy("rowkey").agg(
        F.count_distinct("family", "qualifier").alias("cells")
    )
    spans = requests.selectExpr(
        "lookup_id",
        "coalesce(CAST(prefix AS BINARY), X'') AS start",
        f"coalesce(concat(CAST(prefix AS BINARY), {_MAX_KEY_SENTINEL}), X'') AS stop",
    )
    results = _summarize_spans(keys, spans, {"cells": "sum"}).fillna(0, ["cells"])
    return results.select("lookup_id", "row_keys", "cells", "first_key", "last_key")


def scan_ranges(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """For each (``lookup_id``, ``start_key``, ``stop_key``), return the row count in ``[start, stop)``, the min
    and max keys and the latest write timestamp. A null or empty bound is treated as unbounded.
    """
    keys = versions.groupBy("rowkey").agg(F.max("ts").alias("last_ts"))
    spans = requests.selectExpr(
        "lookup_id",
        "coalesce(CAST(start_key AS BINARY), X'') AS start",
        f"coalesce(CAST(nullif(stop_key, '') AS BINARY), {_MAX_KEY_SENTINEL}) AS stop",
    )
    return _summarize_spans(keys, spans, {"last_ts": "max"})


def _summarize_spans(
    keys: DataFrame, spans: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Aggregate the keys in each span ``[start, stop)`` without a range join.

    The span bounds split the key space into disjoint intervals (``gap``), so each key is counted once. Intervals
    are rolled up into a segment tree, where any span is covered by at most two nodes per level. The cost is thus
    independent of span width and overlap. ``measures`` maps column names to sum, min or max.
    """
    agg_funcs = {"row_keys": "sum", "first_key": "min", "last_key": "max", **measures}
    agg_exprs = [
        F.expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()
    ]

    key_points = keys.selectExpr(
        "CAST(rowkey AS BINARY) AS place", "true AS is_key", "rowkey", *measures
    )
    bounds = spans.selectExpr(
        "lookup_id",
        "false AS is_key",
        "stack(2, false, start, true, stop) AS (is_stop, place)",
    )
    with materialize(
        key_points.unionByName(bounds, allowMissingColumns=True)
    ) as points:
        ordered = OrderedGroups(
            points, group=[], order=["place", "is_key", "lookup_id", "is_stop"]
        )
        # Each bound is assigned the index of the interval that ends at it.
        intervals = materialize(
            ordered.scan(ordered.rows, totals={"gap": "IF(is_key, 0, 1)"})
            .selectExpr(
                "*",
                "IF(is_key, 1L, NULL) AS row_keys",
                "rowkey AS first_key",
                "rowkey AS last_key",
            )
            .groupBy("gap")
            .agg(
                *agg_exprs,
                F.expr("max(lookup_id) AS lookup_id"),
                F.expr("max(is_stop) AS is_stop"),
            )
        )

    height = intervals.count.bit_length()
    nodes = (
        intervals.rows.filter("row_keys > 0")
        .selectExpr("*", f"explode(sequence(0, {height})) AS level")
        .groupBy("level", F.expr("shiftright(gap, level) AS node"))
        .agg(*agg_exprs)
    )
    ranges = (
        intervals.rows.filter("lookup_id IS NOT NULL")
        .groupBy("lookup_id")
        .agg(
            F.expr("max(IF(is_stop, NULL, gap + 1)) AS low"),
            F.expr("max(IF(is_stop, gap + 1, NULL)) AS high"),
        )
    )
    joined = join_unique(
        _covering_nodes(ranges),
        nodes,
        ["level", "node"],
        "left",
        other_size=intervals.size * (height + 1),
    )
    return joined.groupBy("lookup_id").agg(*agg_exprs).fillna(0, ["row_keys"])


def _covering_nodes(ranges: DataFrame) -> DataFrame:
    """Return the segment tree nodes (``level``, ``node``) that exactly cover each lookup's leaves ``[low, high)``.

    At each level, the nodes fully inside the range are ``[first, after)``. A node at either end is selected when
    its sibling is outside the range, because its parent is then not fully contained. Lookups with an empty range
    are preserved with a null node.
    """
    return (
        ranges.selectExpr(
            "*",
            "explode(sequence(0, length(bin(greatest(high - low, 1))) - 1)) AS level",
        )
        .selectExpr(
            "*",
            "shiftright(low - 1, level) + 1 AS first",
            "shiftright(high, level) AS after",
        )
        .selectExpr(
            "*",
            """stack(2, IF(first < after AND first % 2 = 1, first, NULL),
                        IF(first < after AND after % 2 = 1, after - 1, NULL)) AS node""",
        )
        .filter("node IS NOT NULL OR low >= high")
        .select("lookup_id", "level", "node")
    )
