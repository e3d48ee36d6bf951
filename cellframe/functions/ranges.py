"""Range partitioning of row keys.

Split points divide the key space into ranges ``[start, end)``. Spark compares strings by their UTF-8 bytes, which
matches Python's ``str`` ordering, so split points can be sorted in either Spark or Python.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellframe.functions.quoting import quoted, text_literal

# Nested comparisons are the fastest lookup, but above this limit the JVM stops compiling the generated code.
MAX_NESTED_SPLIT_POINTS = 63


def range_of(split_points: Iterable[str], key_col: str = "rowkey") -> Column:
    """Return the key's range ID, the number of split points less than or equal to it, without a join."""
    bounds = sorted(split_points)
    if len(bounds) > MAX_NESTED_SPLIT_POINTS:
        return bucket_index(
            F.col(key_col),
            F.from_json(F.lit(json.dumps(bounds)), "array<string>"),
            len(bounds),
        )

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{quoted(key_col)} < {text_literal(bounds[mid])}"
        return f"IF({condition}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    # With a single range the result is always 0, but it must not be a literal: on write, Spark drops a sort whose
    # leading partition column is constant, which would leave the files unsorted.
    return F.expr(
        build_search_sql(0, len(bounds))
        if bounds
        else f"IF({quoted(key_col)} < '', 1, 0)"
    )


def bucket_index(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the elements ``<= value`` by binary search of ``bounds``, a sorted array of length ``num_bounds``."""
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(num_bounds, 1).bit_length()))
    )
    return F.aggregate(
        F.expr(f"array({steps})"),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
