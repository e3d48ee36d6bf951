"""Skew-resistant joins for data in which a hot key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.scratch import materialize

BROADCAST_BYTES = 64 << 20
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 2_000
SAMPLE_FRACTION = 0.01


def fits_broadcast(size: int | None) -> bool:
    """Return whether a measured size in bytes is within the broadcast threshold."""
    return size is not None and size <= BROADCAST_BYTES


def join_unique(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    other_size: int | None = None,
) -> DataFrame:
    """Join skewed ``rows`` with ``other``, which has at most one row per key, as an inner, left, semi or anti join.

    ``other`` is broadcast if ``other_size``, a measured upper bound in bytes, is within the threshold. Otherwise
    hot keys use a broadcast join against their few matching rows, and only the remaining rows are shuffled. Spark's
    built-in skew join optimization is not enough here: it does not apply when one side is aggregated on the join
    key. The join key columns must have the same types on both sides.
    """
    on = list(on)
    if fits_broadcast(other_size):
        return rows.join(F.broadcast(other), on, how)
    hash_expr = f"xxhash64({', '.join(on)})"
    hot_hashes = _estimate_hot_key_hashes(rows, hash_expr)
    if not hot_hashes:
        return rows.join(other, on, how)
    is_hot = F.expr(f"{hash_expr} IN ({', '.join(map(str, hot_hashes))})")
    hot_joined = rows.filter(is_hot).join(F.broadcast(other.filter(is_hot)), on, how)
    return hot_joined.unionByName(
        rows.filter(~is_hot).join(other.filter(~is_hot), on, how)
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter to rows whose ``rowkey`` is in ``keys`` if the keys can be broadcast; otherwise return all rows.

    Apply before aggregating by key to avoid shuffling rows that a later join would drop.
    """
    key_set = materialize(keys.select("rowkey").distinct())
    return (
        rows.join(F.broadcast(key_set.rows), "rowkey", "left_semi")
        if fits_broadcast(key_set.size)
        else rows
    )


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate matching all rows with a hot key, or a literal false if there are no hot keys."""
    hash_expr = f"xxhash64({', '.join(key)})"
    hot_hashes = _estimate_hot_key_hashes(rows, hash_expr)
    return F.expr(
        f"{hash_expr} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )


def deduplicate_hot_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate only heavily duplicated rows. All other rows pass through without a shuffle."""
    is_hot = has_hot_key(rows, rows.columns)
    return rows.filter(~is_hot).unionByName(rows.filter(is_hot).distinct())


def _estimate_hot_key_hashes(rows: DataFrame, hash_expr: str) -> list[int]:
    """Estimate the hashes of the most frequent keys from a sample. Sampling affects the plan, never the results."""
    sampled = rows.selectExpr(f"{hash_expr} AS fingerprint").sample(
        SAMPLE_FRACTION, seed=0
    )
    hot_keys = (
        sampled.groupBy("fingerprint")
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.fingerprint for row in hot_keys.collect()]
