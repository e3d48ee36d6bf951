"""Compact, mergeable sketches of a table's keys and values that answer queries without shuffling the keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellframe.functions.ranges import range_of

ALL_RANGES = -1

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Per-partition sketches are pre-aggregated into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 512
# Four keys per 64-bit word and six bits per key give a false positive rate of about 0.4%.
_FILTER_KEYS_PER_WORD = 4
_FILTER_BITS_PER_KEY = 6


def find_hot_keys(rows: DataFrame, min_share: float) -> DataFrame:
    """Return every key with at least ``min_share`` of all rows and none below half of that, with ``estimated_rows``.

    The frequent-items sketch is sized so that the count error is below a fifth of ``min_share`` of the rows.
    """
    capacity = math.ceil(20 / min_share)
    return (
        rows.groupBy(F.expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
        .agg(
            F.expr(f"approx_top_k_accumulate(rowkey, {capacity}) AS sketch"),
            F.expr("count(*) AS total_rows"),
        )
        # Group by a constant: unlike a global aggregate, it is not evaluated when there are no sketches to merge.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.expr("sum(total_rows) AS total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {capacity})) AS (rowkey, estimated_rows)",
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * min_share))
    )


def key_count_sketches(rows: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the keys in each ``range_id``."""
    sketch = F.hll_sketch_agg(F.xxhash64("rowkey"), _DISTINCT_SKETCH_BITS)
    return rows.groupBy(range_of(split_points).alias("range_id")).agg(
        sketch.alias("sketch")
    )


def key_counts(existing_sketches: DataFrame, new_sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per range before and after merging two :func:`key_count_sketches` results.

    An extra row with range id :data:`ALL_RANGES` holds the totals for the whole table.
    """
    total_row = existing_sketches.sparkSession.sql(f"SELECT {ALL_RANGES} AS range_id")
    return (
        existing_sketches.withColumn("before", F.col("sketch"))
        .unionByName(new_sketches, allowMissingColumns=True)
        .withColumn("range_id", F.expr(f"explode(array(range_id, {ALL_RANGES}))"))
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("range_id")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("before")).alias("keys_before"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("keys_after"),
        )
    )


def key_filter(rows: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the keys, with columns ``word``, ``bits`` and ``words`` (the filter length).

    The filter is a DataFrame probed with a join, so it does not need to fit in a single machine's memory.
    """
    num_keys = rows.agg(F.approx_count_distinct("rowkey")).collect()[0][0]
    num_words = num_keys // _FILTER_KEYS_PER_WORD + 1
    word_index, bitmask = _bloom_address_sql(num_words)
    bloom_filter = rows.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or({bitmask}) AS bits")
    )
    return bloom_filter.selectExpr("*", f"{num_words}L AS words")


def probe_key_filter(keys: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` to rows with distinct keys. False positives are possible, but false negatives are not."""
    first_row = bloom_filter.select("words").first()
    word_index, bitmask = _bloom_address_sql(first_row.words if first_row else 1)
    return (
        keys.selectExpr("*", f"{word_index} AS word", f"{bitmask} AS wanted")
        .join(bloom_filter, "word", "left")
        .select(*keys.columns, F.expr("(bits & wanted) <=> wanted AS maybe_stored"))
    )


def _bloom_address_sql(num_words: int) -> tuple[str, str]:
    """Build SQL for a key's word index and bitmask. Each bit position comes from six bits of a second hash."""
    positions = (
        f"INT(shiftright(xxhash64(1, rowkey), {6 * i}) & 63)"
        for i in range(_FILTER_BITS_PER_KEY)
    )
    return f"pmod(xxhash64(rowkey), {num_words}L)", " | ".join(
        f"shiftleft(1L, {pos})" for pos in positions
    )


def value_sizes(versions: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Return each column's version count, and the maximum and the named quantiles of its value sizes in bytes.

    Uses a histogram of sizes, which stays small because n distinct sizes require n * n / 2 bytes of values.
    """
    histogram = versions.groupBy(
        "family", "qualifier", F.expr("BIGINT(octet_length(value)) AS bytes")
    ).count()
    column_window = Window.partitionBy("family", "qualifier")
    cumulative_share = F.sum("count").over(column_window.orderBy("bytes")) / F.sum(
        "count"
    ).over(column_window)
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy("family", "qualifier")
        .agg(
            F.sum("count").alias("cells"),
            F.max("bytes").alias("max_bytes"),
            *(
                F.min(F.when(F.col("share") >= q, F.col("bytes"))).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )
