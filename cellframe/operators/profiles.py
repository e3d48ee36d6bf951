"""Profiling for schemaless tables, plus checksums and samples for reconciling two copies of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellframe.functions.ranges import range_of
from cellframe.model import CELL_COLUMNS
from cellframe.operators.skew import join_unique
from cellframe.operators.versions import current_cells


def column_profile(versions: DataFrame) -> DataFrame:
    """Return each column's stored row count and time range, and the fill rate and cardinality of its current cells."""
    total_keys = versions.agg(F.count_distinct("rowkey")).scalar()
    return (
        current_cells(versions, stored_rows=F.count("*"), first_ts=F.min("ts"))
        .groupBy("family", "qualifier")
        .agg(
            F.expr("sum(stored_rows) AS stored_rows"),
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("count(*) AS row_keys"),
            F.expr("count_if(value = '') AS empty_values"),
            F.expr("count(DISTINCT value) AS distinct_values"),
            F.expr("BIGINT(max(octet_length(value))) AS max_bytes"),
        )
        .withColumn("fill_rate", F.col("row_keys") / total_keys)
    )


def largest_rows(versions: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by text bytes across all versions, ranked from 1, with ties ordered by key."""
    text_bytes = " + ".join(
        f"BIGINT(octet_length({name}))" for name in CELL_COLUMNS[:-1]
    )
    sort_order = [F.desc("stored_bytes"), F.asc("rowkey")]
    return (
        versions.groupBy("rowkey")
        .agg(
            F.expr(f"sum({text_bytes}) AS stored_bytes"),
            F.expr("count(*) AS stored_rows"),
            F.expr("count(DISTINCT family, qualifier) AS column_count"),
            F.expr("BIGINT(max(octet_length(value))) AS max_value_bytes"),
        )
        .orderBy(*sort_order)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("size_rank"), "*"
        )
    )


def range_checksums(versions: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Return the number of current cells and the sum of their 32-bit digests per range, including empty ranges.

    The sum is independent of row order and file layout and excludes write timestamps, so copies with the same
    current values have matching checksums regardless of how they were loaded.
    """
    hash_input = "concat_ws(char(10), rowkey, family, qualifier, value)"
    digests = current_cells(versions).select(
        range_of(split_points).alias("range_id"),
        F.expr(
            f"CAST(conv(left(md5({hash_input}), 8), 16, 10) AS DECIMAL(28, 0)) AS digest"
        ),
    )
    all_ranges = versions.sparkSession.range(
        len(split_points) + 1, numPartitions=1
    ).selectExpr("INT(id) AS range_id")
    return (
        digests.unionByName(all_ranges, allowMissingColumns=True)
        .groupBy("range_id")
        .agg(
            F.expr("count(digest) AS cells"),
            F.expr("CAST(coalesce(sum(digest), 0) AS DECIMAL(38, 0)) AS checksum"),
        )
    )


def audit_sample(
    versions: DataFrame, split_points: Sequence[str], rows_per_range: int
) -> DataFrame:
    """Return the current cells of each range's ``rows_per_range`` lowest-MD5 keys, with the range's key count.

    Sampling is deterministic and depends only on the keys, so every copy of a table yields the same rows.
    """
    keys = (
        versions.select("rowkey")
        .distinct()
        .withColumn("range_id", range_of(split_points))
    )
    hash_window = Window.partitionBy("range_id").orderBy(F.md5("rowkey"), "rowkey")
    sampled_keys = keys.withColumn("draw", F.row_number().over(hash_window)).filter(
        F.col("draw") <= rows_per_range
    )
    range_counts = keys.groupBy("range_id").agg(F.count("*").alias("range_keys"))
    sampled_with_counts = sampled_keys.drop("draw").join(range_counts, "range_id")
    cells = current_cells(
        join_unique(versions.select(*CELL_COLUMNS), sampled_with_counts, ["rowkey"])
    )
    return cells.select("range_id", *CELL_COLUMNS, "range_keys")
