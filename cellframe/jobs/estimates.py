"""Approximate statistics for capacity planning, computed from sketches much smaller than the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.jobs.warehouse import read_keyed_updates, read_split_points, read_table
from cellframe.jobs.workspace import Workspace
from cellframe.operators import sketches
from cellframe.operators.splits import estimate_split_points

PLANNED_RANGES = 16
HOT_KEY_MIN_SHARE = 0.005
SIZE_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 15 split points that divide the stored keys evenly into 16 ranges, each within 1% rank error."""
    return estimate_split_points(
        read_table(spark, data_dir, "stored_cells"), PLANNED_RANGES
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for at least 0.5% of all writes, in a single pass."""
    return sketches.find_hot_keys(
        read_table(spark, data_dir, "stored_cells"), HOT_KEY_MIN_SHARE
    )


def approx_value_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report value size percentiles and the maximum per column, for sizing files and detecting oversized cells."""
    return sketches.value_sizes(
        read_table(spark, data_dir, "stored_cells"), SIZE_QUANTILES
    )


def approx_keys_per_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count per key range before and after the pending updates. Range -1 is the table total.

    The stored keys are scanned once to build persisted sketches, which later loads can merge their own keys into.
    """
    split_points = read_split_points(spark, data_dir)
    stored_sketches_df = sketches.key_count_sketches(
        read_table(spark, data_dir, "stored_cells"), split_points
    )
    updates_df, _ = read_keyed_updates(spark, data_dir)
    return sketches.key_counts(
        _saved(stored_sketches_df, "key_counts"),
        sketches.key_count_sketches(updates_df, split_points),
    )


def approx_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag updated keys as definitely new or possibly stored, using a saved Bloom filter of about 3 bytes per key."""
    bloom_filter_df = _saved(
        sketches.key_filter(read_table(spark, data_dir, "stored_cells")), "key_filter"
    )
    updates_df, _ = read_keyed_updates(spark, data_dir)
    return sketches.probe_key_filter(
        updates_df.groupBy("rowkey").agg(F.count("*").alias("source_rows")),
        bloom_filter_df,
    )


def _saved(sketch_df: DataFrame, table_name: str) -> DataFrame:
    spark = sketch_df.sparkSession
    qualified_name = str(Workspace(spark).name(table_name))
    sketch_df.write.saveAsTable(qualified_name, "parquet")
    return spark.table(qualified_name)
