"""Retention analysis: determine what a purge would delete.

A row expires when any of its *current* cells expires, and the entire row is then deleted, including unexpired
cells. Overwritten versions are ignored, so a row whose columns have all been rewritten is retained.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellframe.functions.quoting import text_literal
from cellframe.functions.times import DAY_MS, is_expired, retention_cutoff
from cellframe.model import CELL_KEY
from cellframe.operators.skew import join_unique
from cellframe.operators.versions import current_times
from cellframe.scratch import materialize

_OLDEST = "min(ts) FILTER (WHERE ts >= 0) AS oldest_ts"


def expired_rows(versions: DataFrame, cutoff: int) -> DataFrame:
    """Return each expired row's counts of expired and unexpired current cells and its oldest expired timestamp."""
    expired = is_expired(cutoff)
    return (
        current_times(versions)
        .groupBy("rowkey")
        .agg(
            F.count_if(expired).alias("expired_cells"),
            F.count_if(~expired).alias("fresh_cells"),
            F.expr(_OLDEST),
        )
        .filter("expired_cells > 0")
    )


def row_ages(versions: DataFrame, cutoff: int, current: bool = False) -> DataFrame:
    """Return each row's column count, the timestamp of its oldest current cell and whether it has expired.

    Set ``current`` to skip a shuffle when the input contains only the current version of each cell.
    """
    return (
        (versions if current else current_times(versions))
        .groupBy("rowkey")
        .agg(
            F.count("*").alias("column_count"),
            F.min("ts").alias("oldest_ts"),
            F.bool_or(is_expired(cutoff)).alias("expired"),
        )
    )


def columns_lost(versions: DataFrame, cutoff: int) -> DataFrame:
    """For each row with an expired version, count the columns whose versions have all expired."""
    expired = is_expired(cutoff)
    cells = versions.groupBy(*CELL_KEY).agg(
        F.bool_and(expired).alias("lost"), F.bool_or(expired).alias("touched")
    )
    return (
        cells.filter("touched")
        .groupBy("rowkey")
        .agg(F.count_if("lost").alias("columns_lost"))
    )


def find_unapplied_deletes(versions: DataFrame, deletes: DataFrame) -> DataFrame:
    """Find rows that are still stored despite a delete (``rowkey``, ``ts``), using the latest delete per key.

    ``versions_left`` counts versions the delete should have removed; ``versions_since`` counts those written later.
    """
    latest = materialize(
        deletes.dropna().groupBy("rowkey").agg(F.max("ts").alias("deleted_at"))
    )
    return (
        join_unique(
            versions.select("rowkey", "ts"),
            latest.rows,
            ["rowkey"],
            other_size=latest.size,
        )
        .groupBy("rowkey", "deleted_at")
        .agg(
            F.expr("count_if(ts <= deleted_at) AS versions_left"),
            F.expr("count_if(ts > deleted_at) AS versions_since"),
        )
    )


def purge_impact(
    versions: DataFrame,
    as_of: date,
    zones: Sequence[str],
    retention_days: Sequence[int],
) -> DataFrame:
    """Compute the cutoff and purge counts for every time zone and retention period in a single table scan."""
    policies = [
        (zone, days, retention_cutoff(as_of, days, zone))
        for zone, days in product(zones, retention_days)
    ]
    fresh_counts = (
        F.expr(f"count_if(ts >= {cutoff}) AS fresh_{i}")
        for i, (_, _, cutoff) in enumerate(policies)
    )
    rows = (
        current_times(versions)
        .groupBy("rowkey")
        .agg(F.expr(_OLDEST), F.expr("count(*) AS cells"), *fresh_counts)
    )
    policy_structs = ", ".join(
        f"""struct(
            {text_literal(zone)} AS zone, {days:d} AS days, {cutoff}L AS cutoff_ms,
            count_if(oldest_ts < {cutoff}) AS rows_deleted,
            count(*) - count_if(oldest_ts < {cutoff}) AS rows_kept,
            coalesce(sum(cells) FILTER (WHERE oldest_ts < {cutoff}), 0) AS cells_deleted,
            coalesce(sum(fresh_{i}) FILTER (WHERE oldest_ts < {cutoff}), 0) AS fresh_cells_lost)"""
        for i, (zone, days, cutoff) in enumerate(policies)
    )
    return rows.agg(F.expr(f"array({policy_structs}) AS outcomes")).selectExpr(
        "inline(outcomes)"
    )


def purge_calendar(versions: DataFrame, days: int) -> DataFrame:
    """Forecast the rows deleted and remaining per UTC date under a daily purge, assuming no further loads."""
    rows = (
        current_times(versions)
        .groupBy("rowkey")
        .agg(F.expr(_OLDEST), F.expr("count(*) AS cells"))
    )
    purge_date = F.expr(
        f"date_from_unix_date(try_cast(oldest_ts DIV {DAY_MS} + {days:d} AS INT)) AS purge_date"
    )
    daily_counts = rows.groupBy(purge_date).agg(
        F.count("*").alias("row_keys"), F.sum("cells").alias("cells")
    )
    # The data is now aggregated to one row per day, so an unpartitioned window is safe.
    later_dates = Window.orderBy(F.desc_nulls_first("purge_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_left = F.coalesce(F.sum("row_keys").over(later_dates), F.lit(0))
    return daily_counts.withColumn("rows_left", rows_left).filter(
        "purge_date IS NOT NULL"
    )
