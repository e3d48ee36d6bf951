"""Cell version resolution: current values, historical values and changes over time.

These operators aggregate before shuffling, so a cell with a very large number of versions does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellframe.model import CELL_KEY, CELL_COLUMNS
from cellframe.operators.ordered import OrderedGroups
from cellframe.operators.skew import join_unique
from cellframe.scratch import materialize


def current_cells(versions: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Return each cell's current version with all its columns, plus the given aggregates over the cell's versions."""
    extra_columns = [name for name in versions.columns if name not in CELL_COLUMNS]
    latest_version = F.expr(
        f"max(struct({', '.join(['ts', 'value', *extra_columns])})) AS newest"
    )
    return (
        versions.groupBy(*CELL_KEY)
        .agg(
            latest_version,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .selectExpr(
            *CELL_KEY,
            *(f"newest.{name}" for name in ("value", "ts", *extra_columns)),
            *aggregates,
        )
    )


def current_times(versions: DataFrame) -> DataFrame:
    """Return each cell's latest ``ts``. Much cheaper than :func:`current_cells` because values are not read."""
    return versions.groupBy(*CELL_KEY).agg(F.expr("max(ts) AS ts"))


def distinct_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate versions by cell and ``ts``, keeping the greatest value."""
    return (
        versions.groupBy(*CELL_KEY, "ts")
        .agg(F.expr("max(value) AS value"))
        .selectExpr(*CELL_COLUMNS)
    )


def latest_versions(versions: DataFrame, max_versions: int) -> DataFrame:
    """Return each cell's latest ``max_versions`` distinct versions, numbered from 1 in ``version``.

    Spark applies the rank limit in each task before the shuffle, so no task receives all versions of a cell.
    """
    latest_first_window = Window.partitionBy(*CELL_KEY).orderBy(F.desc("ts"))
    ranked_df = distinct_versions(versions).withColumn(
        "version", F.row_number().over(latest_first_window)
    )
    return ranked_df.filter(F.col("version") <= max_versions)


def scan_time_range(versions: DataFrame, start: int, stop: int) -> DataFrame:
    """Return all versions with ``start <= ts < stop``. The predicate is pushed down to the Parquet reader."""
    return versions.filter(f"ts >= {start:d} AND ts < {stop:d}")


def scan_with_current_flag(versions: DataFrame, start: int, stop: int) -> DataFrame:
    """Like :func:`scan_time_range`, with an ``is_current`` flag on versions that are still current for their cell."""
    current_in_range_df = scan_time_range(
        current_cells(versions.filter(f"ts >= {start:d}")), start, stop
    )
    current_versions = materialize(
        current_in_range_df.selectExpr(*CELL_KEY, "struct(ts, value) AS winner")
    )
    joined_df = join_unique(
        scan_time_range(versions, start, stop),
        current_versions.rows,
        CELL_KEY,
        "left",
        current_versions.size,
    )
    return joined_df.selectExpr(
        *CELL_COLUMNS, "struct(ts, value) <=> winner AS is_current"
    )


def changes_between(versions: DataFrame, since: int, until: int) -> DataFrame:
    """Return the cells whose visible value just before ``until`` differs from their value just before ``since``."""
    return (
        versions.filter(f"ts < {until:d}")
        .groupBy(*CELL_KEY)
        .agg(
            F.expr(f"max(struct(ts, value)) FILTER (WHERE ts < {since:d}) AS old"),
            F.expr("max(struct(ts, value)) AS new"),
        )
        .filter("NOT old.value <=> new.value")
        .selectExpr(
            *CELL_KEY,
            "IF(old IS NULL, 'added', 'changed') AS change",
            "old.value AS old_value",
            "new.value AS new_value",
            "new.ts AS new_ts",
        )
    )


def value_history(versions: DataFrame) -> DataFrame:
    """Return each cell's SCD Type 2 history: ``[valid_from, valid_to)`` intervals of one value, with version counts."""
    ordered_versions = OrderedGroups(
        materialize(distinct_versions(versions)), group=CELL_KEY, order=["ts"]
    )
    lag_lead_df = ordered_versions.scan(
        ordered_versions.rows,
        totals={"position": "1"},
        previous={"value_before": "value"},
        following={"successor": "struct(ts, value)"},
    )
    boundaries_df = lag_lead_df.selectExpr(
        "*",
        "NOT value_before <=> value AS opens",
        "IF(successor.value <=> value, NULL, struct(position, successor.ts AS valid_to)) AS close",
    ).filter("opens OR close IS NOT NULL")
    return (
        ordered_versions.scan(boundaries_df, following={"later_close": "close"})
        .filter("opens")
        .selectExpr(
            *CELL_KEY,
            "value",
            "ts AS valid_from",
            "coalesce(close, later_close).valid_to AS valid_to",
            "coalesce(close, later_close).position - position + 1 AS versions",
        )
    )
