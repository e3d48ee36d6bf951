"""Compare the cells a source would write with a table's current contents."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions.times import is_expired
from cellframe.model import CELL_KEY, WritePath
from cellframe.operators.cells import to_cells, resolve_source_rows
from cellframe.operators.mapping import ColumnMapping
from cellframe.operators.rows import current_value
from cellframe.operators.versions import current_cells


def filter_columns(
    versions: DataFrame, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Filter versions to the given qualifiers of one column family."""
    return versions.filter(
        (F.col("family") == family) & F.col("qualifier").isin(list(qualifiers))
    )


def with_stored_value(
    cells: DataFrame, versions: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``stored_value`` and ``stored_ts`` to distinct cells. The join key is unique on both sides, so it has no skew."""
    stored = current_cells(versions).selectExpr(
        *CELL_KEY, "value AS stored_value", "ts AS stored_ts"
    )
    return cells.join(stored, list(CELL_KEY), how)


def reconcile(expected: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the 'equal', 'different', 'missing' and 'extra' cells per qualifier, with an example row key for each."""
    status_expr = """CASE WHEN stored_value IS NULL THEN 'missing' WHEN value IS NULL THEN 'extra'
                     WHEN value = stored_value THEN 'equal' ELSE 'different' END AS status"""
    return (
        with_stored_value(expected, versions, "full")
        .groupBy("qualifier", F.expr(status_expr))
        .agg(F.count("*").alias("cells"), F.min("rowkey").alias("first_key"))
    )


def summarize_load_effects(
    source: DataFrame, mapping: ColumnMapping, versions: DataFrame, ts: int, cutoff: int
) -> DataFrame:
    """Count ``cells`` per ``effect`` for every ``mode`` and ``path`` of a load at ``ts``, in a single pass.

    The effect is 'added', 'changed', 'unchanged', 'removed' or 'overruled'. A cell is 'overruled' if its incoming
    value would be shadowed by a newer stored version.
    """
    upsert_cells, bulk_cells = (
        to_cells(source, mapping, path, ts).selectExpr(*CELL_KEY, f"value AS {path}")
        for path in WritePath
    )
    cells = upsert_cells.join(bulk_cells, list(CELL_KEY), "full").join(
        current_cells(versions), list(CELL_KEY), "full"
    )

    def effect_expr(incoming_col: str, keep_stored: bool) -> str:
        return f"""CASE WHEN value IS NULL THEN IF({incoming_col} IS NULL, NULL, 'added')
                        WHEN {incoming_col} IS NULL THEN IF({keep_stored}, 'unchanged', 'removed')
                        WHEN {incoming_col} = value THEN 'unchanged'
                        WHEN {keep_stored} AND (ts, value) > ({ts:d}L, {incoming_col}) THEN 'overruled' ELSE 'changed' END"""

    # Count each row's effects twice: with its stored cells retained and with them deleted. Purge mode picks one of
    # the two, depending on whether the row has expired.
    outcomes = list(
        product(WritePath, ("added", "changed", "unchanged", "removed", "overruled"))
    )
    counts_by_key = cells.groupBy("rowkey").agg(
        F.bool_or(is_expired(cutoff)).alias("expired"),
        *(
            F.expr(f"count_if({effect_expr(path, True)} = '{effect}') AS kept_{i}")
            for i, (path, effect) in enumerate(outcomes)
        ),
        *(
            F.expr(f"count_if({effect_expr(path, False)} = '{effect}') AS gone_{i}")
            for i, (path, effect) in enumerate(outcomes)
        ),
    )
    total_exprs = ", ".join(
        f"struct('{mode}' AS mode, '{path}' AS path, '{effect}' AS effect, sum({count_expr}) AS cells)"
        for i, (path, effect) in enumerate(outcomes)
        for mode, count_expr in (
            ("append", f"kept_{i}"),
            ("truncate", f"gone_{i}"),
            ("purge", f"IF(expired, gone_{i}, kept_{i})"),
        )
    )
    return (
        counts_by_key.agg(F.expr(f"array({total_exprs}) AS totals"))
        .selectExpr("inline(totals)")
        .filter("cells > 0")
    )


def compute_snapshot_actions(
    snapshot: DataFrame, mapping: ColumnMapping, versions: DataFrame
) -> DataFrame:
    """Return the ``action`` (insert, update, delete or keep) that syncs the table to the snapshot, per key in either.

    The result also includes the snapshot values in the mapping's slots, with nulls as empty strings, and
    ``stored_ts``, the latest write timestamp of any mapped column.
    """
    slots = mapping.slots
    desired = resolve_source_rows(snapshot, mapping, WritePath.BULK).selectExpr(
        "rowkey",
        "true AS wanted",
        *(f"coalesce({slot}, '') AS {slot}" for slot in slots.values()),
    )
    is_mapped = (F.col("family") == mapping.family) & F.col("qualifier").isin(
        list(slots)
    )
    stored = versions.groupBy("rowkey").agg(
        F.lit(True).alias("stored"),
        F.max(F.when(is_mapped, F.col("ts"))).alias("stored_ts"),
        *(
            current_value(mapping.family, qualifier).alias(f"stored_{slot}")
            for qualifier, slot in slots.items()
        ),
    )
    unchanged_expr = (
        " AND ".join(f"{slot} = stored_{slot}" for slot in slots.values()) or "true"
    )
    action_expr = f"""CASE WHEN stored IS NULL THEN 'insert' WHEN wanted IS NULL THEN 'delete'
                      WHEN {unchanged_expr} THEN 'keep' ELSE 'update' END AS action"""
    return desired.join(stored, "rowkey", "full").selectExpr(
        "rowkey", action_expr, "stored_ts", *slots.values()
    )
