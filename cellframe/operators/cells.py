"""Convert source rows to cells.

Rows are deduplicated by key before being unpivoted into cells, so shuffles move one record per key instead of one
per value. Deduplication uses aggregation, which reduces a hot key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.functions.quoting import quoted, text_literal
from cellframe.model import CELL_COLUMNS, WritePath
from cellframe.operators.mapping import ColumnMapping


def dedup_by_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key by ``order_by`` (nulls lowest), and add the key's row count as ``source_rows``."""
    key_cols = [key] if isinstance(key, str) else key
    value_cols = [name for name in df.columns if name not in key_cols]
    sort_fields = (
        ", ".join(map(quoted, dict.fromkeys([*order_by, *value_cols]))) or "NULL"
    )
    return (
        df.groupBy(*map(quoted, key_cols))
        .agg(
            F.expr(f"max(struct({sort_fields})) AS _winner"),
            F.expr("count(*) AS source_rows"),
        )
        .selectExpr(
            *map(quoted, key_cols),
            *(f"_winner.{quoted(name)}" for name in value_cols),
            "source_rows",
        )
    )


def resolve_source_rows(
    source: DataFrame,
    mapping: ColumnMapping,
    path: WritePath,
    sample_size: int | None = None,
) -> DataFrame:
    """Return one row per ``rowkey`` with the value the write path stores in each mapping slot, and ``source_rows``.

    If ``sample_size`` is set, the first ``sample_size`` rows of every input partition are also returned unmerged. They
    form single-row groups in the same aggregation, and are the only rows with a non-null ``sample_no``.
    """
    df = mapping.text_rows(source)
    group_cols = ["rowkey"]
    if sample_size is not None:
        # The low 33 bits of monotonically_increasing_id are the row number within the partition.
        explode_expr = f"explode(IF(sample_no % {1 << 33} < {sample_size:d}, array(NULL, sample_no), array(NULL)))"
        df = df.withColumn("sample_no", F.monotonically_increasing_id()).withColumn(
            "sample_no", F.expr(explode_expr)
        )
        group_cols.append("sample_no")
    if path is WritePath.BULK:
        return dedup_by_key(df, group_cols, mapping.order_slots).drop(
            *mapping.order_slots
        )
    latest_values = (
        last_non_null(slot, mapping.order_slots).alias(slot)
        for slot in mapping.slots.values()
    )
    return df.groupBy(*group_cols).agg(
        *latest_values, F.expr("count(*) AS source_rows")
    )


def last_non_null(value_col: str, order_by: Sequence[str]) -> Column:
    """Aggregate to the last non-null value by ``order_by``, breaking ties by the greatest value."""
    sort_fields = ", ".join([*order_by, value_col])
    return F.expr(
        f"(max(struct({sort_fields})) FILTER (WHERE {value_col} IS NOT NULL)).{value_col}"
    )


def row_cells(
    df: DataFrame, mapping: ColumnMapping, path: WritePath, ts: Column
) -> DataFrame:
    """Unpivot the mapping's slot columns into cells with timestamp ``ts``."""
    if path is WritePath.BULK:
        value_exprs = {
            qualifier: f"coalesce({slot}, '')"
            for qualifier, slot in mapping.slots.items()
        }
        value_exprs[mapping.key] = "rowkey"
    else:
        value_exprs = mapping.slots
    cells = unpivot_text(
        df.withColumn("ts", ts.cast("bigint")),
        ["rowkey", "ts"],
        dict(sorted(value_exprs.items())),
    )
    return (
        cells.filter("value IS NOT NULL")
        .withColumn("family", F.lit(mapping.family))
        .selectExpr(*CELL_COLUMNS)
    )


def to_cells(
    source: DataFrame, mapping: ColumnMapping, path: WritePath, ts: int
) -> DataFrame:
    """Return the cells written by loading ``source`` at timestamp ``ts``."""
    return row_cells(
        resolve_source_rows(source, mapping, path), mapping, path, F.lit(ts)
    )


def to_timestamped_cells(
    source: DataFrame, family: str, key: str, ts: str
) -> DataFrame:
    """Return a cell version for every non-null value, timestamped from the row's ``ts`` column.

    Rows are not deduplicated. Versions are resolved at read time, so a late-arriving row cannot hide a newer value.
    """
    mapping = ColumnMapping(source.schema, key, family, order_by=[ts], unstored=[ts])
    return row_cells(
        mapping.text_rows(source),
        mapping,
        WritePath.UPSERT,
        F.col(mapping.order_slots[0]),
    )


def unpivot_text(
    df: DataFrame, id_cols: Sequence[str], value_exprs: Mapping[str, str]
) -> DataFrame:
    """Unpivot ``value_exprs`` (qualifier to SQL expression) into ``qualifier`` and ``value`` columns, keeping nulls."""
    if not value_exprs:
        return df.selectExpr(*id_cols, "'' AS qualifier", "'' AS value").limit(0)
    stack_args = ", ".join(
        f"{text_literal(qualifier)}, {expr}" for qualifier, expr in value_exprs.items()
    )
    return df.selectExpr(
        *id_cols, f"stack({len(value_exprs)}, {stack_args}) AS (qualifier, value)"
    )


def encode_cells(cells: DataFrame) -> DataFrame:
    """Encode the four string columns as UTF-8 bytes for binary sinks."""
    return cells.selectExpr(
        *(f"CAST({name} AS BINARY) AS {name}" for name in CELL_COLUMNS[:-1]), "ts"
    )
