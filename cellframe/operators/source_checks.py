"""Pre-load checks on a source: row count, column mapping, and key collisions and conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellframe.functions.keys import composite_key
from cellframe.functions.quoting import text_literal
from cellframe.operators.cells import last_non_null, unpivot_text
from cellframe.operators.mapping import KEY_FAMILY, ColumnMapping


def preview(source: DataFrame, order_by: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows in the given order (nulls last), with ``row_no`` and the source row count."""
    order = [F.asc_nulls_last(name) for name in order_by]
    source_rows = source.agg(F.count("*")).scalar()
    row_no = F.row_number().over(Window.orderBy(*order))
    return (
        source.orderBy(*order)
        .limit(limit)
        .select(row_no.alias("row_no"), "*", source_rows.alias("source_rows"))
    )


def mapping_report(source: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Return the target family, qualifier and type of each mapped column, along with its non-null count."""
    targets = {mapping.key: (KEY_FAMILY, "rowkey")} | {
        q: (mapping.family, s) for q, s in mapping.slots.items()
    }
    entries = ", ".join(
        f"struct({text_literal(name)} AS source_column, {text_literal(family)} AS cf, {text_literal(name)} AS col, "
        f"'string' AS type, count({alias}) AS filled_rows)"
        for name, (family, alias) in targets.items()
    )
    return (
        mapping.text_rows(source)
        .agg(F.expr(f"array({entries}) AS entries"))
        .selectExpr("inline(entries)")
    )


def find_key_collisions(
    source: DataFrame, fields: Sequence[str], row_id: str
) -> DataFrame:
    """Find composite keys produced by multiple combinations of field values, such as 'A|B','C' and 'A','B|C'.

    A colliding key must contain extra separators, so only rows with such keys are shuffled.
    """
    keyed = source.withColumn("rowkey", composite_key(*fields))
    return (
        keyed.filter(F.regexp_count("rowkey", F.lit("[|]")) >= len(fields))
        .groupBy("rowkey")
        .agg(
            F.count_distinct(*fields).alias("combinations"),
            F.count("*").alias("source_rows"),
            F.min(row_id).alias(f"first_{row_id}"),
        )
        .filter("combinations > 1")
    )


def find_key_conflicts(source: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Find (key, column) pairs where the key's distinct rows have conflicting values, including null vs. non-null."""
    values = unpivot_text(
        mapping.text_rows(source).distinct(), ["rowkey"], mapping.slots
    )
    return (
        values.groupBy("rowkey", "qualifier")
        .agg(
            F.expr("count(DISTINCT value) AS distinct_values"),
            F.expr("count_if(value IS NULL) AS null_rows"),
            F.expr("count(*) AS key_rows"),
        )
        .filter("distinct_values + least(null_rows, 1) > 1")
    )


def write_path_differences(source: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Return the cells that an upsert and a bulk load of the source would write differently, with the reason."""
    aliases = mapping.slots
    latest_row = F.expr(
        f"max(struct({', '.join([*mapping.order_slots, *aliases.values()])})) AS winner"
    )
    upsert_values = (
        last_non_null(alias, mapping.order_slots).alias(alias)
        for alias in aliases.values()
    )
    pairs = {
        q: f"struct({s} AS upsert_value, coalesce(winner.{s}, '') AS bulk_value)"
        for q, s in aliases.items()
    }
    return (
        unpivot_text(
            mapping.text_rows(source).groupBy("rowkey").agg(latest_row, *upsert_values),
            ["rowkey"],
            pairs,
        )
        .select("rowkey", "qualifier", "value.*")
        .filter("NOT upsert_value <=> bulk_value")
        .selectExpr(
            "*",
            "IF(upsert_value IS NULL, 'null_stored_as_empty', 'earlier_value_hidden') AS reason",
        )
    )
