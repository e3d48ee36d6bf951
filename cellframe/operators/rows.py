"""Pivot cells into wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cellframe.functions.quoting import quoted, text_literal
from cellframe.functions.text import parse_text


def current_value(family: str, qualifier: str) -> Column:
    """Build an aggregate over a row's versions that returns a column's current value, or null if it has no cell."""
    predicate = (
        f"qualifier = {text_literal(qualifier)} AND family = {text_literal(family)}"
    )
    return F.expr(
        f"(max(struct(ts, value)) FILTER (WHERE {predicate})).value AS {quoted(qualifier)}"
    )


def to_rows(
    versions: DataFrame, family: str, qualifiers: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per key with a cell in the family, with a string column per qualifier and the given aggregates.

    Versions are resolved and pivoted in the same aggregation, so this needs a single shuffle of one record per row.
    """
    return (
        versions.filter(F.col("family") == family)
        .groupBy("rowkey")
        .agg(
            *(current_value(family, qualifier) for qualifier in qualifiers),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )


def to_typed_rows(versions: DataFrame, family: str, schema: StructType) -> DataFrame:
    """Apply :func:`to_rows` and cast to the schema's types. In non-string columns, empty strings become null;
    other unparseable values also become null and are counted in ``bad_values``."""
    typed_columns, invalid_count = [], F.lit(0)
    for field in schema:
        raw = F.col(quoted(field.name))
        if isinstance(field.dataType, StringType):
            typed_columns.append(raw)
            continue
        parsed = parse_text(raw, field.dataType)
        typed_columns.append(parsed.alias(field.name))
        invalid_count += F.when((raw != "") & parsed.isNull(), 1).otherwise(0)
    return to_rows(versions, family, schema.names).select(
        "rowkey", *typed_columns, invalid_count.alias("bad_values")
    )
