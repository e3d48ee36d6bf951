"""Unload job: query a cell table's current rows with SQL and write the result to a regular table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellframe.functions.quoting import quoted
from cellframe.model import TableName
from cellframe.operators.mapping import ColumnMapping
from cellframe.operators.rows import to_typed_rows
from cellframe.storage.sink_table import SinkTable
from cellframe.storage.table import CellTable


def mapped_rows(table: CellTable, mapping: ColumnMapping) -> DataFrame:
    """Return one row per key with a cell in the mapping's family: the key as a string and each qualifier's current
    value cast to the mapping's schema. Missing cells and values that cannot be cast are null.
    """
    schema = StructType(
        [mapping.schema[name] for name in mapping.schema.names if name in mapping.slots]
    )
    typed_df = to_typed_rows(table.versions(), mapping.family, schema)
    positional_df = typed_df.toDF(*(f"_{i}" for i in range(len(typed_df.columns))))
    return positional_df.select(positional_df.columns[:-1]).toDF(
        mapping.key, *schema.names
    )


def query_rows(table: CellTable, mapping: ColumnMapping, query: str) -> DataFrame:
    """Run a query in which the unqualified table name resolves to its :func:`mapped_rows`.

    The name is bound in a CTE, so no existing view or table in the session is replaced.
    """
    view = f"rows_{uuid.uuid4().hex}"
    mapped_rows(table, mapping).createTempView(view)
    try:
        cte = f"WITH {quoted(table.name.name)} AS (SELECT * FROM {view})"
        return table.spark.sql(f"{cte} SELECT * FROM (\n{query.strip().rstrip(';')}\n)")
    finally:
        table.spark.catalog.dropTempView(view)


def unload(
    table: CellTable,
    mapping: ColumnMapping,
    query: str,
    output: TableName,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite ``output`` with the result of :func:`query_rows`, creating it if needed. The cell table is only read.

    Existing rows are kept until the new ones are written, so the query can read them and a failure leaves them intact.
    """
    table.recover()
    SinkTable(table.spark, output, file_format).write(
        query_rows(table, mapping, query), options, truncate=True
    )
