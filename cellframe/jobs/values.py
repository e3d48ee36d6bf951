"""Jobs that demonstrate how each data type is serialized to strings and exported to external sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellframe.jobs.warehouse import (
    LOAD_TS,
    read_keyed_updates,
    read_table,
    register_tables,
)
from cellframe.jobs.workspace import Workspace
from cellframe.model import CELL_COLUMNS, DEFAULT_FAMILY
from cellframe.operators.cells import encode_cells
from cellframe.operators.nested import json_cells, nested_cells
from cellframe.operators.versions import current_cells
from cellframe.plans.load import get_or_create_table
from cellframe.storage.connector import write_to_connector
from cellframe.storage.staging import WriteLayout

SCALAR_ACCOUNT_COLUMNS = (
    "account_id",
    "holder",
    "active",
    "opened_on",
    "line_count",
    "balance",
    "value",
    "ts",
    "device_tag",
)

LABELLED_DOCUMENTS_SQL = """
    SELECT doc_id AS rowkey, text, lang, source, quality, toxic FROM documents LEFT JOIN labels USING (doc_id)
"""

ORDER_LINES_SQL = """
    SELECT concat(l_orderkey, '|', l_linenumber) AS rowkey, l_linestatus, l_partkey, l_returnflag,
           CAST(l_shipdate AS DATE) AS l_shipdate, l_suppkey
    FROM lineitem WHERE l_linenumber IS NOT NULL
"""


def load_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the accounts' numeric, date, boolean and binary columns under a numeric key. The source columns
    ``value`` and ``ts`` do not conflict with the cell schema fields of the same name.
    """
    accounts = read_table(spark, data_dir, "accounts").select(*SCALAR_ACCOUNT_COLUMNS)
    return (
        Workspace(spark)
        .load(accounts, key="account_id")
        .versions()
        .select("rowkey", "qualifier", "value")
    )


def load_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each account's address fields and services into separate cells, such as ``services.0``."""
    accounts = read_table(spark, data_dir, "accounts")
    cells = nested_cells(
        accounts, "account_id", ["address", "services"], DEFAULT_FAMILY, LOAD_TS
    )
    return _upsert_account_cells(accounts, cells)


def load_json_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each account's JSON attributes as sparse columns named after the JSON keys."""
    accounts = read_table(spark, data_dir, "accounts")
    return _upsert_account_cells(
        accounts, json_cells(accounts, "account_id", "attrs", DEFAULT_FAMILY, LOAD_TS)
    )


def _upsert_account_cells(accounts: DataFrame, cells: DataFrame) -> DataFrame:
    """Upsert cells using key ranges from the account IDs, since sampling the cells would flatten each value twice."""
    spark = accounts.sparkSession
    target = get_or_create_table(
        spark,
        Workspace(spark).name(),
        accounts.selectExpr("STRING(account_id) AS rowkey"),
    )
    target.append(cells, WriteLayout.BY_RANGE)
    return target.versions().select("rowkey", "qualifier", "value")


def load_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load full documents with their labels, if any. Text is preserved byte for byte, including line breaks."""
    register_tables(spark, data_dir, "documents", "labels")
    cells = Workspace(spark).load(LABELLED_DOCUMENTS_SQL).versions()
    return cells.selectExpr(
        "rowkey", "qualifier", "value", "BIGINT(octet_length(value)) AS value_bytes"
    )


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load a fact table with duplicate keys and no ordering column. Deduplication keeps the lexicographically
    greatest value, so the result is deterministic."""
    register_tables(spark, data_dir, "lineitem")
    return (
        Workspace(spark)
        .load(ORDER_LINES_SQL)
        .versions()
        .select("rowkey", "qualifier", "value")
    )


def encode_cells_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current cells as UTF-8 bytes and return the exported data hex-encoded."""
    export_dir = Workspace(spark).folder("bytes")
    encoded_cells = encode_cells(
        current_cells(read_table(spark, data_dir, "stored_cells"))
    )
    encoded_cells.write.parquet(export_dir)
    binary_cols = CELL_COLUMNS[:-1]
    size_sql = " + ".join(f"BIGINT(length({name}))" for name in binary_cols)
    exported = spark.read.schema(encoded_cells.schema).parquet(export_dir)
    return exported.selectExpr(
        *(f"hex({name}) AS {name}_hex" for name in binary_cols),
        "ts",
        f"{size_sql} AS cell_bytes",
    )


def connector_write(
    spark: SparkSession,
    data_dir: str,
    output_format: str = "parquet",
    partitions: int | None = None,
) -> DataFrame:
    """Write the pending updates to a data source using their column mapping, and read back the output.

    A file format is used here in place of a connector to an external store.
    """
    workspace = Workspace(spark)
    source, mapping = read_keyed_updates(spark, data_dir)
    output_dir = workspace.folder("connector")
    write_to_connector(
        source, mapping, workspace.name(), output_format, partitions, path=output_dir
    )
    return spark.read.load(
        output_dir, output_format, mapping.stored_text(source).schema
    )
