"""Read and write small metadata values as catalog table properties."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from cellframe.model import TableName

_PREFIX = "cellframe."


def describe_table(
    spark: SparkSession, name: TableName
) -> tuple[dict[str, Any], dict[str, Any]]:
    """Return the table's catalog metadata and its decoded cellframe properties."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )
    properties = {
        key.removeprefix(_PREFIX): json.loads(bytes.fromhex(value))
        for key, value in metadata.get("table_properties", {}).items()
        if key.startswith(_PREFIX)
    }
    return metadata, properties


def set_properties(spark: SparkSession, name: TableName, /, **properties: Any) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties_sql(**properties)})")


def properties_sql(**properties: Any) -> str:
    """Format properties as ``TBLPROPERTIES`` assignments.

    Values are hex-encoded JSON because Spark redacts properties that contain words like 'url' or 'token'.
    """
    return ", ".join(
        f"'{_PREFIX}{key}' = '{json.dumps(value).encode().hex()}'"
        for key, value in properties.items()
    )
