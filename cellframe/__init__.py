"""Load Spark SQL query results into keyed wide-column tables and maintain those tables."""

from cellframe.model import TableName, WritePath
from cellframe.operators.mapping import ColumnMapping
from cellframe.operators.rows import to_rows, to_typed_rows
from cellframe.plans.ledger import LoadLedger
from cellframe.plans.load import BadKeysError, ingest, run_load
from cellframe.plans.reports import LoadReport
from cellframe.plans.settings import InvalidSettingsError, LoadSettings, Mode
from cellframe.scratch import scratch_scope
from cellframe.storage.table import CellTable, Receipt

__all__ = [
    "BadKeysError",
    "CellTable",
    "ColumnMapping",
    "InvalidSettingsError",
    "LoadLedger",
    "LoadReport",
    "LoadSettings",
    "Mode",
    "Receipt",
    "TableName",
    "WritePath",
    "ingest",
    "run_load",
    "scratch_scope",
    "to_rows",
    "to_typed_rows",
]
