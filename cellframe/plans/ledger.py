"""The load ledger: a plain Parquet table, ``<table>__loads``, with one row per load.

Each entry is committed with the load's cells, so the ledger lists a load if and only if it was applied. Entries never
expire. A load with a ``load_id`` stores its entry in a directory derived from that ID, so the idempotency check is a
single file system lookup regardless of the number of loads.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cellframe import folders
from cellframe.model import TableName
from cellframe.plans.reports import LoadReport
from cellframe.plans.settings import LoadSettings
from cellframe.storage.table import CellTable, StepListener, TableChange

ENTRY_SCHEMA = """load_id STRING, ts BIGINT, mode STRING, retention_days INT, path STRING, family STRING,
    source_rows BIGINT, row_keys BIGINT, cells_written BIGINT, rows_purged BIGINT, stored_as STRING,
    staged_at TIMESTAMP"""


class LoadLedger:
    """The load history of one table. It is stored under the table's location, so recreating the table resets it."""

    def __init__(self, table: CellTable):
        self.table, self.spark = table, table.spark
        self.name = TableName(table.name.namespace, f"{table.name.name}__loads")
        self._location = f"{table.location}/ledger"

    def entries(self) -> DataFrame:
        """Return :data:`ENTRY_SCHEMA` rows. ``ts`` is the cell timestamp; ``stored_as`` is the partitions' load ID."""
        self._register()
        return self.spark.table(str(self.name))

    def has_applied(
        self, settings: LoadSettings, on_step: StepListener | None = None
    ) -> bool:
        """Recover any interrupted run, then return whether the load with this ID or receipt was already applied."""
        self.table.recover(on_step)
        if settings.load_id is not None and folders.exists(
            self.spark, self._folder_of(settings.load_id)
        ):
            self._register()
            return True
        return settings.receipt is not None and self.table.has_applied(settings.receipt)

    @contextmanager
    def change(
        self, settings: LoadSettings, on_step: StepListener | None = None
    ) -> Iterator[TableChange]:
        """Open a table change for one load. Call :meth:`record` last; the entry is visible to SQL after the block."""
        with self.table.change(
            settings.receipt, settings.staging_dir, on_step
        ) as change:
            yield change
        self._register()

    def record(self, change: TableChange, report: LoadReport) -> LoadReport:
        """Stage the load's ledger entry. Streaming batches without a ``load_id`` are tracked by receipt instead."""
        settings = report.settings
        if settings.receipt and settings.load_id is None:
            return report
        stored_as = report.partitions[0].load_id if report.partitions else None
        entry = (
            vars(settings) | vars(report) | {"ts": settings.ts, "stored_as": stored_as}
        )
        schema = to_arrow_schema(DataType.fromDDL(ENTRY_SCHEMA))
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist([entry | {"staged_at": datetime.now(UTC)}], schema),
            buffer,
        )
        entry_dir = self._folder_of(
            uuid.uuid4().hex if settings.load_id is None else settings.load_id
        )
        change.deliver_file(buffer.getvalue().to_pybytes(), entry_dir, "entry.parquet")
        return report

    def _folder_of(self, load_id: str) -> str:
        return f"{self._location}/{hashlib.sha256(load_id.encode()).hexdigest()}"

    def _register(self) -> None:
        if self.spark.catalog.tableExists(str(self.name)):
            self.spark.catalog.refreshTable(str(self.name))
            return
        folders.make_dirs(self.spark, self._location)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({ENTRY_SCHEMA}) USING parquet OPTIONS (recursiveFileLookup true) LOCATION :at",
            {"at": self._location},
        )
