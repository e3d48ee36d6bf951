"""An isolated workspace for the tables and files written by a single job run."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cellframe.folders import ManagedTempDir, get_shared_dir
from cellframe.jobs.warehouse import RUN_AT, read_table
from cellframe.model import TableName
from cellframe.plans.load import get_or_create_table, run_load
from cellframe.plans.settings import LoadSettings
from cellframe.storage.table import CellTable

TARGET_TABLE = "segments"


class Workspace:
    """A new catalog namespace backed by a temporary directory under the cluster's shared directory."""

    def __init__(self, spark: SparkSession):
        temp_dir = ManagedTempDir(spark, get_shared_dir(spark), "cellframe")
        self.spark = spark
        self.namespace = temp_dir.name
        self.path = temp_dir.path
        spark.sql(
            f"CREATE NAMESPACE {self.namespace} LOCATION :location",
            {"location": self.folder("tables")},
        )

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def name(self, table: str = TARGET_TABLE) -> TableName:
        return TableName(self.namespace, table)

    def table(self, table: str = TARGET_TABLE) -> CellTable:
        return CellTable(self.spark, self.name(table))

    def settings(self, **settings: Any) -> LoadSettings:
        """Build load settings for this workspace's target table, with the run time fixed at ``RUN_AT``."""
        return LoadSettings(
            self.name(), run_at=RUN_AT, staging_dir=self.folder("staging"), **settings
        )

    def load(self, source: str | DataFrame, **settings: Any) -> CellTable:
        run_load(self.spark, source, self.settings(**settings))
        return self.table()

    def seeded(
        self,
        data_dir: str,
        split_points: Sequence[str] | None = None,
        table: str = TARGET_TABLE,
    ) -> CellTable:
        """Create a table seeded from the warehouse's ``stored_cells``, including all versions and duplicates.

        The table uses the given split points, which may be heavily skewed, or five balanced key ranges by default.
        """
        cells_df = read_table(self.spark, data_dir, "stored_cells")
        if split_points is None:
            cell_table = get_or_create_table(self.spark, self.name(table), cells_df)
        else:
            cell_table = CellTable.create(self.spark, self.name(table), split_points)
        cell_table.append(cells_df)
        return cell_table
