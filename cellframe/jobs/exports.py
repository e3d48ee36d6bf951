"""Jobs that export data from the target table to backups and to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cellframe.jobs.warehouse import (
    KEYED_UPDATES_SQL,
    UPDATE_DEDUP_OPTIONS,
    RETENTION_DAYS,
    read_split_points,
    register_tables,
)
from cellframe.jobs.workspace import TARGET_TABLE, Workspace
from cellframe.model import WritePath
from cellframe.operators.mapping import ColumnMapping
from cellframe.plans.backups import BackupFolder
from cellframe.plans.settings import Mode
from cellframe.plans.unload import unload

# Pre-aggregate both sides to a few rows per account so that the placeholder account does not skew the join.
OPEN_INVOICES_SQL = f"""
    WITH contracts AS (
        SELECT segment_code, cluster_code, IF(contains(rowkey, '|'), substring_index(rowkey, '|', -1), NULL) AS account,
               count(*) AS contracts
        FROM {TARGET_TABLE} GROUP BY ALL),
    unpaid AS (
        SELECT STRING(account_id) AS account, count(*) AS invoices, sum(amount) AS amount
        FROM (SELECT DISTINCT invoice_id, account_id, amount FROM invoices WHERE paid_at IS NULL)
        GROUP BY account_id)
    SELECT segment_code, cluster_code, sum(contracts) AS contracts,
           coalesce(sum(contracts * invoices), 0) AS open_invoices,
           CAST(coalesce(sum(contracts * amount), 0) AS DECIMAL(38, 2)) AS open_amount
    FROM contracts LEFT JOIN unpaid USING (account)
    GROUP BY segment_code, cluster_code
"""


def backup_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a full backup of the target, then an incremental backup after a purge load. Truncate the target, restore
    both backups and return their cell versions."""
    register_tables(spark, data_dir, "contract_updates")
    workspace = Workspace(spark)
    target = workspace.seeded(data_dir, read_split_points(spark, data_dir))
    backups = BackupFolder(spark, workspace.folder("backups"))
    backup_numbers = [backups.back_up(target).number]
    purge_options = {
        "mode": Mode.PURGE,
        "retention_days": RETENTION_DAYS,
        "path": WritePath.UPSERT,
    }
    backup_numbers.append(
        backups.back_up(
            workspace.load(KEYED_UPDATES_SQL, **purge_options, **UPDATE_DEDUP_OPTIONS)
        ).number
    )
    target.truncate()

    def restore_backup(backup_number: int) -> DataFrame:
        table = backups.restore(
            backup_number, workspace.name(f"restored_{backup_number}")
        )
        return table.versions(with_range=True).select(
            F.lit(backup_number).alias("backup_no"), "*"
        )

    before_df, after_df = map(restore_backup, backup_numbers)
    return before_df.unionByName(after_df)


def unload_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the target's contracts and their unpaid invoices by segment and cluster into a warehouse table."""
    register_tables(spark, data_dir, "invoices")
    workspace = Workspace(spark)
    mapping = ColumnMapping(
        DataType.fromDDL("rowkey STRING, segment_code STRING, cluster_code STRING")
    )
    output_table = workspace.name("open_invoices_by_segment")
    unload(workspace.seeded(data_dir), mapping, OPEN_INVOICES_SQL, output_table)
    return spark.table(str(output_table))
