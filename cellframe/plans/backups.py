"""Full and incremental backups of a cell table, restorable from the backup directory alone.

Each backup is a numbered subdirectory containing the distinct versions added and removed since its base, and a
manifest. The manifest is written last, so a backup without one is unfinished. The library never deletes backups.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cellframe import folders
from cellframe.functions.ranges import range_of
from cellframe.model import CELL_KEY, CELL_COLUMNS, CELL_SCHEMA, TableName
from cellframe.operators.skew import has_hot_key, deduplicate_hot_rows
from cellframe.storage.spreading import TASK, repartition_with_task_id
from cellframe.storage.staging import WriteLayout
from cellframe.storage.table import CellTable

# Target bytes of versions compared per task, small enough to sort in memory.
TASK_BYTES = 256 << 20
_PREFIX = "backup_no="
# String sort key for versions, latest first. Identical versions share a sort key and so go to the same task.
_VERSION_ORDER = f"concat_ws(chr(0), {', '.join(CELL_KEY)}, lpad(hex(ts ^ {2**63 - 1}), 16, '0'), hash(value))"


class BrokenBackupError(ValueError):
    """Raised when a backup, or one it depends on, is missing, unfinished or has missing files."""


@dataclass(frozen=True)
class Backup:
    number: int
    identity: str
    base: tuple[int, str] | None
    """The number and identity of the base backup, or None for a full backup."""
    split_points: list[str]
    layouts: list[str]
    """A digest of each range's partitions. Partition files are immutable, so equal digests imply equal cells."""
    added: int
    removed: int
    files: int


class BackupFolder:
    """Manages the backups of a single table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def back_up(self, table: CellTable, full: bool = False) -> Backup:
        """Back up the versions added or removed since the latest valid backup, regardless of their timestamps.

        Takes a full backup if ``full`` is set or no valid backup exists. Ranges with no changed partitions are not
        read from the table or from earlier backups. The rest are shuffled once, in key order, so the backup's files
        are sorted and do not overlap.
        """
        table.recover()
        backup_numbers = self._numbers()
        chain = [] if full else self._latest_chain(backup_numbers)
        digests = _range_layout_digests(table)
        base_digests = (
            chain[-1].layouts
            if chain and chain[-1].split_points == table.split_points
            else [None] * len(digests)
        )
        changed_ranges = [
            range_id
            for range_id, (current, previous) in enumerate(zip(digests, base_digests))
            if current != previous
        ]

        combined_df = deduplicate_hot_rows(table.versions(changed_ranges)).selectExpr(
            "*", "1 AS held", "0 AS delta"
        )
        for prior_backup in chain:
            range_col = (
                F.col("range_id")
                if prior_backup.split_points == table.split_points
                else table.range_of()
            )
            backed_up_df = self.changes(prior_backup.number).filter(
                range_col.isin(changed_ranges)
            )
            combined_df = combined_df.unionByName(
                backed_up_df.selectExpr(*CELL_COLUMNS, "0 AS held", "-delta AS delta")
            )
        deltas_df = _net_changes(combined_df, table.split_points)

        backup_number = max(backup_numbers, default=0) + 1
        observation = Observation()
        observed_df = deltas_df.observe(
            observation,
            F.expr("count_if(delta > 0) added"),
            F.expr("count_if(delta < 0) removed"),
        )
        observed_df.write.parquet(
            f"{self._folder(backup_number)}/changes", partitionBy="range_id"
        )
        base = (chain[-1].number, chain[-1].identity) if chain else None
        file_count = len(self.changes(backup_number).inputFiles())
        backup = Backup(
            backup_number,
            uuid.uuid4().hex,
            base,
            table.split_points,
            digests,
            files=file_count,
            **observation.get,
        )
        folders.write_file(
            self.spark,
            f"{self._folder(backup_number)}/backup.json",
            json.dumps(asdict(backup)).encode(),
        )
        return backup

    def restore(self, backup_number: int, table_name: TableName) -> CellTable:
        """Restore the versions and split points as of this backup into a new table.

        A non-empty table is never overwritten, and an interrupted restore is safe to retry. Each file of a full
        backup becomes a slice without a shuffle; with incremental backups, the whole chain is shuffled once.
        """
        full_backup, *incrementals = chain = self.chain(backup_number)
        table = CellTable.create(self.spark, table_name, chain[-1].split_points)
        with table.change() as change:
            if table.mark(f"restored {chain[-1].identity}") is not None:
                return table
            if table.partitions() or table.split_points != chain[-1].split_points:
                raise ValueError(
                    f"{table_name} exists already; restore into a new table"
                )
            if any(backup.files for backup in incrementals):
                deltas_df = reduce(
                    DataFrame.unionByName,
                    (self.changes(backup.number) for backup in chain),
                )
                versions = _net_changes(
                    deltas_df.selectExpr(*CELL_COLUMNS, "0 AS held", "delta"),
                    table.split_points,
                )
                change.add(versions, WriteLayout.AS_GIVEN)
            else:
                slice_id = F.xxhash64(
                    F.lit(uuid.uuid4().hex),
                    "_metadata.file_path",
                    "_metadata.file_block_start",
                )
                change.add(
                    self.changes(full_backup.number).withColumn("slice_id", slice_id),
                    WriteLayout.BY_SLICE,
                )
            change.save_mark(f"restored {chain[-1].identity}", backup_number)
        return table

    def changes(self, backup_number: int) -> DataFrame:
        """Read the versions stored in this backup only, with a ``delta`` of 1 if added or -1 if removed."""
        schema = f"{CELL_SCHEMA}, delta INT, range_id INT"
        return self.spark.read.schema(schema).parquet(
            f"{self._folder(backup_number)}/changes"
        )

    def chain(self, backup_number: int) -> list[Backup]:
        """Return the chain from the full backup to this one, validating each backup's manifest and file count."""
        chain = [self._checked(backup_number)]
        while base := chain[0].base:
            chain.insert(0, self._checked(base[0]))
            if chain[0].identity != base[1]:
                raise BrokenBackupError(
                    f"backup {base[0]} is not the one that backup {chain[1].number} rests on"
                )
        return chain

    def _checked(self, backup_number: int) -> Backup:
        manifest_path = f"{self._folder(backup_number)}/backup.json"
        changes_path = f"{self._folder(backup_number)}/changes"
        if not folders.exists(self.spark, changes_path):
            raise BrokenBackupError(
                f"backup {backup_number} is missing from {self.path}"
            )
        try:
            backup = Backup(**json.loads(folders.read_file(self.spark, manifest_path)))
        except (FileNotFoundError, json.JSONDecodeError):
            raise BrokenBackupError(f"backup {backup_number} is unfinished") from None
        if len(self.changes(backup_number).inputFiles()) != backup.files:
            raise BrokenBackupError(
                f"backup {backup_number} no longer has its {backup.files} files"
            )
        return backup

    def _latest_chain(self, backup_numbers: list[int]) -> list[Backup]:
        for backup_number in sorted(backup_numbers, reverse=True):
            with suppress(BrokenBackupError):
                return self.chain(backup_number)
        return []

    def _numbers(self) -> list[int]:
        names = folders.list_data_files(self.spark, self.path)
        return [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]

    def _folder(self, backup_number: int) -> str:
        return f"{self.path}/{_PREFIX}{backup_number:d}"


def _net_changes(df: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Return the distinct versions with a nonzero net ``delta``, in key order and with their ``range_id``.

    The net delta is the sum of a version's deltas, plus 1 if any of its rows has ``held`` set.
    """
    # Only hot keys need splitting across tasks; for all others, the row key alone is a much cheaper partition key.
    partition_key = F.when(
        has_hot_key(df, ["rowkey"]), F.expr(_VERSION_ORDER)
    ).otherwise(F.col("rowkey"))
    repartitioned_df = repartition_with_task_id(
        df, partition_key, split_points, TASK_BYTES
    )
    with_range_df = repartitioned_df.withColumn(
        "range_id", range_of(split_points)
    ).withColumn("age", F.expr("~ts"))
    version_window = Window.partitionBy(
        "range_id", *CELL_KEY, "age", "value", TASK
    ).orderBy("delta")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    net_delta = (
        F.max("held").over(unbounded_window) + F.sum("delta").over(unbounded_window)
    ).cast("int")
    net_df = with_range_df.select(
        *CELL_COLUMNS,
        net_delta.alias("delta"),
        "range_id",
        F.row_number().over(version_window).alias("copy"),
    )
    return net_df.filter("copy = 1 AND delta <> 0").drop("copy")


def _range_layout_digests(table: CellTable) -> list[str]:
    digests = defaultdict(hashlib.sha256)
    for partition in sorted(table.partitions()):
        digests[partition.range_id].update(partition.path.encode())
    return [
        digests[range_id].hexdigest() for range_id in range(len(table.split_points) + 1)
    ]
