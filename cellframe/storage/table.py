"""Cell tables: managed Parquet tables in the session's catalog, partitioned by load, key range and slice.

A change never overwrites its input. It stages new files, moves them into the table directory, adds them as
partitions and only then drops the partitions they replace. As a result, appends copy no existing data, rewrites
touch only the affected slices, and an interruption at any point loses no data. A single writer is assumed.
"""

from __future__ import annotations

import json
import logging
import secrets
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from enum import StrEnum
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from cellframe import folders
from cellframe.functions.quoting import text_literal
from cellframe.functions.ranges import range_of
from cellframe.model import CELL_COLUMNS, CELL_SCHEMA, TableName
from cellframe.operators.versions import current_cells
from cellframe.scratch import Materialized
from cellframe.storage.partitions import PARTITION_SCHEMA, Partition, key_mark
from cellframe.storage.properties import describe_table, properties_sql, set_properties
from cellframe.storage.staging import WriteLayout, StagingFolder

log = logging.getLogger(__name__)

PARTITIONS_PER_STATEMENT = 1_000
# Up to this many ranges, partitions are listed per range. Above it, a single query lists the whole table.
_RANGES_LISTED_APART = 3


class Receipt(NamedTuple):
    """An idempotency key that lets a long-lived writer, such as a stream, apply each change exactly once.

    The table permanently stores each writer's highest sequence number. One-off loads are tracked in its ledger instead.
    """

    writer: str
    sequence: int = 0


class ChangeStep(StrEnum):
    """The commit phases of a change, as reported to ``on_step``."""

    STAGED = "staged"
    """All files are written and the pending commit is recorded. After this, recovery only has to publish them."""
    ATTACHED = "attached"
    """The new partitions are visible, but the ones they replace have not been dropped yet."""
    PUBLISHED = "published"


StepListener = Callable[[ChangeStep], None]
Transform = Callable[[DataFrame], DataFrame]


class _Move(NamedTuple):
    source: str
    destination: str
    files: int


@dataclass
class _PendingCommit:
    """The operations needed to commit a staged change. Each one is idempotent."""

    moves: list[_Move] = field(default_factory=list)
    added: list[Partition] = field(default_factory=list)
    carried: list[tuple[str, str]] = field(default_factory=list)
    """The (source, destination) paths of partitions whose files are moved to a new partition without being read."""
    dropped: list[Partition] = field(default_factory=list)
    cleared: list[int] = field(default_factory=list)
    """The ranges in which all partitions except the new ones are dropped."""
    split_points: list[str] | None = None
    receipt: Receipt | None = None
    marks: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.added, self.dropped = list(map(Partition._make, self.added)), list(
            map(Partition._make, self.dropped)
        )


class CellTable:
    """An existing cell table. Its split points and receipts are stored in its table properties."""

    def __init__(self, spark: SparkSession, name: TableName):
        self.spark = spark
        self.name = name
        self._describe()

    @classmethod
    def find(cls, spark: SparkSession, name: TableName) -> CellTable | None:
        return cls(spark, name) if spark.catalog.tableExists(str(name)) else None

    @classmethod
    def create(
        cls, spark: SparkSession, name: TableName, split_points: Iterable[str] = ()
    ) -> CellTable:
        """Create the table with these split points. A table that exists already is left as it is."""
        properties = properties_sql(
            split_points=sorted(set(split_points)), receipts={}, unfinished=None
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({CELL_SCHEMA}) "
            f"USING parquet PARTITIONED BY ({PARTITION_SCHEMA}) TBLPROPERTIES ({properties})"
        )
        return cls(spark, name)

    @property
    def split_points(self) -> list[str]:
        return self._properties["split_points"]

    def range_of(self, key: str = "rowkey") -> Column:
        return range_of(self.split_points, key)

    def versions(
        self, ranges: Iterable[int] | None = None, *, with_range: bool = False
    ) -> DataFrame:
        """Return all stored versions, including duplicates. If ``ranges`` is given, only those ranges are read."""
        return self._stored(ranges).selectExpr(
            *CELL_COLUMNS, *(["range_id"] if with_range else [])
        )

    def scan(self, start_key: str = "", stop_key: str | None = None) -> DataFrame:
        """Return the versions with ``start_key <= rowkey < stop_key``, pruning partitions by their key bounds."""
        points = self.split_points
        last_range_id = (
            len(points) if stop_key is None else bisect_left(points, stop_key)
        )
        df = self._stored(range(bisect_right(points, start_key), last_range_id + 1))
        df = df.filter(
            f"max_key >= '{key_mark(start_key)}' AND rowkey >= {text_literal(start_key)}"
        )
        if stop_key is not None:
            df = df.filter(
                f"min_key <= '{key_mark(stop_key)}' AND rowkey < {text_literal(stop_key)}"
            )
        return df.selectExpr(*CELL_COLUMNS)

    def current(self, *, with_range: bool = False) -> DataFrame:
        """Return the current version of each cell."""
        return current_cells(self.versions(with_range=with_range))

    def partitions(self, ranges: Iterable[int] | None = None) -> list[Partition]:
        """List the table's partitions from the catalog, optionally restricted to ``ranges``."""
        range_ids, specs = None if ranges is None else set(ranges), [""]
        if range_ids is not None and len(range_ids) <= _RANGES_LISTED_APART:
            specs = [f"PARTITION (range_id = {range_id:d})" for range_id in range_ids]
        results = (
            self.spark.sql(f"SHOW PARTITIONS {self.name} {spec}").collect()
            for spec in specs
        )
        parsed = (Partition.parse(row.partition) for rows in results for row in rows)
        return sorted(
            partition
            for partition in parsed
            if range_ids is None or partition.range_id in range_ids
        )

    def partitions_holding(
        self, filter_fn: Transform, candidates: Sequence[Partition]
    ) -> list[Partition]:
        """Return the candidate partitions that contain at least one version matching ``filter_fn``."""
        matched_slices = set(
            filter_fn(self._within(candidates))
            .select("range_id", "slice_id")
            .distinct()
            .collect()
        )
        return [
            partition
            for partition in candidates
            if (partition.range_id, partition.slice_id) in matched_slices
        ]

    def versions_in(
        self, partitions: Sequence[Partition], *partition_columns: str
    ) -> DataFrame:
        return self._within(partitions).selectExpr(*CELL_COLUMNS, *partition_columns)

    def mark(self, name: str) -> int | None:
        """Return the last committed value of the named marker, or ``None`` if it is not set."""
        return self._properties.get("marks", {}).get(name)

    def has_applied(self, receipt: Receipt) -> bool:
        """Recover any interrupted commit, then return whether the receipt's change has been applied."""
        self.recover()
        return self._properties["receipts"].get(receipt.writer, -1) >= receipt.sequence

    def append(
        self,
        cells: DataFrame,
        layout: WriteLayout = WriteLayout.BY_CELL,
        receipt: Receipt | None = None,
    ) -> None:
        """Append cell versions, keeping all existing data. This is a no-op if ``receipt`` was already applied."""
        if receipt is None or not self.has_applied(receipt):
            with self.change(receipt) as change:
                change.add(cells, layout)

    def truncate(self) -> None:
        """Remove all cells and keep the split points."""
        with self.change() as change:
            change.clear()

    @contextmanager
    def change(
        self,
        receipt: Receipt | None = None,
        staging_dir: str | None = None,
        on_step: StepListener | None = None,
    ) -> Iterator[TableChange]:
        """Stage a change inside the ``with`` block and commit it on exit. If the block raises, it is discarded."""
        if staging_dir and not folders.is_same_file_system(
            self.spark, staging_dir, self.location
        ):
            raise ValueError(
                f"the staging folder {staging_dir} must be on the file system of {self.location}"
            )
        self.recover(on_step)
        change = TableChange(
            self,
            staging_dir or f"{self.location}/_staging",
            _PendingCommit(receipt=receipt),
        )
        try:
            yield change
        except BaseException:
            change.abandon()
            raise
        # The partition lists may be too long for a table property, so the property only points to a manifest file.
        manifest_dir = folders.ManagedTempDir(self.spark, self.location, "_unfinished")
        folders.write_file(
            self.spark,
            f"{manifest_dir.path}/change.json",
            json.dumps(asdict(change.publication)).encode(),
        )
        self._set_properties(unfinished=f"{manifest_dir.name}/change.json")
        _notify_step(ChangeStep.STAGED, on_step)
        self._publish(change.publication, on_step)
        manifest_dir.remove()

    def recover(self, on_step: StepListener | None = None) -> None:
        """Complete the pending commit left by an interrupted run, if any."""
        self._describe()
        if self._properties["unfinished"] is None:
            return
        manifest = folders.read_file(
            self.spark, f"{self.location}/{self._properties['unfinished']}"
        )
        commit = _PendingCommit(**json.loads(manifest))
        if all(
            len(folders.list_data_files_recursive(self.spark, *paths)) == file_count
            for *paths, file_count in commit.moves
        ):
            self._publish(commit, on_step)
        else:
            # Partitions are altered only after all moves complete, so the interrupted run left the table unchanged.
            log.warning(
                "staged files of an unfinished change to %s are gone; forgetting the change",
                self.name,
            )
            self._set_properties(unfinished=None)

    def _stored(self, ranges: Iterable[int] | None) -> DataFrame:
        df = self.spark.table(str(self.name))
        return (
            df
            if ranges is None
            else df.filter(f"range_id IN ({', '.join(map(str, ranges)) or 'NULL'})")
        )

    def _within(self, partitions: Sequence[Partition]) -> DataFrame:
        in_list = (
            ", ".join(f"'{p.folder}/{p.range_id}/{p.slice_id}'" for p in partitions)
            or "NULL"
        )
        df = self._stored({partition.range_id for partition in partitions})
        return df.filter(f"concat_ws('/', folder, range_id, slice_id) IN ({in_list})")

    def _publish(self, commit: _PendingCommit, on_step: StepListener | None) -> None:
        for source, destination, _ in commit.moves:
            folders.move(self.spark, source, destination)
        self._alter_partitions(
            "ADD IF NOT EXISTS",
            [f"{p.spec} LOCATION '{p.path}'" for p in commit.added],
            " ",
        )
        _notify_step(ChangeStep.ATTACHED, on_step)

        # The source and destination partitions are both registered now, so files stay in the table across the move.
        for source, destination in commit.carried:
            folders.move(
                self.spark,
                f"{self.location}/{source}",
                f"{self.location}/{destination}",
            )
        stale = {*commit.dropped, *self.partitions(commit.cleared)}.difference(
            commit.added
        )
        self._alter_partitions(
            "DROP IF EXISTS", [partition.spec for partition in stale], ", "
        )
        property_updates: dict[str, Any] = {"unfinished": None}
        if commit.receipt:
            property_updates["receipts"] = self._properties["receipts"] | dict(
                [commit.receipt]
            )
        if commit.marks:
            property_updates["marks"] = self._properties.get("marks", {}) | commit.marks
        if commit.split_points is not None:
            property_updates["split_points"] = commit.split_points
        self._set_properties(**property_updates)
        _notify_step(ChangeStep.PUBLISHED, on_step)

    def _alter_partitions(self, action: str, specs: list[str], separator: str) -> None:
        for start in range(0, len(specs), PARTITIONS_PER_STATEMENT):
            batch_sql = separator.join(specs[start : start + PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {self.name} {action} {batch_sql}")

    def _describe(self) -> None:
        metadata, self._properties = describe_table(self.spark, self.name)
        self.location: str = metadata["location"]
        if "split_points" not in self._properties or metadata.get(
            "partition_columns"
        ) != list(Partition._fields):
            raise ValueError(f"{self.name} exists but is not a cell table")

    def _set_properties(self, **properties: Any) -> None:
        set_properties(self.spark, self.name, **properties)
        self._properties.update(properties)


class TableChange:
    """A set of table operations that are committed together. See :meth:`CellTable.change`."""

    def __init__(self, table: CellTable, staging_root: str, commit: _PendingCommit):
        self.table = table
        self.publication = commit
        self._staging_root = staging_root
        self._folders: list[folders.ManagedTempDir] = []

    def add(
        self,
        cells: DataFrame | Materialized,
        layout: WriteLayout = WriteLayout.BY_CELL,
        label: str = "load",
        bulk: bool = False,
    ) -> StagingFolder:
        """Stage cells as a new load whose ID starts with ``label``. The file limit is enforced if ``bulk`` is set."""
        folder = self._stage(cells, layout, label, bulk)
        if bulk:
            folder.check_file_limit()
        self.publication.added += folder.partitions(self._split_points)
        return folder

    def clear(self, ranges: Iterable[int] | None = None) -> None:
        """Drop the existing data in ``ranges``, or in all ranges by default. Cells added by this change are kept."""
        if ranges is None:
            ranges = range(len(self.table.split_points) + 1)
        self.publication.cleared = sorted({*self.publication.cleared, *ranges})

    def drop(self, partitions: Iterable[Partition]) -> None:
        self.publication.dropped += partitions

    def rewrite(
        self,
        partitions: Sequence[Partition],
        transform: Transform,
        shuffles: bool = False,
    ) -> None:
        """Replace each partition with its rows after ``transform``. No other files are read, written or moved.

        The transform must preserve ``rowkey`` and ``slice_id``, so a partition keeps its load ID and key bounds and
        never grows. The output is repartitioned by range and slice only if ``shuffles`` is set.
        """
        if not partitions:
            return
        transformed_df = transform(self.table.versions_in(partitions, "slice_id"))
        if shuffles:
            transformed_df = transformed_df.repartition(
                2 * len(partitions), self.table.range_of(), "slice_id"
            )
        folder = self._stage(transformed_df, WriteLayout.BY_SLICE, "rewrite")
        new_partitions = (
            partition._replace(folder=folder.name) for partition in partitions
        )
        self.publication.added += (
            p for p in new_partitions if (p.range_id, p.slice_id) in folder.slices
        )
        self.drop(partitions)

    def carry(self, partition: Partition, range_id: int) -> None:
        """Move a partition's files to a new partition in the given range, then drop the original."""
        new_partition = partition._replace(
            range_id=range_id,
            slice_id=secrets.randbits(62),
            folder=f"kept_{uuid.uuid4().hex}",
        )
        self.publication.added.append(new_partition)
        self.publication.carried.append((partition.path, new_partition.path))
        self.drop([partition])

    def save_mark(self, name: str, value: int) -> None:
        """Save a named marker in the table properties if, and only if, this change is committed."""
        self.publication.marks[name] = value

    def replace(
        self,
        ranges: Iterable[int],
        cells: DataFrame,
        layout: WriteLayout = WriteLayout.BY_CELL,
    ) -> None:
        """Overwrite the given ranges with ``cells``. This is a no-op if ``ranges`` is empty."""
        if ranges := list(ranges):
            self.clear(ranges)
            self.add(cells, layout)

    def resplit(self, split_points: Iterable[str]) -> None:
        """Clear all ranges and partition any cells added afterwards by the new split points."""
        self.clear()
        self.publication.split_points = sorted(set(split_points))

    def set_aside(self, rows: DataFrame, folder: str) -> None:
        """Write rows as a side output to a new subdirectory of ``folder``, exactly once and before the table changes."""
        if not folders.is_same_file_system(
            self.table.spark, folder, self._staging_root
        ):
            raise ValueError(
                f"{folder} must be on the file system of {self._staging_root}"
            )
        staging_dir = folders.ManagedTempDir(
            self.table.spark, self._staging_root, "load"
        )
        self._folders.append(staging_dir)
        rows.write.parquet(staging_dir.path)
        file_count = len(
            folders.list_data_files_recursive(self.table.spark, staging_dir.path)
        )
        self.publication.moves.append(
            _Move(staging_dir.path, f"{folder}/load_id={staging_dir.name}", file_count)
        )

    def deliver_file(self, content: bytes, folder: str, name: str) -> None:
        """Create ``folder`` with one small file, after all data added so far has been moved into the table directory."""
        staging_dir = folders.ManagedTempDir(
            self.table.spark, self._staging_root, "file"
        )
        self._folders.append(staging_dir)
        folders.write_file(self.table.spark, f"{staging_dir.path}/{name}", content)
        self.publication.moves.append(_Move(staging_dir.path, folder, 1))

    def abandon(self) -> None:
        for folder in self._folders:
            folder.remove()

    @property
    def _split_points(self) -> list[str]:
        return (
            self.table.split_points
            if self.publication.split_points is None
            else self.publication.split_points
        )

    def _stage(
        self,
        cells: DataFrame | Materialized,
        layout: WriteLayout,
        label: str,
        bulk: bool = False,
    ) -> StagingFolder:
        folder = StagingFolder(self.table.spark, self._staging_root, label)
        self._folders.append(folder)
        rows, size = (
            (cells.rows, cells.size)
            if isinstance(cells, Materialized)
            else (cells, None)
        )
        folder.stage(rows, self._split_points, layout, size, bulk)
        if folder.slices:
            destination = f"{self.table.location}/{folder.name}"
            self.publication.moves.append(
                _Move(folder.path, destination, folder.files_per_range.total())
            )
        else:
            folder.remove()
        return folder


def _notify_step(step: ChangeStep, on_step: StepListener | None) -> None:
    if on_step:
        on_step(step)
