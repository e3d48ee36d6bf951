"""Stage cells as sorted files, in one directory per key range and slice, before they become visible to readers."""

from __future__ import annotations

import math
import secrets
from collections import Counter
from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellframe.folders import ManagedTempDir
from cellframe.functions.ranges import range_of
from cellframe.model import CELL_KEY, CELL_COLUMNS, CELL_SCHEMA
from cellframe.operators.skew import join_unique
from cellframe.storage.partitions import Partition, key_marks, range_bounds
from cellframe.storage.spreading import spread

MAX_FILES_PER_RANGE_AND_FAMILY = 2000
# If a load has at most this many slices in a range, they inherit the range's bounds, which avoids scanning their keys.
UNMEASURED_SLICES = 3
_FILE_ENTRY_BYTES = 200
# String sort key for cells, latest version first. The input partition ID breaks ties so exact duplicates can be split.
_CELL_ORDER = f"concat_ws(chr(0), {', '.join(CELL_KEY)}, lpad(hex(ts ^ {2**63 - 1}), 16, '0'), spark_partition_id())"


class WriteLayout(Enum):
    """How cells are distributed across write tasks. Files are sorted in every layout."""

    BY_CELL = auto()
    """Allocate tasks by range size and write non-overlapping files. Requires a sampling pass over the input."""
    BY_RANGE = auto()
    """No sampling, for input that is read only once. Spark sizes the tasks, and a range's files may overlap."""
    AS_GIVEN = auto()
    """No shuffle, for cells that are already sorted by key."""
    BY_SLICE = auto()
    """No shuffle, for cells read from sorted files. Each ``slice_id`` is written separately."""


class TooManyFilesError(RuntimeError):
    """Raised when a staged load exceeds the file limit for a key range and column family."""


class StagingFolder(ManagedTempDir):
    """A staging directory under ``root`` that is unique to this run.

    Loads that share a root are isolated from each other, and files left by an interrupted run are never
    mistaken for part of this load.
    """

    def __init__(self, spark: SparkSession, root: str, label: str = "load"):
        super().__init__(spark, root, label)
        self.files_per_range: Counter[int] = Counter()
        self.slices: set[tuple[int, int]] = set()

    def stage(
        self,
        cells: DataFrame,
        split_points: Sequence[str],
        layout: WriteLayout = WriteLayout.BY_CELL,
        size: int | None = None,
        bulk: bool = False,
    ) -> None:
        """Overwrite the directory with the cells, sorted by rowkey, family and qualifier.

        ``size`` is the input size in bytes, if known. A ``bulk`` load caps tasks per range to respect the file limit.
        """
        cells = cells.selectExpr(
            *map(_validated_field, CELL_COLUMNS),
            *["slice_id"] * (layout is WriteLayout.BY_SLICE),
        )
        if layout is WriteLayout.BY_CELL:
            cells = spread(
                cells,
                F.expr(_CELL_ORDER),
                split_points,
                size,
                target_files_per_range() if bulk else None,
            )
        output_df = cells.withColumn("range_id", range_of(split_points))
        if layout is WriteLayout.BY_RANGE:
            # Salt each range enough to keep all tasks busy. Spark splits any partition that is still too large.
            parallelism = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            num_salts = math.ceil(2 * parallelism / (len(split_points) + 1))
            salted_df = output_df.withColumn(
                "lane", F.expr(f"pmod(xxhash64(rowkey, ts), {num_salts})")
            )
            output_df = salted_df.hint("rebalance", "range_id", "lane").drop("lane")
        if layout is not WriteLayout.BY_SLICE:
            # Add a random offset to the partition ID so that slice IDs do not collide across loads.
            output_df = output_df.withColumn(
                "slice_id", F.expr(f"{secrets.randbits(62)}L + spark_partition_id()")
            )
        (
            output_df.sortWithinPartitions(
                "range_id", "slice_id", *CELL_KEY, F.desc("ts")
            )
            .write.options(compression="snappy", partitionOverwriteMode="static")
            .parquet(self.path, mode="overwrite", partitionBy=["range_id", "slice_id"])
        )
        partition_dirs = (path.split("/")[-3:-1] for path in self._read().inputFiles())
        slice_keys = [
            tuple(int(name.split("=")[1]) for name in names) for names in partition_dirs
        ]
        self.files_per_range, self.slices = Counter(
            range_id for range_id, _ in slice_keys
        ), set(slice_keys)

    def cells(self) -> DataFrame:
        """Return the staged cells with their ``range_id``."""
        return self._read().drop("slice_id")

    def partitions(self, split_points: Sequence[str]) -> list[Partition]:
        """Return the staged slices as the partitions of a new load."""
        bounds = {
            slice_key: range_bounds(split_points, slice_key[0])
            for slice_key in self.slices
        }
        if ranges_to_scan := [
            range_id
            for range_id, count in self.files_per_range.items()
            if count > UNMEASURED_SLICES
        ]:
            by_slice = (
                self._read()
                .filter(F.col("range_id").isin(ranges_to_scan))
                .groupBy("slice_id", "range_id")
            )
            key_stats = by_slice.agg(
                key_marks(F.min("rowkey")), key_marks(F.max("rowkey"))
            ).collect()
            bounds |= {
                (range_id, slice_id): min_max
                for slice_id, range_id, *min_max in key_stats
            }
        return sorted(
            Partition(self.name, *slice_key, self.name, *min_max)
            for slice_key, min_max in bounds.items()
        )

    def check_file_limit(self, limit: int | None = None) -> None:
        """Raise if any range and family has more than ``limit`` files. Only ranges over the limit are scanned."""
        limit = MAX_FILES_PER_RANGE_AND_FAMILY if limit is None else limit
        if ranges_over_limit := [
            range_id
            for range_id, count in self.files_per_range.items()
            if count > limit
        ]:
            validate_file_counts(
                self._read(), ranges_over_limit, "_metadata.file_path", limit
            )

    def layout_report(self) -> DataFrame:
        """Return the cell count, distinct key count, min and max key, and file count per range and family."""
        per_key_and_file = (
            self.cells()
            .groupBy("range_id", "family", "rowkey", "_metadata.file_path")
            .count()
        )
        return per_key_and_file.groupBy("range_id", "family").agg(
            F.sum("count").alias("cells"),
            F.count_distinct("rowkey").alias("row_keys"),
            F.min("rowkey").alias("min_key"),
            F.max("rowkey").alias("max_key"),
            F.count_distinct("file_path").alias("files"),
        )

    def numbered_cells(self) -> DataFrame:
        """Return the staged cells with ``cell_no``, their 1-based row number within the range.

        The files must not overlap. The number is derived from the cell's row index in its file plus the cell count
        of the preceding files, so only the file list is sorted, never a whole range.
        """
        cells = self.cells().select("*", "_metadata.file_path", "_metadata.row_index")
        file_stats_df = cells.groupBy("range_id", "file_path").agg(
            F.count("*").alias("cells"), F.min(F.struct(*CELL_KEY)).alias("first_cell")
        )
        preceding = (
            Window.partitionBy("range_id")
            .orderBy("first_cell")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = file_stats_df.select(
            "file_path",
            F.coalesce(F.sum("cells").over(preceding), F.lit(0)).alias("offset"),
        )
        cell_no = F.col("offset") + F.col("row_index") + 1
        size = self.files_per_range.total() * (len(self.path) + _FILE_ENTRY_BYTES)
        joined_df = join_unique(cells, offsets_df, ["file_path"], other_size=size)
        return joined_df.select("range_id", cell_no.alias("cell_no"), *CELL_COLUMNS)

    def _read(self) -> DataFrame:
        return self.spark.read.schema(
            f"{CELL_SCHEMA}, range_id INT, slice_id BIGINT"
        ).parquet(self.path)


def target_files_per_range() -> int:
    """Return the soft limit on files per range in a single write, which is well below the hard limit."""
    return max(MAX_FILES_PER_RANGE_AND_FAMILY // 2, 1)


def validate_file_counts(
    cells: DataFrame, ranges: list[int], file: str, limit: int | None = None
) -> None:
    """Raise if any family in any of ``ranges`` has more than ``limit`` distinct values in the ``file`` column."""
    limit = MAX_FILES_PER_RANGE_AND_FAMILY if limit is None else limit
    groups = cells.filter(F.col("range_id").isin(ranges)).groupBy("range_id", "family")
    largest = (
        groups.agg(F.count_distinct(file).alias("files"))
        .orderBy(F.desc("files"))
        .first()
    )
    if largest and largest.files > limit:
        raise TooManyFilesError(
            f"range {largest.range_id}, family {largest.family!r} has {largest.files} staged files, "
            f"more than {limit}: use fewer partitions or split the range"
        )


def _validated_field(name: str) -> str:
    """Build a SQL expression that casts a cell field and raises on null.

    Staged files are added directly as partitions, so nothing else enforces their types or nullability.
    """
    cast_expr = f"CAST({name} AS {'BIGINT' if name == 'ts' else 'STRING'})"
    return f"coalesce({cast_expr}, raise_error('the {name} of a cell must not be null')) AS {name}"
