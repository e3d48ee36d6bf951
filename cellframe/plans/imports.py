"""Bulk import of externally generated cell files, which may not align with the table's key ranges.

Files are classified by their min and max keys. A file within a single range is copied whole, and one that crosses
range boundaries is split by the task that reads it. Neither requires a shuffle. Data is compacted only where it would
leave a range with too many small files, and only within that range.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions.ranges import range_of
from cellframe.model import CELL_SCHEMA
from cellframe.operators.skew import join_unique
from cellframe.plans.ledger import LoadLedger
from cellframe.plans.reports import LoadReport
from cellframe.plans.settings import LoadSettings
from cellframe.scratch import materialize
from cellframe.storage import staging
from cellframe.storage.staging import WriteLayout
from cellframe.storage.table import CellTable, StepListener

# Fully overlapping files each leave a small fragment in every range. Above this count, a range's fragments are compacted.
CUT_PIECES_PER_RANGE = 64


@dataclass(frozen=True)
class ImportReport:
    files: DataFrame
    """One row per ``file``, with ``cells``, ``min_key``, ``max_key``, ``first_range``, ``last_range`` and whether it
    ``crosses`` a range boundary."""
    merged_ranges: list[int]
    """The ranges whose cells were re-sorted during compaction."""


def import_cell_files(
    table: CellTable,
    folder: str,
    load_id: str | None = None,
    on_step: StepListener | None = None,
) -> ImportReport | None:
    """Import the cells of all Parquet files under ``folder``, preserving their column families and timestamps.

    Source files are left in place. The import is rejected if the source exceeds the file limit for any range and
    family; the number of read or write tasks never causes a rejection. If ``load_id`` is already in the table's
    ledger, nothing is read and None is returned.
    """
    settings = LoadSettings(table.name, load_id=load_id)
    ledger = LoadLedger(table)
    if ledger.has_applied(settings, on_step):
        return None
    slice_id = F.xxhash64(
        F.lit(uuid.uuid4().hex), "_metadata.file_path", "_metadata.file_block_start"
    )
    source_df = table.spark.read.schema(CELL_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )
    cells = source_df.select(
        "*", F.col("_metadata.file_path").alias("file"), slice_id.alias("slice_id")
    )
    file_stats = materialize(
        _classify_files(cells, table.split_points),
        cells=F.coalesce(F.sum("cells"), F.lit(0)),
    )

    file_counts, fragment_counts = _max_files_per_range(
        file_stats.rows, len(table.split_points) + 1
    )
    over_target_ranges = np.flatnonzero(
        file_counts > staging.target_files_per_range()
    ).tolist()
    fragmented_ranges = np.flatnonzero(fragment_counts > CUT_PIECES_PER_RANGE).tolist()
    if over_target_ranges:
        staging.validate_file_counts(
            cells.withColumn("range_id", table.range_of()), over_target_ranges, "file"
        )
    with ledger.change(settings, on_step) as change:
        if over_target_ranges or fragmented_ranges:
            classified_df = join_unique(
                cells,
                file_stats.rows.select("file", "crosses"),
                ["file"],
                other_size=file_stats.size,
            )
            needs_compaction = table.range_of().isin(over_target_ranges) | (
                table.range_of().isin(fragmented_ranges) & F.col("crosses")
            )
            change.add(classified_df.filter(needs_compaction), bulk=True)
            cells = classified_df.filter(~needs_compaction)
        change.add(cells, WriteLayout.BY_SLICE, bulk=True)
        cell_count = file_stats.measures["cells"]
        partitions = tuple(change.publication.added)
        ledger.record(
            change,
            LoadReport(
                settings,
                (),
                cell_count,
                cells_written=cell_count,
                partitions=partitions,
            ),
        )
    return ImportReport(
        file_stats.rows.drop("splits"),
        sorted({*over_target_ranges, *fragmented_ranges}),
    )


def _classify_files(cells: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Compute per-file statistics, reading only the keys. Large files have several ``splits``, written separately."""
    split_stats_df = cells.groupBy("slice_id", "file").agg(
        *map(F.expr, ("count(*) n", "min(rowkey) low", "max(rowkey) high"))
    )
    agg_exprs = (
        "sum(n) AS cells",
        "min(low) AS min_key",
        "max(high) AS max_key",
        "count(*) AS splits",
    )
    ranges = {
        "first_range": range_of(split_points, "min_key"),
        "last_range": range_of(split_points, "max_key"),
    }
    files = (
        split_stats_df.groupBy("file").agg(*map(F.expr, agg_exprs)).withColumns(ranges)
    )
    return files.withColumn("crosses", F.expr("first_range < last_range"))


def _max_files_per_range(files: DataFrame, ranges: int) -> np.ndarray:
    """Return upper bounds on each range's output file count: from all splits, and from boundary-crossing files only.

    Uses a difference array (add at a file's first range, subtract after its last) to avoid joining files to ranges.
    """
    deltas_df = files.selectExpr(
        "crosses",
        "stack(2, first_range, splits, last_range + 1, -splits) AS (range_id, step)",
    )
    deltas = np.zeros((2, ranges + 1), np.int64)
    for range_id, *range_deltas in (
        deltas_df.groupBy("range_id")
        .agg(F.sum("step"), F.expr("sum(IF(crosses, step, 0))"))
        .collect()
    ):
        deltas[:, range_id] = range_deltas
    return deltas.cumsum(axis=1)
