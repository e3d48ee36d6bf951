"""Size-aware range partitioning: each key range gets write tasks in proportion to its size in bytes.

Rows are sampled with probability proportional to their size. Large ranges are split into parts of about the target
task size, and adjacent small ranges are coalesced into one task. Sampling affects only task balance, never results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellframe.functions.ranges import range_of
from cellframe.scratch import materialize, row_size

# In-memory bytes per task. Smaller tasks are not worth their overhead and output file; larger ones write oversized files.
MIN_TASK_BYTES = 4 << 20
MAX_TASK_BYTES = 4 << 30
TASK = "_task"
_SAMPLES_PER_TASK = 64


def spread(
    rows: DataFrame,
    sort_key: Column,
    split_points: Sequence[str],
    size: int | None = None,
    max_tasks_per_range: int | None = None,
) -> DataFrame:
    """Range-partition the rows by ``sort_key``, a string that starts with the row's ``rowkey``.

    No task gets much more than ``MAX_TASK_BYTES``, regardless of the session's shuffle partition count, unless its
    range is capped by ``max_tasks_per_range``. Rows with the same sort key always go to the same task. The input is
    evaluated twice, or only once if its ``size`` is known to be small.
    """
    return repartition_with_task_id(
        rows, sort_key, split_points, MAX_TASK_BYTES, size, max_tasks_per_range
    ).drop(TASK)


def repartition_with_task_id(
    rows: DataFrame,
    sort_key: Column,
    split_points: Sequence[str],
    max_bytes: int,
    size: int | None = None,
    max_tasks_per_range: int | None = None,
) -> DataFrame:
    """Repartition like :func:`spread` into tasks of up to about ``max_bytes``, adding the task ID as :data:`TASK`.

    A window whose partition keys include this column needs no further shuffle.
    """
    if size is not None:
        boundaries = _compute_task_boundaries(
            _priority_sample(rows, sort_key, split_points),
            size,
            split_points,
            max_bytes,
            max_tasks_per_range,
        )
    else:
        min_stride = min(MIN_TASK_BYTES, max_bytes) / _SAMPLES_PER_TASK
        with materialize(
            _downsample(_priority_sample(rows, sort_key, split_points), min_stride),
            size=F.sum("bytes"),
        ) as sample:
            boundaries = _compute_task_boundaries(
                sample.rows,
                sample.measures["size"] or 0,
                split_points,
                max_bytes,
                max_tasks_per_range,
            )
    if not boundaries:
        return rows.withColumn(TASK, F.lit(0)).repartition(1)
    assigned_df = (
        rows.withColumn("_place", sort_key)
        .withColumn(TASK, range_of(boundaries, "_place"))
        .drop("_place")
    )
    return assigned_df.repartitionById(len(boundaries) + 1, TASK)


def _priority_sample(
    rows: DataFrame, sort_key: Column, split_points: Sequence[str]
) -> DataFrame:
    """Assign size-weighted sampling priorities: ``priority >= stride`` selects about one row per ``stride`` bytes."""
    weighted_df = rows.select(
        range_of(split_points).alias("range_id"),
        sort_key.alias("place"),
        row_size(rows).alias("bytes"),
    )
    return weighted_df.withColumn("priority", F.col("bytes") / (1 - F.rand(0)))


def _downsample(sample_df: DataFrame, stride: float) -> DataFrame:
    return sample_df.filter(F.col("priority") >= stride).withColumn(
        "bytes", F.greatest("bytes", F.lit(stride))
    )


def _compute_task_boundaries(
    sample_df: DataFrame,
    size: float,
    split_points: Sequence[str],
    max_bytes: int,
    max_tasks_per_range: int | None,
) -> set[str]:
    """Return the sort keys at which a new task starts. Only one row per task and range is collected to the driver."""
    parallelism = int(sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_bytes = min(max(size / parallelism, MIN_TASK_BYTES), max_bytes)
    if size <= target_bytes:
        return set()
    range_window = Window.partitionBy("range_id")
    range_bytes = F.sum("bytes").over(range_window)
    byte_offset = F.sum("bytes").over(
        range_window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("bytes")
    num_tasks = F.least(F.ceil(range_bytes / target_bytes), F.lit(max_tasks_per_range))
    bucketed_df = _downsample(sample_df, target_bytes / _SAMPLES_PER_TASK).withColumn(
        "part", F.floor(byte_offset / range_bytes * num_tasks)
    )

    boundaries = set()
    task_bytes = 0
    range_starts = ["", *sorted(split_points)]
    parts_df = bucketed_df.groupBy("range_id", "part").agg(
        F.min("place"), F.sum("bytes")
    )
    for range_id, part, min_sort_key, part_bytes in sorted(parts_df.collect()):
        if part or (task_bytes and task_bytes + part_bytes > target_bytes):
            boundaries.add(min_sort_key if part else range_starts[range_id])
            task_bytes = 0
        task_bytes += part_bytes
    return boundaries
