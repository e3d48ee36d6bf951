"""Cell table partitions: one per slice of a load, with its key bounds stored as partition columns.

A slice is the output of one task for one key range, so its size is bounded. Key lookups can prune most slices by
their bounds, and a slice can be replaced without touching the others.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.functions.ranges import range_of

PARTITION_SCHEMA = "load_id STRING, range_id INT, slice_id BIGINT, folder STRING, min_key STRING, max_key STRING"
# Catalogs limit the length of partition values. Keys that share a prefix of this many bytes encode identically.
MARKED_BYTES = 64
ABOVE_ALL_MARKS = "l"
# Bounds are downsampled to this limit before keys are bucketed. This is safe: it only prunes fewer partitions.
BOUNDS_PER_SEARCH = 20_000


class Partition(NamedTuple):
    load_id: str
    range_id: int
    slice_id: int
    folder: str
    """The table subdirectory containing the partition's files. This is the only field a rewrite changes."""
    min_key: str
    max_key: str
    """``min_key`` and ``max_key`` are inclusive bounds on the :func:`key_mark` of every key in the partition."""

    @classmethod
    def parse(cls, name: str) -> Partition:
        """Parse a row of ``SHOW PARTITIONS`` output."""
        load_id, range_id, slice_id, *rest = (
            part.split("=")[1] for part in name.split("/")
        )
        return cls(load_id, int(range_id), int(slice_id), *rest)

    @property
    def path(self) -> str:
        return f"{self.folder}/range_id={self.range_id}/slice_id={self.slice_id}"

    @property
    def spec(self) -> str:
        values = ", ".join(
            f"{name} = '{value}'" for name, value in self._asdict().items()
        )
        return f"PARTITION ({values})"


def key_mark(key: str) -> str:
    """Hex-encode a key's prefix as a catalog-safe partition value. The encoding preserves key order."""
    return "k" + key.encode()[:MARKED_BYTES].hex()


def key_marks(key: Column) -> Column:
    """Apply the :func:`key_mark` encoding to a column."""
    return F.concat(
        F.lit("k"), F.lower(F.hex(F.substring(key.cast("binary"), 1, MARKED_BYTES)))
    )


def range_bounds(split_points: Sequence[str], range_id: int) -> tuple[str, str]:
    """Return the encoded lower and upper bounds of a key range."""
    lower_bound = key_mark(split_points[range_id - 1] if range_id else "")
    return lower_bound, (
        key_mark(split_points[range_id])
        if range_id < len(split_points)
        else ABOVE_ALL_MARKS
    )


def prune_partitions(
    partitions: Sequence[Partition],
    keys_df: DataFrame,
    key: str,
    as_prefix: bool = False,
) -> list[Partition]:
    """Return the partitions that may contain any of the keys, or key prefixes if ``as_prefix`` is set.

    No cells are read. Spark buckets the keys by the sorted bounds, and only non-empty buckets are collected.
    """
    # '!' sorts before every hex digit, so appending it turns max_key into an exclusive upper bound.
    bounds = sorted(
        {
            bound
            for partition in partitions
            for bound in (partition.min_key, partition.max_key + "!")
        }
    )
    bounds = bounds[:: len(bounds) // BOUNDS_PER_SEARCH + 1]
    low = key_marks(F.col(key))
    encoded_df = keys_df.dropna(subset=key).select(
        low.alias("low"), F.concat(low, F.lit("~" * as_prefix)).alias("high")
    )
    intervals = sorted(
        encoded_df.groupBy(range_of(bounds, "low"))
        .agg(F.max(range_of(bounds, "high")))
        .collect()
    )
    running_max_ends = list(accumulate((end for _, end in intervals), max))

    def may_contain_keys(partition: Partition) -> bool:
        candidate_idx = bisect_left(
            running_max_ends, bisect_right(bounds, partition.min_key)
        )
        return candidate_idx < len(intervals) and intervals[candidate_idx][
            0
        ] <= bisect_right(bounds, partition.max_key)

    return list(filter(may_contain_keys, partitions))
