"""Size-balanced sharding that co-locates identical texts, using the Karmarkar-Karp largest differencing method."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.llm.numbering import number_rows
from cellframe.llm.tasks import distribute_package, sanitize_text
from cellframe.operators.skew import join_unique
from cellframe.scratch import Materialized, materialize, scratch_scope

GROUPS_PER_TASK = 10_000


def shard_documents(
    documents: DataFrame, shards: int, row_overhead: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0-based position in the shard) for each row.

    A row's size is its text length in bytes plus ``row_overhead``. Rows with identical text form a group that is never
    split, so a group larger than the target shard size gets its own shard. Groups of equal size are ordered by hash.
    Null text is treated as empty. Duplicate rows and rows with a null id each get a slot. Empty input gives an empty
    result.
    """
    checksum = F.crc32(sanitize_text().cast("binary")).alias("text_crc32")
    with materialize(_add_size_and_hash(documents, row_overhead, checksum)) as sized:
        return _assign_shards_and_slots(sized.rows, shards)


def write_shards(
    documents: DataFrame, folder: str, shards: int, row_overhead: int = 0
) -> None:
    """Write each row once to a new directory, partitioned by shard and sorted by slot as in ``shard_documents``.

    Each shard is a subdirectory. All columns are preserved, except that ``shard`` and ``slot`` are overwritten.
    Duplicate rows and rows with a null id are written like any other. Empty input produces a directory with no shards.
    """
    row_struct = F.struct("*").alias("row")
    with scratch_scope():
        sharded_df = _assign_shards_and_slots(
            _add_size_and_hash(
                documents.drop("shard", "slot"), row_overhead, row_struct
            ),
            shards,
        )
        sharded_df.select("row.*", "shard", "slot").orderBy(
            "shard", "slot"
        ).write.partitionBy("shard").parquet(folder)


def _add_size_and_hash(
    documents: DataFrame, row_overhead: int, carried: Column
) -> DataFrame:
    size = F.octet_length(sanitize_text()).cast("long") + row_overhead
    return documents.select(
        "doc_id", size.alias("size"), carried, F.xxhash64(sanitize_text()).alias("item")
    )


def _assign_shards_and_slots(sized_df: DataFrame, shards: int) -> DataFrame:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    with materialize(_item_sizes(sized_df, "item")) as groups, balance(
        groups, shards
    ) as assignments:
        sharded = materialize(
            join_unique(
                sized_df, assignments.rows, ["item"], other_size=assignments.size
            )
        )
    return number_rows(sharded.rows, "shard", ["doc_id", "item"], "slot").select(
        *sized_df.drop("item").columns, "shard", "slot"
    )


def balance(items: Materialized, shards: int) -> Materialized:
    """Assign a ``shard`` to each distinct ``item`` (a hash or sequential id), balancing the shards by ``size``.

    The heaviest items, which always fit in one task, are processed first and form one partial partition. The rest are
    split evenly into buckets and differenced per bucket, then the buckets' partial partitions are merged in a tree.
    """
    distribute_package(items.rows.sparkSession)
    total = items.rows.agg(F.sum("size")).first()[0] or 0
    is_heavy = F.col("size") > total // _groups_per_task(shards)
    singletons = items.rows.selectExpr("item", "size", "item AS part")
    with materialize(
        _merge_partial_partitions(singletons.filter(is_heavy), 1, [0] * shards, 0)
    ) as heavy:
        size_by_shard = dict(_item_sizes(heavy.rows, "bundle").collect())
        heavy_sizes = [size_by_shard.get(shard, 0) for shard in range(shards)]
        with _assign_shards_hierarchically(
            singletons.filter(~is_heavy),
            items.count - heavy.count,
            heavy_sizes,
            total - sum(heavy_sizes),
        ) as light:
            return materialize(
                light.rows.unionByName(
                    heavy.rows.selectExpr("item", "INT(bundle) AS shard")
                )
            )


def _assign_shards_hierarchically(
    subsets: DataFrame, num_subsets: int, heavy_sizes: list[int], total: int
) -> Materialized:
    """Assign a ``shard`` to each subset, given as an ``item`` with a ``size`` in the partial partition ``part``."""
    shards = len(heavy_sizes)
    num_buckets = max(math.ceil(num_subsets / _groups_per_task(shards)), 1)
    merged_df = _merge_partial_partitions(subsets, num_buckets, heavy_sizes, total)
    if num_buckets == 1:
        return materialize(merged_df.selectExpr("item", "INT(bundle) AS shard"))
    with materialize(merged_df) as members:
        bundles = _item_sizes(members.rows, "bundle").withColumn(
            "part", F.expr(f"item DIV {shards}")
        )
        with _assign_shards_hierarchically(
            bundles, num_buckets * shards, heavy_sizes, total
        ) as assignments:
            bundle_shards = assignments.rows.withColumnRenamed("item", "bundle")
            sharded_df = join_unique(
                members.rows, bundle_shards, ["bundle"], other_size=assignments.size
            )
            return materialize(sharded_df.select("item", "shard"))


def _merge_partial_partitions(
    subsets: DataFrame, num_buckets: int, heavy_sizes: list[int], total: int
) -> DataFrame:
    """Merge each bucket's partial partitions into one, with the resulting subset ids in ``bundle``.

    Each bucket is seeded with its proportional share of ``heavy_sizes``, so its partition is skewed to compensate for
    the heavy items. The root of the tree is seeded with the full sizes, and its bundles are the final shards.
    """
    shards = len(heavy_sizes)

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        sorted_bucket = bucket.sort_by("item")
        sizes = sorted_bucket["size"].to_pylist()
        parts = groupby(zip(sorted_bucket["part"].to_pylist(), sizes), itemgetter(0))
        seed_sizes = (
            [size * sum(sizes) // total for size in heavy_sizes]
            if total
            else heavy_sizes
        )
        shard_ids = largest_differencing(
            [seed_sizes, *([size for _, size in group] for _, group in parts)], shards
        )
        bundles = (
            sorted_bucket["bucket"].to_numpy() * shards
            + np.argsort(shard_ids[:shards])[shard_ids[shards:]]
        )
        return sorted_bucket.select(["item", "size"]).append_column(
            "bundle", pa.array(bundles)
        )

    bucketed_df = subsets.withColumn(
        "bucket", F.pmod("part", F.lit(num_buckets)).cast("long")
    )
    grouped = (
        bucketed_df.withColumn("task", F.col("bucket").cast("int"))
        .repartitionById(num_buckets, "task")
        .groupBy("task")
    )
    return grouped.applyInArrow(merge_bucket, "item long, size long, bundle long")


def _groups_per_task(shards: int) -> int:
    return max(GROUPS_PER_TASK, 8 * shards)


def largest_differencing(
    partitions: Sequence[Sequence[int]], shards: int
) -> np.ndarray:
    """Return the shard of every subset in ``partitions``, where each partial partition is a list of subset sums.

    A single item is a partial partition with one subset. The two partitions with the largest spread are merged
    repeatedly, pairing the largest subset of one with the smallest of the other. A subset is stored as its sum and the
    id of a representative input subset; empty subsets are omitted.
    """

    def spread(subsets: list[tuple[int, int]]) -> int:
        return subsets[-1][0] - (subsets[0][0] if len(subsets) == shards else 0)

    subset_ids = count()
    indexed_parts = [sorted(zip(sums, subset_ids)) for sums in partitions]
    parents = np.arange(next(subset_ids))
    heap = [
        (-spread(part), tiebreaker, part)
        for tiebreaker, part in enumerate(indexed_parts)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        overlap = max(len(first) + len(second) - shards, 0)
        subsets = first[overlap:] + second[overlap:]
        for (size, subset_id), (other_size, other_id) in zip(
            first[:overlap], reversed(second[:overlap])
        ):
            subsets.append((size + other_size, subset_id))
            parents[other_id] = subset_id
        subsets.sort()
        heapq.heappush(heap, (-spread(subsets), tiebreaker, subsets))
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1].astype(np.int32)


def _item_sizes(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(F.col(key).alias("item")).agg(F.sum("size").alias("size"))
