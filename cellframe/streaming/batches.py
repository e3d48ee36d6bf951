"""Write streaming micro-batches idempotently and compact them to limit partition growth."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame

from cellframe.storage.batch_table import BatchTable
from cellframe.storage.partitions import Partition
from cellframe.storage.table import CellTable, Receipt

LOADS_PER_TIER = 16
FIRST_TIER = "tier0"


def batch_receipt(name: str, batch_df: DataFrame, batch_id: int) -> Receipt:
    """Build a batch's idempotency receipt. It includes the query ID, as batch IDs start at 0 in each new checkpoint."""
    return Receipt(f"{name} {_query_id(batch_df)}", batch_id)


def write_batch(table: BatchTable, rows: DataFrame, batch_id: int) -> None:
    """Write a micro-batch. Queries from another checkpoint are rejected, as they would overwrite earlier batches."""
    table.claim(_query_id(rows))
    table.write(rows, batch_id)


def compact_batches(table: CellTable) -> None:
    """Compact each key range's full tiers into a single load in the next tier, preserving all versions.

    Each cell is rewritten once per tier, and the partition count grows logarithmically with the number of batches.
    Deletes do not change a partition's load, so its tier is also unchanged.
    """
    while full_tier := _lowest_full_tier(table):
        tier, partitions = full_tier
        with table.change() as change:
            change.drop(partitions)
            change.add(table.versions_in(partitions), label=f"tier{tier + 1}")


def _lowest_full_tier(table: CellTable) -> tuple[int, list[Partition]] | None:
    partitions_by_tier_and_range = defaultdict(list)
    full_tiers = defaultdict(list)
    for partition in table.partitions():
        if tier := re.match(r"tier([0-9]+)_", partition.load_id):
            partitions_by_tier_and_range[int(tier[1]), partition.range_id].append(
                partition
            )
    for (tier, _), partitions in partitions_by_tier_and_range.items():
        if len({partition.load_id for partition in partitions}) >= LOADS_PER_TIER:
            full_tiers[tier] += partitions
    return min(full_tiers.items(), default=None)


def _query_id(batch_df: DataFrame) -> str:
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
