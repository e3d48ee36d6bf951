"""Look up and delete stored versions by key, with partition pruning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.model import CELL_COLUMNS
from cellframe.operators.skew import fits_broadcast, join_unique
from cellframe.scratch import materialize
from cellframe.storage.partitions import Partition, prune_partitions
from cellframe.storage.table import CellTable, TableChange


class RowKeys:
    """Lookup rows that are unique on the join keys ``on``: ``rowkey`` and optionally ``family`` and ``qualifier``.

    The rows stay materialized until the ``with`` block exits, so they remain valid if the table changes.
    Version scans are pruned at three levels: by key range, by partition key bounds, and by pushing the minimum and
    maximum key down to Parquet to skip row groups.
    """

    def __init__(
        self, table: CellTable, keys_df: DataFrame, on: Sequence[str] = ("rowkey",)
    ):
        key_bounds = {"least": F.min("rowkey"), "greatest": F.max("rowkey")}
        self._saved = materialize(
            keys_df, ranges=F.collect_set(table.range_of()), **key_bounds
        )
        self._table, self._on = table, list(on)
        self.rows, self.count = self._saved.rows, self._saved.count

    @cached_property
    def candidates(self) -> list[Partition]:
        """Partitions that may contain these keys. No other partitions are read."""
        ranges = self._saved.measures["ranges"]
        partitions = self._table.partitions(ranges)
        return (
            prune_partitions(partitions, self.rows, "rowkey")
            if len(partitions) > len(ranges)
            else partitions
        )

    def versions(self, *extra_cols: str) -> DataFrame:
        """Return the matching versions along with ``extra_cols`` from the lookup rows."""
        return self._matches(self._table.versions_in(self.candidates), "inner").select(
            *CELL_COLUMNS, *extra_cols
        )

    def stage_removal(self, change: TableChange, only: Column | None = None) -> None:
        """Stage the deletion of matching versions, optionally filtered by ``only``, a predicate on the joined rows."""
        if not self.count:
            return

        def select_to_delete(cells: DataFrame) -> DataFrame:
            return (
                self._matches(cells, "left_semi")
                if only is None
                else self._matches(cells, "inner").filter(only)
            )

        def select_to_retain(cells: DataFrame) -> DataFrame:
            if only is None:
                return self._join(cells, "left_anti")
            return self._join(cells, "left").filter(~only.eqNullSafe(True))

        affected = self._table.partitions_holding(select_to_delete, self.candidates)
        change.rewrite(
            affected, select_to_retain, shuffles=not fits_broadcast(self._saved.size)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._saved.discard()

    def _matches(self, cells: DataFrame, how: str) -> DataFrame:
        min_key = self._saved.measures["least"]
        max_key = self._saved.measures["greatest"]
        # Invalid UTF-8 bytes are decoded as replacement characters, which would make the bounds incorrect.
        if self.count and "�" not in min_key + max_key:
            cells = cells.filter(F.col("rowkey").between(min_key, max_key))
        return self._join(cells, how)

    def _join(self, cells: DataFrame, how: str) -> DataFrame:
        return join_unique(cells, self.rows, self._on, how, self._saved.size)
