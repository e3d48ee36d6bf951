"""Secondary indexes: separate cell tables for looking up rows by the current value of a column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions.keys import SEPARATOR
from cellframe.model import TableName
from cellframe.operators.comparison import filter_columns, with_stored_value
from cellframe.operators.skew import prefilter_by_keys
from cellframe.operators.versions import current_cells
from cellframe.plans.load import get_or_create_table
from cellframe.plans.maintenance import stage_delete_matching
from cellframe.scratch import materialize
from cellframe.storage.table import CellTable

_INDEX_FAMILY = "i"


@dataclass(frozen=True)
class ValueIndex:
    """An index on the column ``(family, qualifier)``, with one entry per row whose current value is not empty.

    The index key concatenates the value, the separator and the row key, so a prefix scan finds all rows with a value
    and even a very common value can span ranges. The qualifier repeats the row key to prevent collisions when a
    separator inside a value makes two index keys equal.
    """

    store: CellTable
    family: str
    qualifier: str

    @classmethod
    def build(
        cls, versions: DataFrame, index_name: TableName, family: str, qualifier: str
    ) -> ValueIndex:
        """Build the index from ``versions`` and bulk-load it into the table ``index_name``, overwriting its contents."""
        with materialize(
            _build_index_entries(
                current_cells(filter_columns(versions, family, [qualifier]))
            )
        ) as entries:
            index_table = get_or_create_table(
                versions.sparkSession, index_name, entries.rows, entries.count
            )
            with index_table.change() as change:
                change.clear()
                change.add(entries, bulk=True)
        return cls(index_table, family, qualifier)

    def entries(self) -> DataFrame:
        """Return each entry's ``value``, indexed ``rowkey``, ``index_key`` and the value's ``ts``."""
        return self.store.current().selectExpr(
            "value", "qualifier AS rowkey", "rowkey AS index_key", "ts"
        )

    def upsert(self, table: CellTable, cells: DataFrame) -> DataFrame:
        """Append distinct cells to the indexed table and keep the index consistent.

        Returns ``rowkey``, ``action`` ('delete' or 'put') and ``value`` for each entry removed or added. The index is
        committed first, so if the job fails between the two commits, a retry finds the same diff and completes both.
        """
        with table.change() as change, materialize(cells) as materialized_cells:
            change.add(materialized_cells.rows)
            indexed_column = (self.family, [self.qualifier])
            incoming_df = filter_columns(materialized_cells.rows, *indexed_column)
            compared_df = with_stored_value(
                incoming_df,
                prefilter_by_keys(
                    filter_columns(table.versions(), *indexed_column), incoming_df
                ),
            )
            supersedes_stored = (
                "stored_ts IS NULL OR (ts, value) > (stored_ts, stored_value)"
            )
            updates_df = materialize(
                compared_df.filter(supersedes_stored).select(
                    "rowkey", "value", "ts", "stored_value"
                )
            ).rows
            stale_df = updates_df.filter("stored_value <> value").withColumn(
                "value", F.col("stored_value")
            )
            with self.store.change() as index_change:
                stage_delete_matching(
                    index_change,
                    _build_index_entries(stale_df).select("rowkey", "qualifier"),
                )
                index_change.add(_build_index_entries(updates_df))
        return (
            updates_df.filter("NOT stored_value <=> value")
            .selectExpr(
                "rowkey",
                "stack(2, 'delete', stored_value, 'put', value) AS (action, value)",
            )
            .filter("value <> ''")
        )


def _build_index_entries(cells: DataFrame) -> DataFrame:
    return cells.filter("value <> ''").selectExpr(
        f"concat(value, '{SEPARATOR}', rowkey) AS rowkey",
        f"'{_INDEX_FAMILY}' AS family",
        "rowkey AS qualifier",
        "value",
        "ts",
    )
