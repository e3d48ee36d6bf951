"""Mapping of source columns to the row key, cell qualifiers and the ordering used for deduplication."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellframe.functions.text import as_text
from cellframe.model import DEFAULT_FAMILY, DEFAULT_KEY, TableName

# Pseudo column family that connectors use to identify the row key column.
KEY_FAMILY = "rowkey"


@dataclass(frozen=True)
class ColumnMapping:
    """Maps a source schema to cells: each non-key column becomes a qualifier of the same name in one family.

    Column names are case-sensitive. Duplicate keys resolve to the greatest row by ``order_by``, with nulls
    lowest. Ties are broken by the greatest string value, so results do not depend on task execution order.
    Columns in ``unstored`` can be used for ordering but are not written as cells.
    """

    schema: StructType
    key: str = DEFAULT_KEY
    family: str = DEFAULT_FAMILY
    order_by: Sequence[str] = ()
    unstored: Sequence[str] = ()

    def __post_init__(self) -> None:
        names = self.schema.names
        if duplicates := [name for name, count in Counter(names).items() if count > 1]:
            raise ValueError(f"the source has more than one column named {duplicates}")
        if self.key not in names:
            raise ValueError(
                f"the source has no key column {self.key!r}; its columns are {names}"
            )
        if missing := [
            name for name in (*self.order_by, *self.unstored) if name not in names
        ]:
            raise ValueError(
                f"the source has no columns {missing}; its columns are {names}"
            )

    @property
    def qualifiers(self) -> list[str]:
        """The value column names, in cell storage order."""
        return sorted(
            name
            for name in self.schema.names
            if name != self.key and name not in self.unstored
        )

    @property
    def slots(self) -> dict[str, str]:
        """A mapping from each qualifier to its column alias in :meth:`text_rows`."""
        return {
            qualifier: f"value_{index}"
            for index, qualifier in enumerate(self.qualifiers)
        }

    @property
    def order_slots(self) -> list[str]:
        return [f"order_{index}" for index in range(len(self.order_by))]

    def text_rows(self, source: DataFrame) -> DataFrame:
        """Select ``rowkey``, the value columns as strings and the ordering columns with their original types.

        Columns are referenced by position and aliased, because source names may contain dots, differ only
        in case, or collide with cell field names.
        """
        temp_names = {name: f"_{index}" for index, name in enumerate(self.schema.names)}
        aliases = {self.key: "rowkey", **self.slots}
        return source.toDF(*temp_names.values()).select(
            *(
                as_text(temp_names[name], self.schema[name].dataType).alias(alias)
                for name, alias in aliases.items()
            ),
            *(
                F.expr(f"{temp_names[name]} AS {alias}")
                for name, alias in zip(self.order_by, self.order_slots)
            ),
        )

    def stored_text(self, source: DataFrame) -> DataFrame:
        """Select the key and value columns as strings, preserving their source names and order."""
        aliases = {self.key: "rowkey", **self.slots}
        names = [name for name in self.schema.names if name in aliases]
        return (
            self.text_rows(source)
            .select(*(aliases[name] for name in names))
            .toDF(*names)
        )

    def to_json(self, table: TableName) -> str:
        """Serialize the mapping to the JSON catalog format used by wide-column connectors."""
        families = {self.key: KEY_FAMILY} | dict.fromkeys(self.qualifiers, self.family)
        return json.dumps(
            {
                "table": {"namespace": table.namespace, "name": table.name},
                "rowkey": self.key,
                "columns": {
                    name: {"cf": cf, "col": name, "type": "string"}
                    for name, cf in families.items()
                },
            }
        )
