"""The data model: a table is a set of cell versions.

A *cell* is addressed by ``(rowkey, family, qualifier)``. Each write adds a *version* of it with a string ``value``
and a timestamp ``ts`` in epoch milliseconds. The *current* version has the greatest ``ts``, with ties broken by the
greatest ``value``. A *row* is all cells of one ``rowkey``, and a *column* is a ``(family, qualifier)`` pair.
No field is ever null, and strings are compared by their UTF-8 bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import StrEnum

CELL_KEY = ("rowkey", "family", "qualifier")
CELL_COLUMNS = (*CELL_KEY, "value", "ts")
CELL_SCHEMA = "rowkey STRING, family STRING, qualifier STRING, value STRING, ts BIGINT"

DEFAULT_NAMESPACE = "default"
DEFAULT_KEY = "rowkey"
DEFAULT_FAMILY = "d"
NEW_TABLE_RANGES = 5


class WritePath(StrEnum):
    """The strategy for converting source rows to cells."""

    UPSERT = "upsert"
    """Write the last non-null value of each column. Nulls leave the stored value unchanged."""
    BULK = "bulk"
    """Keep one whole row per key. Nulls are stored as empty strings, and the key is also stored as a cell."""


@dataclass(frozen=True)
class TableName:
    """The qualified name of a table in the session catalog."""

    namespace: str
    name: str

    def __post_init__(self) -> None:
        for part in (self.namespace, self.name):
            if not re.fullmatch(r"\w+", part, re.ASCII):
                raise ValueError(
                    f"a table or namespace name takes letters, digits and '_', got {part!r}"
                )

    @classmethod
    def parse(cls, text: str, namespace: str = DEFAULT_NAMESPACE) -> TableName:
        """Parse ``namespace:table``, ``namespace.table`` or an unqualified name, which defaults to ``namespace``."""
        parts = re.split("[:.]", text, maxsplit=1)
        return cls(*parts) if len(parts) == 2 else cls(namespace, text)

    def __str__(self) -> str:
        return f"`{self.namespace}`.`{self.name}`"
