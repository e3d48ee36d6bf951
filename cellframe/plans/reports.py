"""Load reporting: a source preview before the write and metrics after it."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from cellframe.operators.mapping import ColumnMapping
from cellframe.plans.settings import LoadSettings
from cellframe.storage.partitions import Partition

_MAX_PREVIEW_CHARS = 60


@dataclass(frozen=True)
class LoadReport:
    """Result of a single load attempt. Counts are not populated if the load was already applied."""

    settings: LoadSettings
    columns: tuple[str, ...]
    """Value columns, in source order."""
    source_rows: int = 0
    row_keys: int | None = None
    """Number of distinct keys, if the load computes it."""
    cells_written: int = 0
    rows_purged: int = 0
    partitions: tuple[Partition, ...] = ()
    """Table partitions containing the new cells."""
    preview: tuple[Row, ...] = ()
    """Previewed source rows, in their stored string representation."""
    done_before: bool = False


def preview_source(
    text_df: DataFrame, row_count: int, mapping: ColumnMapping, settings: LoadSettings
) -> tuple[Row, ...]:
    """Fetch at most ``settings.preview_rows`` materialized rows and print them with :func:`preview_rows`."""
    preview = text_df.take(settings.preview_rows) if settings.preview_rows else ()
    return preview_rows(text_df.columns, preview, row_count, mapping, settings)


def preview_rows(
    columns: Sequence[str],
    preview: Sequence[Row],
    row_count: int,
    mapping: ColumnMapping,
    settings: LoadSettings,
) -> tuple[Row, ...]:
    """Print a preview of the load to stderr, leaving stdout free for the caller's results."""
    if settings.preview_rows:
        lines = [
            f"source rows: {row_count}",
            f"column mapping: {mapping.to_json(settings.table)}",
        ]
        lines += (
            " | ".join(repr(value)[:_MAX_PREVIEW_CHARS] for value in row)
            for row in (columns, *preview)
        )
        print("\n".join(lines), file=sys.stderr)
    return tuple(preview)
