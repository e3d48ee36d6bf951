"""Load settings, validated before any data is read or written."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import StrEnum
from zoneinfo import ZoneInfo, available_timezones

from cellframe.functions.times import retention_cutoff, to_millis
from cellframe.model import (
    DEFAULT_FAMILY,
    DEFAULT_KEY,
    NEW_TABLE_RANGES,
    TableName,
    WritePath,
)
from cellframe.storage.table import Receipt

# Case-insensitive mode syntax used by schedulers. "expurgo|N" is a purge with N days of retention.
_INGESTION = re.compile(
    r"(append|truncate)|expurgo\|([0-9]{1,4})", re.ASCII | re.IGNORECASE
)


class InvalidSettingsError(ValueError):
    """Raised for invalid load settings, before any data is read or modified."""


class Mode(StrEnum):
    """How a load handles the table's existing cells."""

    APPEND = "append"
    """Keep existing cells; newer versions supersede them."""
    TRUNCATE = "truncate"
    """Delete all existing cells but preserve the split points."""
    PURGE = "purge"
    """Delete the entire row if any of its current cells has expired."""


def parse_ingestion(text: str | None) -> tuple[Mode, int | None]:
    """Parse ``append`` (the default), ``truncate`` or ``expurgo|N`` into a mode and retention days."""
    if text is None:
        return Mode.APPEND, None
    parsed = _INGESTION.fullmatch(text)
    if not parsed:
        raise InvalidSettingsError(
            f"ingestion must be append, truncate or expurgo|N, got {text!r}"
        )
    mode, days = parsed.groups()
    return (Mode(mode.lower()), None) if mode else (Mode.PURGE, int(days))


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for a load, excluding its source. See ``ColumnMapping`` for ``order_by`` and ``unstored``."""

    table: TableName
    key: str = DEFAULT_KEY
    family: str = DEFAULT_FAMILY
    mode: Mode = Mode.APPEND
    retention_days: int | None = None
    path: WritePath = WritePath.BULK
    order_by: Sequence[str] = ()
    unstored: Sequence[str] = ()
    run_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    """Timestamp of the new cells and reference date for the purge cutoff. Naive datetimes are treated as UTC."""
    zone: str = "UTC"
    """Time zone that defines day boundaries for a purge."""
    partitions: int | None = None
    """Number of tasks that write the new cells. Derived from the load size by default."""
    staging_dir: str | None = None
    """Staging directory on the table's file system. Defaults to a hidden directory under the table."""
    load_id: str | None = None
    """Idempotency key. A retry completes the load, or is a no-op if it is already in the table's ledger."""
    receipt: Receipt | None = None
    """Equivalent of ``load_id`` for numbered streaming micro-batches."""
    preview_rows: int = 10
    """Number of rows to print with the source row count and column mapping. 0 disables the preview."""
    ranges: int = NEW_TABLE_RANGES
    """Number of evenly sized key ranges to use when creating a new table."""
    output_format: str | None = None
    """Spark data source to write to instead of a cell table."""
    output_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        try:
            object.__setattr__(self, "mode", Mode(self.mode))
            object.__setattr__(self, "path", WritePath(self.path))
        except ValueError as error:
            raise InvalidSettingsError(str(error)) from None
        if (self.mode is Mode.PURGE) != (self.retention_days is not None):
            raise InvalidSettingsError(
                "a purge needs retention_days, and no other mode takes them"
            )
        if self.mode is Mode.PURGE and self.retention_days < 0:
            raise InvalidSettingsError(
                f"retention_days must not be negative, got {self.retention_days}"
            )
        if self.partitions is not None and self.partitions < 1:
            raise InvalidSettingsError(
                f"partitions must be at least 1, got {self.partitions}"
            )
        if self.ranges < 1 or self.preview_rows < 0:
            raise InvalidSettingsError(
                "ranges must be at least 1, and preview_rows must not be negative"
            )
        if self.output_format and (
            self.mode is Mode.PURGE or self.receipt or self.load_id is not None
        ):
            raise InvalidSettingsError(
                "a connector has no cell times to purge by and keeps no ledger"
            )
        if self.output_options and not self.output_format:
            raise InvalidSettingsError("output_options need an output_format")
        if self.zone != "UTC" and self.zone not in available_timezones():
            raise InvalidSettingsError(f"unknown time zone {self.zone!r}")

    @property
    def ts(self) -> int:
        return to_millis(self.run_at)

    @property
    def cutoff(self) -> int:
        """Retention cutoff for a purge. Cells older than this timestamp have expired."""
        run_date = datetime.fromtimestamp(self.ts // 1000, ZoneInfo(self.zone)).date()
        return retention_cutoff(run_date, self.retention_days, self.zone)
