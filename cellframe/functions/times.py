"""Helpers for cell timestamps (epoch milliseconds) and time-based retention."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from cellframe.functions.quoting import quoted

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_millis(col_name: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to epoch milliseconds, assuming UTC regardless of the session time zone."""
    since_epoch = f"{quoted(col_name)} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(
        f"CAST(floor(CAST({since_epoch} AS DECIMAL(20, 6)) * 1000) AS BIGINT)"
    )


@dataclass(frozen=True)
class SourceTimeColumn:
    """A source column of timestamps, dates or epoch milliseconds. Values without a time zone are treated as UTC."""

    name: str
    kind: DataType

    def __post_init__(self) -> None:
        if not isinstance(
            self.kind, (TimestampType, TimestampNTZType, DateType, IntegralType)
        ):
            raise ValueError(
                f"a time must be a timestamp, a date or a whole number, not {self.kind.simpleString()}"
            )

    def millis(self) -> Column:
        column = F.col(quoted(self.name))
        match self.kind:
            case TimestampType():
                return F.unix_millis(column)
            case TimestampNTZType():
                return epoch_millis(self.name)
            case DateType():
                return F.unix_date(column).cast("bigint") * DAY_MS
        return column.cast("bigint")

    def at_or_after(self, ts: int) -> Column:
        """Return ``millis() >= ts`` as a comparison of the raw column with a constant, to allow predicate pushdown."""
        days, remainder_ms = divmod(ts, DAY_MS)
        match self.kind:
            case TimestampType():
                bound = f"timestamp_millis({ts:d}L)"
            case TimestampNTZType():
                bound = f"CAST(date_from_unix_date({days}) AS TIMESTAMP_NTZ) + INTERVAL {remainder_ms} MILLISECONDS"
            case DateType():
                bound = f"date_from_unix_date({days + (remainder_ms > 0)})"
            case _:
                bound = f"{ts:d}L"
        return F.expr(f"{quoted(self.name)} >= {bound}")


def to_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(milliseconds=1)


def retention_cutoff(as_of: date, retention_days: int, time_zone: str = "UTC") -> int:
    """Return local midnight at the end of the day ``retention_days`` before ``as_of``, in epoch milliseconds.

    Cells written before the cutoff are expired, so a retention of zero days also expires cells written on ``as_of``.
    """
    if retention_days < 0:
        raise ValueError(
            f"the number of days to keep must not be negative, got {retention_days}"
        )
    return to_millis(
        datetime.combine(
            as_of + timedelta(days=1 - retention_days), time.min, ZoneInfo(time_zone)
        )
    )


def is_expired(cutoff: int, ts_col: str = "ts") -> Column:
    """Return whether the timestamp is in ``[0, cutoff)``. Negative values are not write times and never expire."""
    return F.expr(f"{quoted(ts_col)} >= 0 AND {quoted(ts_col)} < {cutoff:d}")
