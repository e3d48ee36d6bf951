"""Column expressions for building and validating row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"
SALT_DIGITS = "0123456789abcdef"


def composite_key(*fields: str) -> Column:
    """Cast the fields to strings and join them with the separator, unescaped. Return null if any field is null.

    ``concat_ws`` is avoided because it skips nulls, which would cause key collisions.
    """
    separator = F.lit(SEPARATOR)
    parts = [
        part for field in fields for part in (separator, F.col(field).cast("string"))
    ]
    return F.concat(*parts[1:])


def has_valid_key(key_col: str = "rowkey") -> Column:
    """Return whether the row key is non-null and non-empty. Whitespace-only keys are valid."""
    return F.col(key_col).isNotNull() & (F.col(key_col) != "")


def key_validation_error(*fields: str) -> Column:
    """Return the code of the first failed check, or null if the fields form an unambiguous composite key."""
    string_values = F.array(*(F.col(field).cast("string") for field in fields))
    return (
        F.when(F.concat(*fields).isNull(), "null_field")
        .when(F.array_contains(string_values, ""), "empty_field")
        .when(F.concat(*fields).contains(SEPARATOR), "separator_in_field")
    )


def key_prefix(num_fields: int, key_col: str = "rowkey") -> Column:
    """Return the first ``num_fields`` key fields with their trailing separator, or null if the key is too short."""
    prefix = F.substring_index(key_col, SEPARATOR, num_fields)
    return F.when(prefix != F.col(key_col), F.concat(prefix, F.lit(SEPARATOR)))


def salted_key(key_col: str = "rowkey") -> Column:
    """Prefix the key with the first hex digit of its MD5 hash to spread adjacent keys across 16 salt buckets."""
    return F.concat(F.substring(F.md5(key_col), 1, 1), F.lit(SEPARATOR), key_col)
