"""Materialize intermediate results so they are computed once and survive executor loss, collecting metrics on write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from cellframe.folders import ManagedTempDir, get_shared_dir
from cellframe.functions.quoting import quoted

# Hash table overhead per row and per field in bytes, excluding the field's contents.
_ROW_OVERHEAD = 40
_FIELD_OVERHEAD = 16
_scoped_folders: ContextVar[list[ManagedTempDir] | None] = ContextVar(
    "scratch_in_scope", default=None
)


@dataclass(frozen=True)
class Materialized:
    """A DataFrame persisted to the shared directory. As a context manager, it deletes its files on exit."""

    rows: DataFrame
    count: int
    size: int
    """Estimated uncompressed in-memory size, in bytes."""
    measures: dict[str, Any]
    folder: ManagedTempDir

    def discard(self) -> None:
        self.folder.remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything this thread materialized within the block or decorated call.

    Operators cannot clean up their intermediate results because the DataFrames they return may still read them.
    In a long-running session, wrap each job in a scope, including its final write.
    """
    temp_dirs: list[ManagedTempDir] = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(rows: DataFrame, **measures: Column) -> Materialized:
    """Write ``rows`` to Parquet and read them back, computing the given aggregates during the write.

    This truncates lineage like ``checkpoint()``, but allows column pruning on later reads and gives the planner actual
    sizes instead of estimates that grow with every join in a loop. The files are kept until they are discarded,
    their :func:`scratch_scope` exits or the application ends.
    """
    spark, schema = rows.sparkSession, rows.schema
    temp_dir = ManagedTempDir(spark, get_shared_dir(spark), "scratch")
    if (temp_dirs := _scoped_folders.get()) is not None:
        temp_dirs.append(temp_dir)
    observation = Observation()
    base_aggs = [
        F.expr("count(*) AS _count"),
        F.coalesce(F.sum(row_size(rows)), F.lit(0)).alias("_size"),
    ]
    extra_aggs = [measure.alias(name) for name, measure in measures.items()]
    rows.observe(observation, *base_aggs, *extra_aggs).write.parquet(temp_dir.path)
    temp_dir.remove_at_exit()
    metrics = dict(observation.get)
    materialized_df = spark.read.schema(schema).parquet(temp_dir.path)
    return Materialized(
        materialized_df, metrics.pop("_count"), metrics.pop("_size"), metrics, temp_dir
    )


def row_size(rows: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    terms = [f"{_ROW_OVERHEAD + _FIELD_OVERHEAD * len(rows.schema)}L"]
    for field in rows.schema:
        name = quoted(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            terms.append(f"coalesce({_FIELD_OVERHEAD}L * array_size({name}), 0)")
        elif isinstance(data_type, (ArrayType, MapType, StructType)):
            terms.append(f"coalesce(octet_length(CAST({name} AS STRING)), 0)")
    return F.expr(" + ".join(terms))
