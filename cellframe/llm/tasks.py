"""Helpers for running NumPy and Arrow code on texts inside Spark tasks, in blocks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cellframe.folders import ManagedTempDir, get_shared_dir, write_file

# Intermediate arrays are tens of times larger than their block; at this size they still fit in the CPU caches.
BLOCK_BYTES = 1 << 20
_ARCHIVE_NAME = "cellframe_code.zip"


def distribute_package(spark: SparkSession) -> None:
    """Make the library importable by the executors' Python workers, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    submitted_as_archive = not package_dir.is_dir()
    if submitted_as_archive or any(
        path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    temp_dir = ManagedTempDir(spark, get_shared_dir(spark), "code")
    write_file(spark, f"{temp_dir.path}/{_ARCHIVE_NAME}", buffer.getvalue())
    temp_dir.remove_at_exit()
    spark.sparkContext.addPyFile(f"{temp_dir.path}/{_ARCHIVE_NAME}")


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to blocks of whole texts as an Arrow UDF, giving one value of DDL type ``return_type`` per text."""
    distribute_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        results = [func(texts[block]).cast(arrow_type) for block in block_slices(texts)]
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in every filter and projection that uses it.
    return F.arrow_udf(apply_in_blocks, spark_type).asNondeterministic()(
        sanitize_text(text)
    )


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of consecutive texts totaling about ``BLOCK_BYTES`` each. A longer text is never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    block_starts = np.flatnonzero(
        np.diff(byte_offsets // BLOCK_BYTES, prepend=-1)
    ).tolist()
    return map(slice, block_starts, [*block_starts[1:], len(texts)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all values, and each value's offsets into it."""
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array from bytes and offsets. The inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Segments are summed separately, so a result does not depend on its neighbours."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
