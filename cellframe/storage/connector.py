"""Write rows to an external wide-column store through its Spark connector."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.model import NEW_TABLE_RANGES, TableName
from cellframe.operators.mapping import ColumnMapping
from cellframe.storage.sink_table import FILE_FORMATS, MAPPING_OPTION, SinkTable
from cellframe.storage.spreading import spread


def write_to_connector(
    source: DataFrame,
    mapping: ColumnMapping,
    table: TableName,
    output_format: str,
    partitions: int | None = None,
    *,
    truncate: bool = False,
    source_size: int | None = None,
    **options: str,
) -> None:
    """Write every source row, as strings, to the data source ``output_format`` in partitions sorted by key.

    The connector receives the column mapping in the ``catalog`` option and the range count for a new table in
    ``newtable``. Rows are not deduplicated: the store applies them one by one. Each task writes a contiguous key
    range and so connects to few servers, while a hot key can still be split across tasks. Unless ``partitions``
    is set, the partition count is derived from the data size in bytes, which can be passed as ``source_size``.

    File formats write to the directory in the ``path`` option or, without one, to the catalog table ``table``
    through :class:`SinkTable`. Other data sources truncate using their own overwrite semantics. ``truncate`` is
    rejected together with ``path``, because the directory may contain unrelated files.
    """
    mapped_df = mapping.stored_text(source)
    catalog = mapping.to_json(table)
    has_path = "path" in map(str.lower, options)
    if truncate and has_path:
        raise ValueError(
            "a folder cannot be truncated: leave out the path to write to a table of the catalog"
        )
    keyed_df = mapped_df.toDF(
        *(
            "rowkey" if name == mapping.key else f"_{i}"
            for i, name in enumerate(mapped_df.columns)
        )
    )
    if partitions:
        keyed_df = keyed_df.repartitionByRange(
            partitions, "rowkey", F.spark_partition_id()
        )
    else:
        keyed_df = spread(
            keyed_df,
            F.expr("concat_ws(chr(0), rowkey, spark_partition_id())"),
            (),
            source_size,
        )
    sorted_df = keyed_df.sortWithinPartitions("rowkey").toDF(*mapped_df.columns)
    options = {"catalog": catalog, "newtable": str(NEW_TABLE_RANGES), **options}
    if has_path or output_format.lower() not in FILE_FORMATS:
        sorted_df.write.format(output_format).options(**options).save(
            mode="overwrite" if truncate else "append"
        )
        return
    # The catalog redacts options that contain words like 'url', so mappings are compared by digest.
    digest = hashlib.sha256(options["catalog"].encode()).hexdigest()
    SinkTable(source.sparkSession, table, output_format).write(
        sorted_df, options | {MAPPING_OPTION: digest}, truncate
    )
