"""Row numbering within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each ``group_col`` group.

    Each group is split into buckets by a hash of ``id_cols``. Buckets are numbered independently, offset by the row
    count of the preceding buckets. The input is scanned twice, so it should be materialized.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn("_slice", F.pmod(F.xxhash64(*id_cols), F.lit(num_buckets)))
    rows_before = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(group_col, "_slice")
        .count()
        .select(group_col, "_slice", rows_before.alias("_start"))
    )
    row_num = F.row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy(*id_cols)
    )
    numbered = bucketed.join(
        offsets.hint("shuffle_hash"), [group_col, "_slice"]
    ).withColumn(output_col, F.col("_start") + row_num - 1)
    return numbered.select(*df.columns, output_col)
