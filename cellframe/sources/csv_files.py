"""Read CSV files with potentially different headers as strings, without schema inference.

Fields are not trimmed. A field that starts with a double quote extends to the next quote or the end of the line.
Inside quotes, commas are literal and a backslash escapes a quote. All other backslashes are literal. Empty and
missing fields are null; extra fields and lines containing only spaces are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.model import CELL_COLUMNS
from cellframe.operators.skew import join_unique
from cellframe.scratch import Materialized, materialize

FILE_COLUMN = "_file"
LINES_PER_PART = 1_000_000

# Match a comma, then capture the quoted and unquoted parts of the field that follows.
_FIELD = r',(?:"((?:\\"|[^"])*+)"?)?([^,]*)'


@dataclass(frozen=True)
class CsvFiles:
    """Result of :func:`read_csv_files`. As a context manager, it discards its materialized data on exit.

    Header names are stored as data rather than as Spark columns, so there are no limits on their number or format.
    """

    _headers: Materialized
    _lines: Materialized

    @property
    def files(self) -> DataFrame:
        """One ``file`` row per file with a header, including header-only files."""
        return self._headers.rows.select("file")

    @property
    def names(self) -> DataFrame:
        """Each distinct ``name`` in the headers."""
        return (
            self._headers.rows.select(F.explode("names").alias("name"))
            .dropna()
            .distinct()
        )

    @property
    def line_count(self) -> int:
        """Row count of :attr:`lines`, collected while reading the files."""
        return self._lines.measures["filled"] - self._headers.measures["filled"]

    @property
    def lines(self) -> DataFrame:
        """Each data line's ``file``, header ``names`` and ``fields``. Duplicate names use the first occurrence."""
        headers_df = self._headers.rows.drop("file", "is_blank")
        joined_df = join_unique(
            self._lines.rows, headers_df, [FILE_COLUMN], other_size=self._headers.size
        )
        return joined_df.filter("place <> header_place AND NOT is_blank").select(
            "file", "names", "fields"
        )

    def columns(self, names: Sequence[str]) -> DataFrame:
        """Return each data line's ``file`` and the fields whose headers exactly match ``names``."""
        return self.lines.select("file", *map(field, names)).toDF("file", *names)

    def keyed_lines(self, key: str) -> DataFrame:
        """Return each data line's ``file``, ``rowkey`` and other non-null named fields as ``supplied``."""
        pairs = F.expr(
            "zip_with(names, fields, (qualifier, value) -> struct(qualifier AS qualifier, value AS value))"
        )
        supplied = F.filter(
            pairs, lambda pair: (pair["qualifier"] != key) & pair["value"].isNotNull()
        )
        return self.lines.select(
            "file", field(key).alias("rowkey"), supplied.alias("supplied")
        )

    def cells(self, key: str, family: str, ts: int) -> DataFrame:
        """Build upsert cells from lines with a non-null key, keeping the maximum ``(file, value)`` per cell."""
        values_df = (
            self.keyed_lines(key)
            .filter("rowkey IS NOT NULL")
            .select("file", "rowkey", F.inline("supplied"))
        )
        deduped_df = values_df.groupBy("rowkey", "qualifier").agg(
            F.expr("max(struct(file, value)).value AS value")
        )
        return deduped_df.withColumns(
            {"family": F.lit(family), "ts": F.lit(ts).cast("bigint")}
        ).select(*CELL_COLUMNS)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._headers.discard()
        self._lines.discard()


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], file_id: Column | None = None
) -> CsvFiles:
    """Read CSV files or directories, using each file's first line as its header. Files may span multiple splits.

    ``file_id`` is an expression on the path in :data:`FILE_COLUMN` that identifies each file. It defaults to the path.
    """
    raw_df = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias(FILE_COLUMN),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        F.expr("_metadata.file_block_start = 0 AS in_first_split"),
        # Each split is read sequentially by one task, so the lowest id identifies its first line.
        F.monotonically_increasing_id().alias("place"),
    )
    quoted, unquoted = (
        F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_FIELD), group)
        for group in (1, 2)
    )
    fields = F.zip_with(
        quoted,
        unquoted,
        lambda a, b: F.concat(F.replace(a, F.lit('\\"'), F.lit('"')), b),
    )
    derived_cols = {
        "file": F.col(FILE_COLUMN) if file_id is None else file_id,
        "fields": F.transform(fields, lambda value: F.when(value != "", value)),
        "is_blank": F.trim("line") == "",
    }
    non_blank_count = F.count_if(~F.col("is_blank"))
    lines = materialize(
        raw_df.withColumns(derived_cols).drop("line"), filled=non_blank_count
    )
    first_split_by_file = lines.rows.filter("in_first_split").groupBy(
        FILE_COLUMN, "file"
    )
    header_aggs = (
        "min(place) AS header_place",
        "min_by(fields, place) AS names",
        "min_by(is_blank, place) AS is_blank",
    )
    headers_df = first_split_by_file.agg(*map(F.expr, header_aggs))
    deduped_names = F.expr(
        "transform(names, (name, place) -> IF(array_position(names, name) = place + 1, name, NULL))"
    )
    return CsvFiles(
        materialize(
            headers_df.withColumn("names", deduped_names), filled=non_blank_count
        ),
        lines,
    )


def field(name: str) -> Column:
    """Return the field of :attr:`CsvFiles.lines` whose header exactly matches ``name``."""
    return F.get("fields", F.array_position("names", name).cast("int") - 1)


def write_csv_files(
    lines_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write ``line`` values in ``line_no`` order, partitioned by the remaining columns. Line 1 is the header.

    Large files are written by multiple tasks as part files, each starting with the header.
    """
    partition_cols = [
        name for name in lines_df.columns if name not in ("line_no", "line")
    ]
    with_part_df = lines_df.withColumn(
        "part", F.expr(f"line_no DIV {lines_per_part:d}")
    )
    extra_parts_df = (
        with_part_df.filter("part > 0").select(*partition_cols, "part").distinct()
    )
    (
        with_part_df.unionByName(
            extra_parts_df.join(lines_df.filter("line_no = 1"), partition_cols)
        )
        .repartition(*partition_cols, "part")
        .sortWithinPartitions(*partition_cols, "part", "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols, "part")
        .text(output_dir)
    )
