"""A file-based catalog table that is overwritten only after the replacement data is fully staged."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cellframe import folders
from cellframe.functions.quoting import quoted
from cellframe.model import TableName
from cellframe.storage.properties import describe_table, set_properties

FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")
# These formats are not self-describing, so every file is parsed with the table's options.
_TEXT_FORMATS = ("csv", "json")
# Options that do not affect reads.
_WRITE_OPTIONS = ("catalog", "codec", "compression", "maxrecordsperfile", "newtable")
# Identifies the column mapping, which determines how rows are interpreted in every format.
MAPPING_OPTION = "catalog_digest"


class SinkTable:
    """A catalog table with staged, recoverable writes.

    Each write goes to its own staging directory. Once that completes, a pending swap is recorded in the table
    properties, the table is truncated if requested, and the files are moved in. The next write completes any
    interrupted swap.
    """

    def __init__(self, spark: SparkSession, name: TableName, file_format: str):
        self.spark = spark
        self.name = name
        self.format = file_format.lower()
        if self.format not in FILE_FORMATS:
            raise ValueError(
                f"the format of a catalog table must be one of {FILE_FORMATS}"
            )

    def write(
        self, rows: DataFrame, options: Mapping[str, str], truncate: bool
    ) -> None:
        """Append the rows, or overwrite the table if ``truncate`` is set. A failed write leaves the table unchanged.

        ``options`` override the table's stored options. An overwrite persists them on the table, and an append is
        rejected if they are incompatible with how the existing data is read.
        """
        options = {name.lower(): str(value) for name, value in options.items()}
        if not self.spark.catalog.tableExists(str(self.name)):
            rows.write.format(self.format).options(**options).saveAsTable(
                str(self.name)
            )
            return
        metadata = self.recover()
        table_options = {
            name.lower(): value
            for name, value in metadata.get("storage_properties", {}).items()
        }
        self._check(metadata, rows, truncate)
        if not truncate and (conflicts := self._differences(table_options, options)):
            raise ValueError(
                f"{self.name} was written with other options: {conflicts}; truncate it to change them"
            )

        # Truncating empties the table directory, so replacement data is staged in a sibling directory.
        location = metadata["location"].rstrip("/")
        staging_dir = folders.ManagedTempDir(
            self.spark,
            location.rpartition("/")[0] if truncate else location,
            "_staging",
        )
        try:
            aligned_df = rows.select(
                *(quoted(column["name"]) for column in metadata["columns"])
            )
            aligned_df.write.format(self.format).options(
                **(table_options | options)
            ).save(staging_dir.path)
        except BaseException:
            staging_dir.remove()
            raise
        file_count = len(folders.list_data_files(self.spark, staging_dir.path))
        self._note(
            folder=staging_dir.path,
            files=file_count,
            replacing=options if truncate else None,
        )
        self.recover()
        staging_dir.remove()

    def recover(self) -> dict[str, Any]:
        """Complete the pending swap, if any, and return the table's metadata."""
        metadata, properties = describe_table(self.spark, self.name)
        if not (swap := properties.get("swap")):
            return metadata
        if swap["replacing"] is not None:
            if (
                len(folders.list_data_files(self.spark, swap["folder"]))
                != swap["files"]
            ):
                self._note()
                raise OSError(
                    f"files of a stopped write to {self.name} are gone from {swap['folder']}; write it again"
                )
            self.spark.sql(f"TRUNCATE TABLE {self.name}")
            self._set_options(swap["replacing"])
            self._note(**(swap | {"replacing": None}))
        folders.move(self.spark, swap["folder"], metadata["location"])
        self._note()
        self.spark.catalog.refreshTable(str(self.name))
        return describe_table(self.spark, self.name)[0]

    def _check(self, metadata: dict[str, Any], rows: DataFrame, truncate: bool) -> None:
        schema_matches = sorted(self.spark.table(str(self.name)).dtypes) == sorted(
            rows.dtypes
        )
        if metadata.get("provider", "").lower() != self.format or not schema_matches:
            raise ValueError(f"{self.name} exists with another format or other columns")
        if metadata.get("partition_columns") or metadata.get("bucket_columns"):
            raise ValueError(
                f"{self.name} is partitioned or bucketed, which would undo the order of the rows"
            )
        if truncate and metadata["type"] != "MANAGED":
            raise ValueError(
                f"{self.name} is an external table, whose files are not the catalog's to remove"
            )

    def _differences(
        self, table_options: Mapping[str, str], options: Mapping[str, str]
    ) -> list[str]:
        """Return the conflicting options that would cause the new files to be misread.

        Tables created outside this library have no mapping digest, so the mapping check is skipped for them.
        """
        dialect = (
            set(options).difference(_WRITE_OPTIONS, [MAPPING_OPTION])
            if self.format in _TEXT_FORMATS
            else set()
        )
        must_match = dialect | {MAPPING_OPTION}.intersection(table_options, options)
        return sorted(
            name for name in must_match if table_options.get(name) != options[name]
        )

    def _set_options(self, options: Mapping[str, str]) -> None:
        for name, value in options.items():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET SERDEPROPERTIES ({quoted(name)} = :value)",
                {"value": value},
            )

    def _note(self, **swap: Any) -> None:
        set_properties(self.spark, self.name, swap=swap)
