"""A catalog table partitioned by batch ID, so that retried writes are idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.functions.quoting import quoted
from cellframe.model import TableName

_OWNER_PROPERTY = "cellframe.writer"


class BatchTable:
    """A table with the given schema plus a numeric partition column, by default the streaming batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        name: TableName,
        schema: str,
        numbered_by: str = "batch_id",
    ):
        self.spark = spark
        self.name = str(name)
        self.numbered_by = numbered_by
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}, {numbered_by} BIGINT) USING parquet "
            f"PARTITIONED BY ({numbered_by}) OPTIONS (partitionOverwriteMode 'dynamic')"
        )
        self._columns = spark.table(self.name).columns

    def claim(self, owner: str) -> None:
        """Register ``owner`` as the table's only writer. Raise if another writer already owns it."""
        if self.settle(_OWNER_PROPERTY, owner) != owner:
            raise ValueError(
                f"{self.name} holds the batches of another stream: resume that one or use a new table"
            )

    def is_claimed(self) -> bool:
        return _OWNER_PROPERTY in self._properties()

    def settle(self, name: str, value: str) -> str:
        """Set a table property if it is not already set, and return its effective value."""
        if (existing := self._properties().get(name)) is not None:
            return bytes.fromhex(existing).decode()
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{name}' = '{value.encode().hex()}')"
        )
        return value

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id``, replacing the output of any earlier attempt."""
        self._replace(
            [batch_id], df.withColumn(self.numbered_by, F.lit(batch_id).cast("bigint"))
        )

    def write_from(self, df: DataFrame, first_batch_id: int) -> None:
        """Replace all partitions from ``first_batch_id`` onward. ``df`` must include the partition column."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        batch_ids = (int(row.partition.split("=")[1]) for row in partition_rows)
        self._replace(
            [batch_id for batch_id in batch_ids if batch_id >= first_batch_id], df
        )

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _replace(self, batch_ids: list[int], df: DataFrame) -> None:
        if batch_ids:
            stale_specs = ", ".join(
                f"PARTITION ({self.numbered_by} = {batch_id})" for batch_id in batch_ids
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {stale_specs}")
        df.selectExpr(*map(quoted, self._columns)).write.insertInto(
            self.name, overwrite=True
        )

    def read(self) -> DataFrame:
        # A streaming query writes through its own session, so this session's cached file listing may be stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def latest(self, key_columns: Sequence[str]) -> DataFrame:
        """Return the row with the highest batch ID for each key, for tables that store updated results."""
        value_columns = [
            name
            for name in self._columns
            if name not in (*key_columns, self.numbered_by)
        ]
        latest_values = F.max_by(F.struct(*value_columns), self.numbered_by).alias(
            "newest"
        )
        return (
            self.read()
            .groupBy(*key_columns)
            .agg(latest_values)
            .select(*key_columns, "newest.*")
        )
