"""Replay stored data as a file stream, for backfills and for testing streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellframe import folders

BYTES_PER_BATCH = 16 << 30


class Replay:
    """Stage files in ``delivery=N`` directories and move them to the landing directory one full delivery at a time."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        base_dir = folders.ManagedTempDir(spark, parent_dir, "replay").path
        self.spark = spark
        self.waiting = f"{base_dir}/waiting"
        self.landing = f"{base_dir}/landing"
        folders.make_dirs(spark, self.landing)

    def of_rows(self, df: DataFrame, delivery: Column) -> DataFrame:
        """Partition ``df`` by zero-based delivery number and return a stream that reads the landing directory."""
        df.withColumn("delivery", delivery).write.parquet(
            self.waiting, partitionBy="delivery"
        )
        reader = self.spark.readStream.schema(df.schema).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        return reader.parquet(self.landing, recursiveFileLookup=True)

    def deliver(self, delivery_id: int) -> None:
        delivery_dir = f"{self.waiting}/delivery={delivery_id}"
        if folders.exists(self.spark, delivery_dir):
            folders.move(self.spark, delivery_dir, f"{self.landing}/{delivery_id}")

    def arrived(self, schema: StructType) -> DataFrame:
        """Return the rows delivered so far."""
        return self.spark.read.schema(schema).parquet(
            self.landing, recursiveFileLookup=True
        )
