"""Free executor JVM memory for Python workers after memory-intensive stages."""

from __future__ import annotations

from pyspark.sql import SparkSession


def release_heap(spark: SparkSession) -> None:
    """Request garbage collection on the driver and executor JVMs. This is best effort and does not affect results.

    Joins and sorts grow the executor heap, which does not shrink until a full GC, and their broadcasts are only
    cleaned up after a GC on the driver. Python workers need memory in addition to that heap.
    """
    spark.sparkContext._jvm.System.gc()
    num_cores = spark.sparkContext.defaultParallelism
    gc_df = spark.range(num_cores, numPartitions=num_cores).selectExpr(
        "java_method('java.lang.System', 'gc')"
    )
    gc_df.write.save(format="noop", mode="overwrite")
