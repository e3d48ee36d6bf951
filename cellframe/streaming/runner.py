"""Run a streaming query over all available input, as a scheduled job would."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def catch_up(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Resume from the checkpoint, process all available input, and return the terminated query with its progress.

    ``settings`` apply only to this query and do not override values already set on the session.
    """
    query_conf = {**_state_defaults(spark), **(settings or {})}
    missing_conf = {
        name: value
        for name, value in query_conf.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_conf.items():
        spark.conf.set(name, value)
    try:
        query = (
            writer.trigger(availableNow=True)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
    finally:
        for name in missing_conf:
            spark.conf.unset(name)
    query.awaitTermination()
    return query


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings, used unless the session overrides them.

    These streams accept arbitrarily late data, so their state is unbounded and kept on disk in RocksDB. Spark never
    coalesces state partitions, so local mode uses one per core instead of the default 200.
    """
    defaults = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
