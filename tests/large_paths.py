"""Force small test datasets through the code paths intended for large data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from cellframe.operators import skew
from cellframe.storage import spreading


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_paths(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts and partition coalescing, treat keys with five rows as hot, and lower the task size."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(skew, "BROADCAST_BYTES", -1)
        patch.setattr(skew, "HOT_KEY_ROWS", 5)
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        patch.setattr(spreading, "MIN_TASK_BYTES", 2_000)
        yield
