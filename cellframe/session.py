"""SparkSession setup for running jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Timezone-aware timestamps are written to cells as UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``spark-submit`` configures the catalog, and the master if none is given."""
    builder = SparkSession.builder.appName("cellframe").config(
        map=_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
