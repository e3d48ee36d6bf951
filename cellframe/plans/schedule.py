"""Run scheduled loads in order. A rerun resumes from the first incomplete load."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from cellframe.plans.load import LoadReport, ingest
from cellframe.plans.settings import InvalidSettingsError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScheduledLoad:
    """A single run of the load job with its unparsed settings. None selects the default."""

    run_id: int
    run_at: datetime
    source: str
    table: str
    ingestion: str | None = None
    use_api: bool | None = None
    family: str | None = None


def run_schedule(
    spark: SparkSession,
    loads: Iterable[ScheduledLoad],
    name: str = "run",
    **ingest_kwargs: Any,
) -> dict[int, LoadReport | None]:
    """Run loads ordered by ``run_at``, then ``run_id``. Return each load's report, or None for invalid settings.

    Each run is recorded in its table's ledger under ``name`` and its id in the same step that publishes it, so reruns
    are idempotent regardless of schedule length. Schedules that share a table and run ids must use different names.
    ``ingest_kwargs`` is passed to every ``ingest`` call.
    """
    reports: dict[int, LoadReport | None] = {}
    for load in sorted(loads, key=lambda load: (load.run_at, load.run_id)):
        try:
            reports[load.run_id] = ingest(
                spark,
                load.source,
                load.table,
                ingestion=load.ingestion,
                use_api=load.use_api,
                family=load.family,
                run_at=load.run_at,
                load_id=f"{name} {load.run_id}",
                **ingest_kwargs,
            )
        except InvalidSettingsError as error:
            log.info("skipping run %d: %s", load.run_id, error)
            reports[load.run_id] = None
    return reports
