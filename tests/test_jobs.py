"""Run every job on three warehouses and check the results against its reference SQL or documented error bounds."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from importlib import import_module
from importlib.util import find_spec

import duckdb
import pyarrow as pa
import pytest

from cellframe.jobs import layout_sql, warehouse_sql
from cellframe.jobs.catalog import Job, find_jobs
from tests.awkward_warehouse import write_warehouse
from tests.comparing import assert_matches_sql, connect, arrow_to_tuples
from tests.large_paths import large_paths, session_settings


def _find_job_sql(name: str, job: Job) -> str | None:
    """Return the SQL constant named after the job from its sibling `_sql` module, or None if there is none."""
    sql_module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module_name), name.upper(), None)
        if find_spec(sql_module_name)
        else None
    )


JOBS = find_jobs()
JOB_SQL = {name: sql for name, job in JOBS.items() if (sql := _find_job_sql(name, job))}


@dataclass
class Warehouse:
    sql: duckdb.DuckDBPyConnection
    results: dict[str, Future]

    def ask(self, query: str) -> list[tuple]:
        return self.sql.sql(query).fetchall()


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def warehouse(request, spark, data_root, tmp_path_factory) -> Iterator[Warehouse]:
    """Yield a warehouse with the selected jobs running concurrently, since each is mostly idle on such small inputs.

    The "awkward" edge-case warehouse uses the large-data code paths and a time zone with daylight saving time.
    """
    with ExitStack() as stack:
        if request.param == "generated":
            data_dir = str(data_root / "sf0.001")
        else:
            data_dir = write_warehouse(
                tmp_path_factory.mktemp(request.param), empty=request.param == "empty"
            )
        if request.param == "awkward":
            stack.enter_context(large_paths(spark))
            stack.enter_context(
                session_settings(
                    spark, {"spark.sql.session.timeZone": "America/New_York"}
                )
            )
        selected_jobs = [
            item.callspec.params["job"]
            for item in request.session.items
            if item.originalname == "test_job"
            and item.callspec.params["warehouse"] == request.param
        ]
        pool = ThreadPoolExecutor(4)
        stack.callback(pool.shutdown, cancel_futures=True)
        futures = {
            job: pool.submit(lambda job: JOBS[job](spark, data_dir).toArrow(), job)
            for job in selected_jobs
        }
        yield Warehouse(connect(data_dir), futures)


@pytest.mark.parametrize("job", JOBS)
def test_job(warehouse: Warehouse, job: str):
    result = warehouse.results[job].result()
    if job in JOB_SQL:
        assert_matches_sql(result, warehouse.sql, JOB_SQL[job])
    else:
        BOUNDS_CHECKS[job](result, warehouse)


def _assert_layout_within_file_limit(result: pa.Table, warehouse: Warehouse) -> None:
    assert_matches_sql(
        result.drop_columns("files"), warehouse.sql, layout_sql.RANGE_CONTENTS
    )
    assert all(1 <= file_count <= 2000 for file_count in result["files"].to_pylist())


def _assert_split_points_even(result: pa.Table, warehouse: Warehouse) -> None:
    keys = sorted(
        key for (key,) in warehouse.ask("SELECT DISTINCT rowkey FROM stored_cells")
    )
    split_points = sorted(arrow_to_tuples(result))
    assert [index for index, _ in split_points] == (list(range(1, 16)) if keys else [])
    assert [key for _, key in split_points] == sorted(key for _, key in split_points)
    for index, key in split_points:
        assert key in keys
        assert (
            abs(bisect_left(keys, key) - index * len(keys) / 16) <= 0.01 * len(keys) + 1
        )


def _assert_hot_keys_found(result: pa.Table, warehouse: Warehouse) -> None:
    exact_counts = Counter(
        dict(warehouse.ask("SELECT rowkey, count(*) FROM stored_cells GROUP BY rowkey"))
    )
    total = exact_counts.total()
    hot_keys = arrow_to_tuples(result)
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        key for key, _, _ in hot_keys
    }
    for key, estimate, total_rows in hot_keys:
        assert exact_counts[key] >= 0.0025 * total
        assert abs(estimate - exact_counts[key]) <= 0.0025 * total
        assert total_rows == total


def _assert_key_counts_close(result: pa.Table, warehouse: Warehouse) -> None:
    expected = warehouse.ask(f"""
        SELECT coalesce(range_id, -1), count(DISTINCT rowkey) FILTER (stored), count(DISTINCT rowkey)
        FROM (SELECT *, {warehouse_sql.range_of()} AS range_id FROM (
            SELECT rowkey, true AS stored FROM stored_cells
            UNION SELECT rowkey, false FROM {warehouse_sql.KEYED_UPDATES}))
        GROUP BY ROLLUP (range_id) ORDER BY 1""")
    for (range_id, *estimates), (expected_id, *counts) in zip(
        sorted(arrow_to_tuples(result)), expected, strict=True
    ):
        assert range_id == expected_id
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(estimates, counts)
        )


def _assert_no_false_negatives(result: pa.Table, warehouse: Warehouse) -> None:
    expected = warehouse.ask(f"""
        SELECT rowkey, count(*), rowkey IN (SELECT rowkey FROM stored_cells)
        FROM {warehouse_sql.KEYED_UPDATES} GROUP BY rowkey ORDER BY rowkey""")
    actual = sorted(arrow_to_tuples(result))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    confusion_matrix = Counter(
        (exists, may_exist)
        for (_, _, exists), (_, _, may_exist) in zip(expected, actual)
    )
    assert confusion_matrix[True, False] == 0
    assert (
        confusion_matrix[False, True]
        <= 0.02 * (confusion_matrix[False, True] + confusion_matrix[False, False]) + 3
    )


def _assert_valid_account_probabilities(result: pa.Table, warehouse: Warehouse) -> None:
    scores = sorted(arrow_to_tuples(result))
    accounts = warehouse.ask(
        "SELECT account_id, account_id % 5 = 0 FROM accounts ORDER BY account_id"
    )
    assert [row[:2] for row in scores] == accounts
    assert all(0 <= score <= 1 for _, _, score in scores)


BOUNDS_CHECKS = {
    "range_layout_report": _assert_layout_within_file_limit,
    "approx_split_points": _assert_split_points_even,
    "approx_hot_keys": _assert_hot_keys_found,
    "approx_keys_per_range": _assert_key_counts_close,
    "approx_known_keys": _assert_no_false_negatives,
    "default_score_load": _assert_valid_account_probabilities,
}
