"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from cellframe.jobs import audits, cleanup, query_loads, reads
from cellframe.jobs.warehouse import CUTOFF, read_table, register_tables
from cellframe.operators.versions import latest_versions
from cellframe.storage.partitions import Partition
from tests.large_paths import large_paths, session_settings


def plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output, session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        df.explain()
    return output.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange (?:hash|range)partitioning", plan(df)))


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "job", [reads.cells_to_rows, reads.typed_read_back, reads.changes_between_times]
)
def test_read_jobs_use_one_shuffle_with_partial_aggregation(spark, data_dir, job):
    result_df = job(spark, data_dir)
    assert count_shuffles(result_df) == 1
    assert "partial_max" in plan(result_df)


@pytest.mark.parametrize(
    "job", [cleanup.expired_keys, cleanup.purge_impact_preview, cleanup.purge_calendar]
)
def test_retention_jobs_prune_value_column(spark, data_dir, job):
    assert (
        "ReadSchema: struct<rowkey:string,family:string,qualifier:string,ts:bigint>"
        in plan(job(spark, data_dir))
    )


def test_time_bounds_are_pushed_down_to_parquet(spark, data_dir):
    assert f"GreaterThanOrEqual(ts,0), LessThan(ts,{CUTOFF})" in plan(
        reads.time_range_scan(spark, data_dir)
    )


def test_range_filter_prunes_partitions(new_table):
    assert re.search(
        r"PartitionFilters: \[range_id#\d+ IN \(0,2\)\]",
        plan(new_table().versions([0, 2])),
    )


def test_scan_prunes_partitions_and_pushes_down_key_bounds(new_table):
    scan_plan = plan(new_table(split_points=["f", "m"]).scan("g", "m"))
    assert re.search(
        r"PartitionFilters: \[.*\(range_id#\d+ = 1\)[^]]*\], Pushed", scan_plan
    )
    assert re.search(
        r"PartitionFilters: \[.*max_key#\d+ >= k67.*min_key#\d+ <= k6d", scan_plan
    )
    assert "GreaterThanOrEqual(rowkey,g), LessThan(rowkey,m)" in scan_plan


def test_rewrite_reads_only_target_partitions(new_table):
    partition_df = new_table().versions_in([Partition("x", 0, 0, "x", "k", "l")])
    assert re.search(
        r"PartitionFilters: \[[^]]*concat_ws\(/, folder", plan(partition_df)
    )


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir):
    register_tables(spark, data_dir, "invoices")
    for ranked_df in (
        latest_versions(read_table(spark, data_dir, "stored_cells"), 3),
        audits.sample_rows_for_audit(spark, data_dir),
        spark.sql(query_loads.NEWEST_INVOICES_SQL),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", plan(ranked_df))


@pytest.mark.parametrize(
    "job",
    [reads.get_as_of, reads.range_scans, reads.multi_get, audits.qualifier_profile],
)
def test_large_data_plans_avoid_python_udfs_and_nested_loop_joins(spark, data_dir, job):
    with large_paths(spark):
        assert not re.search("Python|Cartesian|NestedLoop", plan(job(spark, data_dir)))
