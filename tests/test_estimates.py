"""Test estimates on enough keys to exercise sampling and sketching, and evaluate the model on held-out labels."""

from __future__ import annotations

from bisect import bisect_left
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cellframe.jobs import scoring
from cellframe.jobs.warehouse import read_table
from cellframe.operators import sketches
from cellframe.operators.splits import estimate_split_points
from tests.comparing import rows

NUM_KEYS = 400_000


@pytest.fixture(scope="module")
def stored(spark):
    """Return one row per key from '0' to '399999', plus three skewed keys with 200,000, 3,300 and 1,400 rows."""
    skewed_key_expr = (
        "CASE WHEN id < 600000 THEN 'hot' WHEN id < 603300 THEN 'warm' ELSE 'cool' END"
    )
    return spark.range(604_700, numPartitions=8).selectExpr(
        f"IF(id < {NUM_KEYS}, STRING(id), {skewed_key_expr}) AS rowkey"
    )


def test_sampled_split_points_are_within_one_percent(stored):
    keys = sorted(map(str, range(NUM_KEYS)))
    split_points = rows(estimate_split_points(stored, 16))
    assert len(split_points) == 15
    assert all(
        abs(bisect_left(keys, key) - split_no * NUM_KEYS / 16) <= NUM_KEYS / 100
        for split_no, key in split_points
    )


def test_detects_hot_keys_among_many_cold_keys(stored):
    (hot_key, hot_count, total), (warm_key, warm_count, _) = rows(
        sketches.find_hot_keys(stored, 0.005)
    )
    assert (hot_key, warm_key, total) == ("hot", "warm", 604_700)
    assert (
        abs(hot_count - 200_000) < total / 1000
        and abs(warm_count - 3300) < total / 1000
    )


def test_key_count_sketches_merge_without_double_counting(spark, stored):
    added_df = spark.range(NUM_KEYS // 2, 2 * NUM_KEYS).selectExpr(
        "STRING(id) AS rowkey"
    )
    counts_df = sketches.key_counts(
        *(sketches.key_count_sketches(keys_df, ["4"]) for keys_df in (stored, added_df))
    )
    exact_counts = {-1: (400_003, 800_003), 0: (333_334, 333_334), 1: (66_669, 466_669)}
    assert {
        range_id: pytest.approx(estimates, rel=0.03)
        for range_id, *estimates in rows(counts_df)
    } == exact_counts


def test_key_filter_is_compact_and_has_no_false_negatives(spark, stored, tmp_path):
    sketches.key_filter(stored).write.parquet(str(tmp_path / "filter"))
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*.parquet"))
        < 4 * NUM_KEYS
    )
    keys_df = spark.range(2 * NUM_KEYS).selectExpr(
        "STRING(id) AS rowkey", f"id < {NUM_KEYS} AS stored"
    )
    probed_df = sketches.probe_key_filter(
        keys_df, spark.read.parquet(str(tmp_path / "filter"))
    )
    positive_rates = dict(
        rows(probed_df.groupBy("stored").agg(F.avg(F.col("maybe_stored").cast("int"))))
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.01


def test_default_score_auc_and_calibration_on_held_out_accounts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = read_table(spark, data_dir, "accounts").filter("defaulted IN (0, 1)")
    scored_df = (
        scoring.default_score_load(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "account_id")
    )
    held_out = rows(scored_df.select("score", "defaulted"))
    positives, negatives = (
        [score for score, label in held_out if label == target] for target in (1, 0)
    )
    assert (
        sum(bisect_left(negatives, score) for score in positives)
        / (len(positives) * len(negatives))
        > 0.75
    )
    assert sum(positives + negatives) / len(held_out) == pytest.approx(
        len(positives) / len(held_out), abs=0.07
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root):
    accounts_df, invoices_df = (
        read_table(spark, str(data_root / "sf0.001"), name)
        for name in ("accounts", "invoices")
    )
    flipped_df = accounts_df.withColumn(
        "defaulted", F.expr("IF(account_id % 5 = 0, 1 - defaulted, defaulted)")
    )
    model, flipped_model = (
        scoring.fit_default_model(scoring.build_account_features(df, invoices_df))
        for df in (accounts_df, flipped_df)
    )
    assert list(model.coefficients) == pytest.approx(list(flipped_model.coefficients))
