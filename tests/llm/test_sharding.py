from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellframe.llm import sharding
from cellframe.scratch import materialize
from tests.llm.samples import edge_case_rows, collect_row_counts


def spread(sizes, assignments, shards):
    return np.ptp(np.bincount(assignments, sizes, shards))


def run_largest_differencing(sizes, shards):
    return sharding.largest_differencing([[size] for size in sizes], shards)


def reference_differencing(sizes, shards):
    """Return shard totals from naive largest differencing, which stores every partial partition in full."""
    partitions = [[0] * (shards - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda totals: totals[-1] - totals[0]
        )
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return partitions[0]


@pytest.mark.parametrize("shards", [2, 3, 7, 40])
def test_shard_totals_match_reference_and_are_more_balanced_than_greedy(shards):
    sizes = random.Random(shards).sample(range(10**12), 400)
    greedy_totals = np.zeros(shards)
    for size in sorted(sizes, reverse=True):
        greedy_totals[greedy_totals.argmin()] += size
    totals = sorted(np.bincount(run_largest_differencing(sizes, shards), sizes))
    assert (
        totals == reference_differencing(sizes, shards)
        and np.ptp(totals) < np.ptp(greedy_totals) / 2
    )


@given(st.lists(st.integers(0, 99), min_size=1, max_size=6), st.integers(2, 3))
def test_largest_shard_is_within_approximation_bound(sizes, shards):
    optimum = min(
        np.bincount(assignments, sizes).max()
        for assignments in product(range(shards), repeat=len(sizes))
    )
    max_total = np.bincount(run_largest_differencing(sizes, shards), sizes).max()
    assert (
        max_total == optimum
        if len(sizes) <= shards + 2
        else 3 * shards * max_total <= (4 * shards - 1) * optimum
    )


def test_textbook_example_has_spread_of_two():
    sizes = [8, 7, 6, 5, 4]
    assert spread(sizes, run_largest_differencing(sizes, 2), 2) == 2


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=60), st.integers(1, 9))
def test_spread_does_not_exceed_largest_item(sizes, shards):
    assignments = run_largest_differencing(sizes, shards)
    assert assignments.max() < shards and spread(sizes, assignments, shards) <= max(
        sizes
    )


def test_hierarchical_balancing_handles_nearly_shard_sized_item(
    frame, monkeypatch, either_size
):
    monkeypatch.setattr(sharding, "GROUPS_PER_TASK", 200)
    rng = random.Random(2)
    sizes = [rng.randrange(1, 2000) for _ in range(12_000)] + [3_000_000, 1_234_567]
    assignments_df = sharding.balance(
        materialize(frame(list(enumerate(sizes)), "item long, size long")), 4
    ).rows
    assert (
        spread(sizes, [row.shard for row in sorted(assignments_df.collect())], 4) < 200
    )


def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(documents):
    rows = (
        edge_case_rows()
        + [(i, "hot") for i in range(10, 110)]
        + [(i, "x" * i) for i in range(110, 310)]
    )
    assignments = sharding.shard_documents(
        documents(rows), 5, row_overhead=16
    ).collect()
    encoded = [(i, (text or "").encode()) for i, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (i, len(b) + 16, zlib.crc32(b)) for i, b in encoded
    )
    shards_by_crc = defaultdict(set)
    rows_by_shard = defaultdict(list)
    for row in assignments:
        shards_by_crc[row.text_crc32].add(row.shard)
        rows_by_shard[row.shard].append(row)
    assert all(len(shards) == 1 for shards in shards_by_crc.values()) and set(
        rows_by_shard
    ) == set(range(5))
    assert all(
        sorted(row.slot for row in group) == list(range(len(group)))
        for group in rows_by_shard.values()
    )
    totals_without_largest = sorted(
        sum(row.size for row in group) for group in rows_by_shard.values()
    )[:-1]
    assert np.ptp(totals_without_largest) < 130


def test_empty_input_has_no_shards(documents):
    assert sharding.shard_documents(documents([]), 3).count() == 0


def test_every_row_is_written_once_to_its_shard_and_slot(
    spark, documents, tmp_path, either_size
):
    rows = edge_case_rows(1000) + [(i, "y" * i) for i in range(5, 40)]
    output_dir = str(tmp_path / "shards")
    corpus_df = documents(rows)
    sharding.write_shards(corpus_df, output_dir, 3)
    written_df = spark.read.parquet(output_dir)
    assert sorted(written_df.columns) == sorted(corpus_df.columns)
    assert collect_row_counts(written_df, "doc_id", "text", "size", "row") == Counter(
        (*row, "extra", "extra") for row in rows
    )
    assignment_cols = ("doc_id", "shard", "slot")
    assert collect_row_counts(written_df, *assignment_cols) == collect_row_counts(
        sharding.shard_documents(corpus_df, 3), *assignment_cols
    )
    for part_file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        assert set(np.diff(pq.ParquetFile(part_file).read()["slot"])) <= {1}


def test_empty_input_writes_no_shards(documents, tmp_path):
    sharding.write_shards(documents([]), str(tmp_path / "shards"), 3)
    assert not list((tmp_path / "shards").glob("shard=*"))
