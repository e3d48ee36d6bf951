from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellframe.llm import top_k

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, candidates, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    "dimensions, largest",
    [(64, 100), (3, 1), (20, 2**28)],
    ids=["plain", "ties", "huge"],
)
def test_blocked_search_with_pruning_matches_brute_force(
    frame, monkeypatch, dimensions, largest
):
    monkeypatch.setattr(top_k, "COMPONENTS_PER_BLOCK", 50 * dimensions)
    vectors = np.random.default_rng(3).integers(
        -largest, largest + 1, (450, dimensions)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result_df = top_k.top_inner_products(
        frame(rows[::7], SCHEMA), frame(rows, SCHEMA), 5
    )
    assert sorted(result_df.collect()) == brute_force(rows[::7], rows, 5)


def test_ignores_invalid_vectors(frame):
    valid_rows = [(1, [0.5, -0.001]), (2, [0.25]), (3, []), (4, [1.0, 1.0, 1.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [float("nan")]),
        (8, [float("inf")]),
        (None, [1.0]),
    ]
    embeddings_df = frame(
        valid_rows + invalid_rows + valid_rows[:1],
        "vec_id long, embedding array<float>",
    )
    vectors_df = embeddings_df.withColumns(
        {"vector": top_k.quantize(F.col("embedding"), 256), "rank": F.lit("extra")}
    )
    quantized = [(1, [128, -1]), (2, [64]), (3, []), (4, [256, 256, 256])]
    assert sorted(
        top_k.top_inner_products(vectors_df, vectors_df, 5).collect()
    ) == brute_force(quantized, quantized, 5)


def test_supports_any_magnitude_unless_returned_score_overflows(frame):
    rows = [
        (0, [0.5, 0.5]),
        (1, [0.1, 0.1]),
        (2, [1e7, 0.0]),
        (50, [0.0, 1e7]),
        (7, [1e30, -1e30]),
        (8, [-1e200]),
    ]
    quantized = [(i, [math.floor(256 * x) for x in vector]) for i, vector in rows]
    vectors_df = frame(rows, "vec_id long, x array<double>").withColumn(
        "vector", top_k.quantize(F.col("x"), 256)
    )
    result_df = top_k.top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 4
    )
    assert sorted(result_df.collect()) == brute_force(
        [quantized[0], quantized[3]], quantized, 4
    )
    with pytest.raises(Exception, match="query 2 does not fit"):
        top_k.top_inner_products(
            vectors_df.filter("vec_id = 2"), vectors_df, 1
        ).collect()


def test_high_dimensional_vectors(frame):
    rows = list(
        enumerate(np.random.default_rng(4).integers(-9, 10, (6, 50_000)).tolist())
    )
    result_df = top_k.top_inner_products(
        frame(rows[:2], SCHEMA), frame(rows, SCHEMA), 2
    )
    assert sorted(result_df.collect()) == brute_force(rows[:2], rows, 2)


def test_empty_input_or_self_match_returns_no_rows(frame):
    single_df = frame([(1, [1])], SCHEMA)
    empty_df = frame([], SCHEMA)
    for inputs in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert top_k.top_inner_products(*inputs, 2).count() == 0
