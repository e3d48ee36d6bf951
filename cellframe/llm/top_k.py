"""Exact top-k inner product search, using branch and bound over vectors stored in columnar layout.

The method is BOND (de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data").
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellframe.llm.tasks import distribute_package
from cellframe.scratch import materialize

COMPONENTS_PER_BLOCK = 1 << 20
DIMENSION_STEPS = 8
_EXACT_DOUBLES, _SAFE_LONGS = 2.0**53, 2.0**62
# A score that overflows a long is clamped, with ``excess`` set to 1 or -1 for the direction of the overflow.
_HITS = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "excess": pa.int64(),
    }
)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, stored exactly as a double, or null if ``x`` is not finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return F.when(F.abs(value) < _EXACT_DOUBLES, F.floor(value)).when(
            F.abs(component) < math.inf, value
        )

    return F.transform(vector, quantize_component)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer-valued ``vector``. A query never matches its own id, and ties go to the
    smaller id. Rows with a null id, vector or component are dropped. Scores are exact at any magnitude, and an error
    is raised only if a returned score overflows a long. Shorter vectors are zero-padded. Rows with the same id are
    deduplicated by keeping the greatest vector. If either input is empty, so is the result.

    Both inputs are hash-partitioned into blocks of bounded size, and each task searches one candidate block for one
    query block.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distribute_package(queries.sparkSession)
    max_width = F.coalesce(F.max(F.size("vector")), F.lit(0))
    query_side = materialize(_clean_vectors(queries), width=max_width)
    candidate_side = materialize(_clean_vectors(candidates), width=max_width)
    dimensions = max(query_side.measures["width"], candidate_side.measures["width"], 1)
    query_blocks, candidate_blocks = (
        max(math.ceil(side.count * dimensions / COMPONENTS_PER_BLOCK), 1)
        for side in (query_side, candidate_side)
    )

    def replicate_to_tiles(
        rows: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed_df = rows.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        return bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        sides = (
            _split_by_magnitude(*_as_matrix(tile.filter(mask), dimensions))
            for mask in (is_query, ~is_query)
        )
        hits = [
            _search_block(*query_group, *candidate_group, k)
            for query_group, candidate_group in product(*sides)
        ]
        return pa.concat_tables([_HITS.empty_table(), *hits])

    tiles = replicate_to_tiles(
        query_side.rows.withColumn("is_query", F.lit(True)),
        "row",
        query_blocks,
        "column",
        candidate_blocks,
    ).unionByName(
        replicate_to_tiles(
            candidate_side.rows.withColumn("is_query", F.lit(False)),
            "column",
            candidate_blocks,
            "row",
            query_blocks,
        )
    )
    partitioned_df = tiles.repartition(
        min(2 * query_blocks * candidate_blocks, 100_000), "row", "column"
    )
    hits = partitioned_df.groupBy("row", "column").applyInArrow(
        search_tile, "query_id long, vec_id long, score long, excess long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("excess"), F.desc("score"), "vec_id"
        )
    )
    score = "IF(excess = 0, score, raise_error('a best score of query ' || query_id || ' does not fit a long')) score"
    return (
        hits.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .selectExpr("query_id", "rank", "vec_id", score)
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    valid_df = rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("vector").alias("vector")
    )


def _as_matrix(rows: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros(
        (len(rows), dimensions),
        float if pa.types.is_floating(vectors.type.value_type) else np.int64,
    )
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return rows["vec_id"].to_numpy(), matrix


def _split_by_magnitude(
    ids: np.ndarray, vectors: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Put vectors with very large norms in their own group, so the rest avoid the slower arithmetic they need."""
    is_large = np.square(vectors, dtype=float).sum(1) >= _EXACT_DOUBLES
    return [(ids[mask], vectors[mask]) for mask in (~is_large, is_large) if mask.any()]


def _search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    # Process the highest-magnitude dimensions first to keep the bound on the remaining ones tight.
    dim_order = np.argsort(
        -np.square(vectors, dtype=float).sum(0) * np.square(queries, dtype=float).sum(0)
    )
    dim_groups = [
        dims for dims in np.array_split(dim_order, DIMENSION_STEPS) if len(dims)
    ]
    query_bounds = _suffix_norm_bounds(queries, dim_groups)
    candidate_bounds = _suffix_norm_bounds(vectors, dim_groups)
    score_bound = query_bounds[0].max() * candidate_bounds[0].max()
    dtype = (
        np.float64
        if score_bound < _EXACT_DOUBLES
        else np.int64 if score_bound < _SAFE_LONGS else object
    )
    to_python_int = np.frompyfunc(int, 1, 1)
    queries, vectors = (
        to_python_int(matrix) if dtype is object else matrix.astype(dtype)
        for matrix in (queries, vectors)
    )
    column_blocks = [np.ascontiguousarray(vectors[:, dims].T) for dims in dim_groups]

    hits = []
    for query_id, query, query_bound in zip(query_ids, queries, query_bounds.T):
        active = np.arange(len(ids))
        partial_scores = np.zeros(len(ids), dtype)
        threshold = -math.inf
        for step, (dims, block) in enumerate(zip(dim_groups, column_blocks), 1):
            partial_scores += query[dims] @ (
                block if len(active) == len(ids) else block[:, active]
            )
            if len(active) > k + 1 and math.isfinite(score_bound):
                # Fully score the current top candidates to get a lower bound on the k-th best score.
                top_indices = active[np.argpartition(partial_scores, -k - 1)[-k - 1 :]]
                threshold = max(
                    threshold,
                    np.sort(vectors[top_indices[ids[top_indices] != query_id]] @ query)[
                        -k
                    ],
                )
                # By Cauchy-Schwarz, the remaining dimensions contribute at most the product of their norms.
                keep_mask = (
                    partial_scores + query_bound[step] * candidate_bounds[step][active]
                    >= threshold
                )
                active = active[keep_mask]
                partial_scores = partial_scores[keep_mask]
        not_self = ids[active] != query_id
        hit_ids, scores = ids[active][not_self], partial_scores[not_self]
        hits += [
            (query_id, hit_ids[i], *_clamp_to_long(int(scores[i])))
            for i in np.lexsort((hit_ids, -scores))[:k]
        ]
    return pa.table(list(np.array(hits, np.int64).reshape(-1, len(_HITS)).T), _HITS)


def _clamp_to_long(score: int) -> tuple[int, int]:
    clamped = min(max(score, -(2**63)), 2**63 - 1)
    return clamped, (score > clamped) - (score < clamped)


def _suffix_norm_bounds(
    vectors: np.ndarray, dim_groups: list[np.ndarray]
) -> np.ndarray:
    """Return upper bounds on each vector's norm over ``dim_groups[i:]`` in row ``i``, with slack for rounding error."""
    squared_norms = np.array(
        [
            *(np.square(vectors[:, dims], dtype=float).sum(1) for dims in dim_groups),
            np.zeros(len(vectors)),
        ]
    )
    suffix_sums = np.cumsum(squared_norms[::-1], axis=0)[::-1]
    return np.sqrt(suffix_sums + suffix_sums[0] * 1e-12)
