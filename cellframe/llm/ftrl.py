"""Logistic regression on hashed features, trained with Follow The Regularized Leader (FTRL).

The update rule is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches"). Shards are trained
in parallel from a shared state, and Spark averages their updates (McDonald et al., "Distributed Training Strategies
for the Structured Perceptron"). Only that state, whose size is fixed by feature hashing, is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cellframe.llm.tasks import block_slices, distribute_package, segment_sums
from cellframe.scratch import Materialized

# Deltas are summed as fixed-point integers so that the model does not depend on task completion order.
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix in which ``bounds[i]:bounds[i + 1]`` selects the distinct ``features`` and ``values`` of row ``i``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.features] * self.values, self.bounds)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.features[start:end], self.values[start:end])
            for start, end in pairwise(self.bounds.tolist())
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Its state has two rows: adjusted gradient sums and squared gradient sums per feature."""

    alpha: float = 2.0
    beta: float = 1.0
    """The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""
    l1: float = 0.2
    l2: float = 0.1
    shard_bytes: int = 8 << 20
    """Approximate number of bytes of training text per task."""
    shard_updates: int = 6_000
    """Target updates per shard. Each shard runs enough epochs to reach it: at least one, at most ``most_passes``."""
    most_passes: int = 12
    rounds: int = 3
    """Number of shard groups trained in sequence, each starting from the averaged state of the previous group."""

    def __post_init__(self) -> None:
        positive_params = (
            self.alpha,
            self.beta,
            self.shard_bytes,
            self.shard_updates,
            self.most_passes,
            self.rounds,
        )
        if min(positive_params) <= 0 or min(self.l1, self.l2) < 0:
            raise ValueError(
                "the penalties must not be negative, and all other settings must be positive"
            )

    def weights(self, grad_sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights. A weight is exactly zero where ``abs(grad_sums) <= l1``."""
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, target: float
    ) -> None:
        grad_sums = state[0, features]
        sq_sums = state[1, features]
        weights = self.weights(grad_sums, sq_sums)
        gradient = (probability(weights @ values) - target) * values
        new_sq_sums = sq_sums + gradient**2
        state[0, features] = (
            grad_sums
            + gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights
        )
        state[1, features] = new_sq_sums

    def fit(
        self,
        examples: Materialized,
        featurize: Callable[[pa.Array], SparseRows],
        num_features: int,
    ) -> np.ndarray:
        """Fit ``num_features`` weights on all distinct rows of ``doc_id``, ``text`` and a ``target`` in [0, 1]."""
        distribute_package(examples.rows.sparkSession)
        num_shards = min(math.ceil(examples.size / self.shard_bytes), examples.count)
        sharded_df = examples.rows.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards)).cast("int")
        )
        state = np.zeros((2, num_features))

        def train_shard(shard: pa.Table) -> pa.Table:
            sorted_shard = shard.sort_by(
                [(name, "ascending") for name in ("doc_id", "text", "target")]
            )
            texts = sorted_shard["text"].combine_chunks()
            targets = sorted_shard["target"].to_numpy()
            local_state = state.copy()
            rows = list(
                chain.from_iterable(
                    featurize(texts[block]) for block in block_slices(texts)
                )
            )
            rng = np.random.default_rng(0)
            for _ in range(
                min(math.ceil(self.shard_updates / len(rows)), self.most_passes)
            ):
                for row_idx in rng.permutation(len(rows)):
                    self.update(local_state, *rows[row_idx], targets[row_idx])
            delta = np.rint((local_state - state) * _FIXED_POINT_SCALE).astype(np.int64)
            updated_features = np.flatnonzero(delta.any(axis=0))
            return pa.table(
                {
                    "feature": updated_features,
                    "sums": delta[0, updated_features],
                    "squares": delta[1, updated_features],
                }
            )

        for round_idx in range(min(self.rounds, num_shards)):
            num_tasks = len(range(round_idx, num_shards, self.rounds))
            round_df = sharded_df.filter(
                f"shard % {self.rounds} = {round_idx}"
            ).selectExpr("*", f"INT(shard DIV {self.rounds}) task")
            task_groups = round_df.repartitionById(num_tasks, "task").groupBy("task")
            deltas_df = task_groups.applyInArrow(
                train_shard, "feature long, sums long, squares long"
            )
            updated_features, *totals = map(
                np.asarray,
                deltas_df.groupBy("feature").sum("sums", "squares").toArrow().columns,
            )
            state[:, updated_features] += np.array(totals) / (
                _FIXED_POINT_SCALE * num_tasks
            )
        return self.weights(*state)


def probability(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
