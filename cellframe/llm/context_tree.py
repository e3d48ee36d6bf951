"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), using Spark aggregations and joins.

Each byte is decomposed into eight binary decisions, identified by the preceding bits of that byte. Every decision has
a tree of contexts (the preceding bytes), from the empty context up to the full depth. Each node averages the
Krichevsky-Trofimov estimate from its counts with the product of its children's probabilities. A prediction is thus a
mixture of the estimates at all depths, each weighted by the posterior probability that the context ends there.
"""

from __future__ import annotations

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.scratch import Materialized, materialize

# A gram packs a byte and its context into one long, with the oldest byte most significant.
MAX_DEPTH = 6
_NODE_KEYS = ["context", "decision"]


def compute_gram_code_lengths(counts_df: DataFrame, depth: int) -> Materialized:
    """Compute ``bits``, -log2 P(byte | context), for each distinct ``gram`` given the training ``count`` values.

    Grams with a zero count are scored but do not affect the model. A node has at most 256 children, so there are no
    hot keys, and the tree is never collected onto one machine.
    """
    decisions_df = counts_df.selectExpr(
        "*", "explode(sequence(0, 7)) AS place"
    ).selectExpr(
        "gram",
        "count",
        "shiftright(gram, 8) AS context",
        "INT(shiftright(gram & 255 | 256, 8 - place)) AS decision",
        "shiftright(gram, 7 - place) & 1 AS bit",
    )
    with ExitStack() as stack:
        leaf_counts_df = decisions_df.groupBy(*_NODE_KEYS).agg(
            F.expr("sum(count * (1 - bit)) zeros"), F.expr("sum(count * bit) ones")
        )
        leaves_df = leaf_counts_df.withColumns(
            {"log_weighted": _log_kt_estimate(), "own_share": F.lit(1.0)}
        )
        levels = [stack.enter_context(materialize(leaves_df)).rows]
        for context_length in reversed(range(depth)):
            levels.insert(
                0,
                stack.enter_context(
                    materialize(_aggregate_parent_nodes(levels[0], context_length))
                ).rows,
            )

        mixture_df = _mix_node_estimates(
            levels[0].withColumns(
                {"zero": F.lit(0.0), "one": F.lit(0.0), "rest": F.lit(1.0)}
            )
        )
        for context_length, nodes_df in enumerate(levels[1:]):
            children_df = nodes_df.withColumn(
                "parent", _truncate_context(context_length)
            )
            mixture_df = _mix_node_estimates(
                children_df.join(
                    mixture_df.withColumnRenamed("context", "parent"),
                    ["parent", "decision"],
                )
            )
        predictions_df = decisions_df.join(mixture_df, _NODE_KEYS)
        return materialize(
            predictions_df.groupBy("gram").agg(
                F.expr("-sum(log2(IF(bit = 1, one, zero))) AS bits")
            )
        )


def _aggregate_parent_nodes(nodes_df: DataFrame, context_length: int) -> DataFrame:
    parents_df = nodes_df.groupBy(
        _truncate_context(context_length).alias("context"), "decision"
    ).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("split"),
    )
    weighted_df = parents_df.withColumn("own", _log_kt_estimate()).withColumn(
        "total", F.expr("greatest(own, split) + log1p(exp(-abs(own - split)))")
    )
    return weighted_df.selectExpr(
        *_NODE_KEYS,
        "zeros",
        "ones",
        "total - ln(2) AS log_weighted",
        "exp(own - total) AS own_share",
    )


def _mix_node_estimates(nodes_df: DataFrame) -> DataFrame:
    """Add each node's weighted estimate to its ancestors' mixture; ``rest`` is the weight left for deeper nodes."""
    return nodes_df.selectExpr(
        *_NODE_KEYS,
        "zero + rest * own_share * (zeros + 0.5D) / (zeros + ones + 1) AS zero",
        "one + rest * own_share * (ones + 0.5D) / (zeros + ones + 1) AS one",
        "rest * (1 - own_share) AS rest",
    )


def _truncate_context(length: int) -> Column:
    return F.col("context").bitwiseAND((1 << 8 * length) - 1)


def _log_kt_estimate() -> Column:
    """Return the log Krichevsky-Trofimov probability of a sequence from its ``zeros`` and ``ones`` counts."""
    zeros = F.col("zeros").cast("double")
    ones = F.col("ones").cast("double")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifted by 8 for 11-digit accuracy when ``value >= 0.5``."""
    shifted = value + 8
    series = (1 / 12 - (1 / 360 - 1 / (1260 * shifted**2)) / shifted**2) / shifted
    stirling = (
        (shifted - 0.5) * F.log(shifted) - shifted + math.log(2 * math.pi) / 2 + series
    )
    return stirling - F.log(
        math.prod((value + step for step in range(1, 8)), start=value)
    )
