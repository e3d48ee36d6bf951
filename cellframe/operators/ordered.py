"""Running totals and lag/lead over ordered groups of any size.

A window function processes an entire group in one task. To avoid that, large groups are range-partitioned into
slices at sampled boundaries. The window runs per slice, and values carried over from other slices come from a small
summary table with one row per slice. Sampling affects only how balanced the slices are, never the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cellframe.scratch import Materialized

MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


def compute_quantile_boundaries(
    sample: DataFrame, value_expr: str, num_buckets: int
) -> DataFrame:
    """Return boundaries (``cut_no``, ``cut``) that split a bounded sample's distinct values into equal buckets."""
    return (
        sample.agg(F.expr(f"sort_array(collect_set({value_expr})) AS sorted"))
        .filter(f"size(sorted) > 0 AND {num_buckets:d} > 1")
        .selectExpr(
            f"inline(transform(sequence(1, {num_buckets - 1:d}), i -> "
            f"struct(i AS cut_no, sorted[CAST(1L * i * size(sorted) DIV {num_buckets:d} AS INT)] AS cut)))"
        )
    )


class OrderedGroups:
    """Rows ordered ascending by ``order`` within each ``group``, or globally if there are no group columns.

    The ordering must be unique within a group. ``rows`` includes two helper columns required by :meth:`scan`.
    """

    def __init__(
        self, materialized: Materialized, group: Sequence[str], order: Sequence[str]
    ):
        self.rows = _assign_slices(materialized, group, order)
        self._group = list(group)
        self._order = ", ".join(order)

    def scan(
        self,
        rows: DataFrame,
        totals: Mapping[str, str] | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add window columns to ``self.rows`` or to the result of an earlier scan. An earlier result may have been
        filtered or had columns added, and is not reshuffled.

        Each mapping is from output column names to SQL expressions. ``totals`` sums the expression over the group's
        preceding rows. ``previous`` and ``following`` return its nearest non-null value before and after the row.
        """
        slice_key = [*self._group, "_is_cut", "_slice"]
        slice_window = f"PARTITION BY {', '.join(slice_key)} ORDER BY {self._order}"
        group_window = f"PARTITION BY {', '.join(slice_key[:-1])} ORDER BY _slice"
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        slice_aggs, carry_exprs, outputs = [], [], []
        for name, value in (totals or {}).items():
            slice_aggs.append(f"sum({value}) AS _{name}")
            carry_exprs.append(f"sum(_{name}) OVER ({group_window} {frame}) AS _{name}")
            outputs.append(
                f"coalesce(sum({value}) OVER ({slice_window} {frame}), 0) + coalesce(_{name}, 0) AS {name}"
            )
        for exprs, agg_fn, offset_fn in (
            (previous, "max_by", "lag"),
            (following, "min_by", "lead"),
        ):
            for name, value in (exprs or {}).items():
                nearest = f"{agg_fn}({value}, struct({self._order})) FILTER (WHERE ({value}) IS NOT NULL)"
                slice_aggs.append(f"{nearest} AS _{name}")
                carry_exprs.append(
                    f"{offset_fn}(_{name}) IGNORE NULLS OVER ({group_window}) AS _{name}"
                )
                outputs.append(
                    f"coalesce({offset_fn}({value}) IGNORE NULLS OVER ({slice_window}), _{name}) AS {name}"
                )

        # Safe to broadcast: there are fewer split groups than slices, so this always has under 2 * MAX_SLICES rows.
        carryover = (
            rows.filter("_is_cut")
            .groupBy(*slice_key)
            .agg(*map(F.expr, slice_aggs))
            .selectExpr(*(f"{name} AS _of_{name}" for name in slice_key), *carry_exprs)
        )
        join_condition = F.expr(
            " AND ".join(f"_of_{name} <=> {name}" for name in slice_key)
        )
        return rows.join(F.broadcast(carryover), join_condition, "left").selectExpr(
            *rows.columns, *outputs
        )


def _assign_slices(
    source: Materialized, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_is_cut`` (whether the row's group is split) and ``_slice`` (the row's slice index).

    Both are deterministic functions of the row, so a retried task produces the same assignments.
    """
    num_partitions = int(
        source.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(num_partitions * _SLICES_PER_PARTITION, MAX_SLICES)
    # Boundaries are embedded in the plan as literals, so they identify a group only by its hash. Hash collisions
    # are harmless: the colliding groups are split at the same boundaries.
    group_hash = f"xxhash64({', '.join(group) or 0})"
    sort_key = f"struct({group_hash} AS _fingerprint, {', '.join(order)})"
    sample = source.rows.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / max(source.count, 1)), seed=0
    )
    bounds_df = compute_quantile_boundaries(sample, sort_key, num_slices)
    bounds = sorted(
        bounds_df.selectExpr(
            "cut_no", "to_json(cut) AS text", "cut._fingerprint AS fingerprint"
        ).collect()
    )
    split_group_hashes = (
        ", ".join(sorted({str(bound.fingerprint) for bound in bounds})) or "0"
    )
    bounds_type = ArrayType(bounds_df.schema["cut"].dataType)

    # Unrolled binary search with one column per step. Unlike a higher-order function, it supports whole-stage codegen.
    # Each step receives only the boundaries it can reach and references the previous step as little as possible: the
    # optimizer inlines those references into one expression, whose size is exponential in the number of steps.
    node, levels, steps = "0", {}, []
    for bit in reversed(range(len(bounds).bit_length())):
        stride = 1 << bit
        level_json = ",".join(bound.text for bound in bounds[stride - 1 :: 2 * stride])
        levels[f"_cuts_{bit}"] = F.from_json(F.lit(f"[{level_json}]"), bounds_type)
        steps.append(
            f"2 * {node} + IF(_is_cut AND get(_cuts_{bit}, {node}) <= _place, 1, 0) AS _node_{bit}"
        )
        node = f"_node_{bit}"
    return (
        source.rows.withColumns(levels)
        .selectExpr(
            "*",
            f"{sort_key} AS _place",
            f"{group_hash} IN ({split_group_hashes}) AS _is_cut",
            *steps,
        )
        .selectExpr(*source.rows.columns, "_is_cut", f"{node} AS _slice")
    )
