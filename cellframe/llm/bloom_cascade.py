"""A Bloom filter cascade with exact membership tests over a known key universe (Larisch et al., "CRLite").

The first level stores the member keys. The second stores the first level's false positives (non-members that pass
it), the third the members that pass the second, and so on until no false positives remain. A key is a member if the
first level to reject it is one that stores non-members.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.llm.tasks import distribute_package
from cellframe.operators.skew import join_unique
from cellframe.scratch import Materialized, materialize

_MIN_WORDS = 4
# A single probe would minimize the size of later levels, but needs more levels, and each costs a separate pass.
_LATER_LEVEL_PROBES = 3


def fingerprint(*cols: Column | str) -> Column:
    """Hash the key columns into a 128-bit struct with fields ``high`` and ``low``."""
    return F.struct(
        F.xxhash64(F.lit(1), *cols).alias("high"),
        F.xxhash64(F.lit(2), *cols).alias("low"),
    )


@dataclass(frozen=True)
class BloomLevel:
    depth: int
    probes: int
    words: np.ndarray

    def places(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return one row of bit positions per probe, salted by depth so that levels are independent."""
        salts = np.arange(self.probes, dtype=np.uint64)[:, None] + np.uint64(
            self.depth << 32
        )
        hashes = _splitmix64_mix(
            _splitmix64_mix(high.view(np.uint64) + _splitmix64_mix(salts))
            ^ low.view(np.uint64)
        )
        return (hashes % np.uint64(64 * len(self.words))).astype(np.int64)

    def passes(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        positions = self.places(high, low)
        return (self.words[positions >> 6] >> (positions & 63) & 1).all(axis=0)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, universe_size: int
    ) -> BloomCascade:
        """Build a cascade from two DataFrames of fingerprints. ``universe_df`` may contain duplicates.

        ``universe_size`` only tunes the first level. The universe is scanned once and only its few false positives
        are shuffled. Bits are set on the executors, so the driver holds the filters but never the keys.
        """
        distribute_package(members_df.sparkSession)
        included = materialize(members_df.select("high", "low").distinct())
        levels = []
        excluded: Materialized | None = None
        while included.count:
            probes = (
                _LATER_LEVEL_PROBES
                if levels
                else max(round(math.log2(max(universe_size, 1) / included.count)), 1)
            )
            levels.append(_build_level(included, len(levels), probes))
            if excluded is None:
                candidates_df = (
                    _filter_by_level(levels[-1], universe_df)
                    .select("high", "low")
                    .distinct()
                )
                false_positives = materialize(
                    join_unique(
                        candidates_df,
                        included.rows,
                        ["high", "low"],
                        "left_anti",
                        included.size,
                    )
                )
            else:
                with excluded:
                    false_positives = materialize(
                        _filter_by_level(levels[-1], excluded.rows)
                    )
            included, excluded = false_positives, included
        for keys in filter(None, (included, excluded)):
            keys.discard()
        return cls(tuple(levels))

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        levels_passed = np.zeros(len(high), np.int64)
        candidates = np.arange(len(high))
        for level in self.levels:
            candidates = candidates[level.passes(high[candidates], low[candidates])]
            levels_passed[candidates] += 1
        return levels_passed % 2 == 1

    def which_listed(self, keys: Column) -> Column:
        """Return a membership flag for each fingerprint in an array column. All keys must belong to the universe."""

        def check_membership(key_lists: pa.Array) -> pa.Array:
            high, low = (field.to_numpy() for field in key_lists.flatten().flatten())
            offsets = key_lists.offsets.to_numpy()
            return pa.ListArray.from_arrays(
                offsets - offsets[0], self.contains(high, low)
            )

        return F.arrow_udf(check_membership, "array<boolean>").asNondeterministic()(
            keys
        )


def _build_level(keys: Materialized, depth: int, probes: int) -> BloomLevel:
    """Build a level sized so that half its bits are set, which makes each probe halve the false positive rate."""
    num_words = max(math.ceil(keys.count * probes / math.log(2) / 64), _MIN_WORDS)

    def compute_bit_positions(high: pa.Array, low: pa.Array) -> pa.Array:
        empty_level = BloomLevel(depth, probes, np.empty(num_words, np.int64))
        positions = empty_level.places(high.to_numpy(), low.to_numpy()).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(positions) + 1, probes, dtype=np.int32), positions
        )

    bits_df = keys.rows.select(
        F.explode(
            F.arrow_udf(compute_bit_positions, "array<long>")("high", "low")
        ).alias("bit")
    )
    words_df = bits_df.groupBy(F.expr("bit DIV 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, INT(bit % 64))) AS bits")
    )
    words = np.zeros(num_words, np.int64)
    nonzero_words = words_df.toArrow()
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomLevel(depth, probes, words)


def _filter_by_level(level: BloomLevel, keys_df: DataFrame) -> DataFrame:
    def might_contain(high: pa.Array, low: pa.Array) -> pa.Array:
        return pa.array(level.passes(high.to_numpy(), low.to_numpy()))

    return keys_df.filter(F.arrow_udf(might_contain, "boolean")("high", "low"))


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
