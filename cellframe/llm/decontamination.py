"""Detect exact and approximate matches of benchmark items in documents.

By the pigeonhole principle, if an item with an edit budget of k is split into k + 1 seeds, any passage within that
budget contains at least one seed unchanged. Exact seed lookup therefore has no false negatives, and Myers's
bit-parallel algorithm computes the edit distance around each hit. Matching is word-level, so it ignores case,
punctuation and whitespace. Any split is valid, so seeds are chosen to avoid phrases that are common to many items.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.llm.tasks import lengths_to_offsets, apply_text_udf, sanitize_text
from cellframe.llm.words import Words, split_alphanumeric_words, extend_ngram_hashes
from cellframe.operators.skew import join_unique
from cellframe.scratch import materialize

BENCHMARK_BYTES_PER_PASS = 16 << 20
# An n-gram of _PHRASE_WORDS words is considered common if it occurs more than _PHRASE_TIMES times in the benchmark.
_PHRASE_WORDS, _PHRASE_TIMES = 3, 4
_LONGEST_PIECE = 8
_MATCHES = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "words": pa.int32()})
)


@dataclass(frozen=True)
class MatchTolerance:
    error_percent: int = 25
    """Maximum word insertions, deletions and substitutions, as a percentage of the item's length, rounded down."""
    min_words: int = 1
    """Minimum item length in words. Raise it to skip short items that are likely to be ordinary phrases."""

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.min_words < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_words positive"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for each document.

    Each match holds the ``item_id``, its minimum edit ``distance`` and its length in ``words``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null and empty texts never match on either side, and
    texts are never truncated. Duplicate documents each produce a row, while duplicate items are deduplicated. Items
    without an ID are reported with a null ``item_id``. If the benchmark is empty, no document is contaminated.
    """
    matched_df = _with_matches(documents.select("doc_id", "text"), benchmark, tolerance)
    return matched_df.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return the documents for which ``find_contamination`` finds no match, preserving all columns."""
    return (
        _with_matches(documents, benchmark, tolerance)
        .where(F.size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``matches``.

    A benchmark too large to broadcast is processed in multiple passes. Every pass but the last materializes only its
    matches, keyed by a digest of the document text, so the corpus itself is never written.
    """
    rows_df = documents.select(F.struct("*").alias("row"))
    prior_match_dfs = []
    digest = F.sha2(sanitize_text("row.text"), 256)
    with materialize(
        benchmark.select(
            F.col("item_id").cast("long"), sanitize_text().alias("text")
        ).distinct()
    ) as items:
        num_passes = max(math.ceil(items.size / BENCHMARK_BYTES_PER_PASS), 1)
        for pass_idx in range(num_passes):
            block = items.rows.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_idx
            ).toArrow()
            matched_df = rows_df.withColumn(
                "matches",
                _build_matches_column(
                    documents.sparkSession, _SeedIndex(block, tolerance)
                ),
            )
            if pass_idx < num_passes - 1:
                hits_df = matched_df.where(F.size("matches") > 0).select(
                    digest.alias("digest"), F.explode("matches")
                )
                prior_match_dfs.append(materialize(hits_df.distinct()).rows)
    if prior_match_dfs:
        prior_matches = materialize(
            reduce(DataFrame.union, prior_match_dfs)
            .groupBy("digest")
            .agg(F.collect_list("col").alias("more"))
        )
        joined_df = join_unique(
            matched_df.withColumn("digest", digest),
            prior_matches.rows,
            ["digest"],
            "left",
            prior_matches.size,
        )
        matched_df = joined_df.withColumn(
            "matches", F.concat("matches", F.coalesce("more", F.array()))
        )
    return matched_df.select("row", F.sort_array("matches").alias("matches"))


def _build_matches_column(spark: SparkSession, index: _SeedIndex) -> Column:
    return apply_text_udf(
        spark,
        index.search,
        "array<struct<item_id: long, distance: int, words: int>>",
        "row.text",
    )


class _SeedIndex:
    """Hash index over the seeds of a block of benchmark items."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words = split_alphanumeric_words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._bounds = words.bounds
        self._budgets = words.lengths * tolerance.error_percent // 100
        rarity = _compute_rarity_weights(words)
        seeds = [
            (item_idx, *seed)
            for item_idx in np.flatnonzero(
                words.lengths >= tolerance.min_words
            ).tolist()
            for seed in _select_rare_seeds(
                rarity[words.bounds[item_idx] : words.bounds[item_idx + 1]],
                self._budgets[item_idx] + 1,
            )
        ]
        item_indices, starts, lengths = np.array(seeds, np.int32).reshape(-1, 3).T
        self._lengths = set(lengths.tolist())
        seed_hashes = np.zeros(len(seeds), np.uint64)
        for length, ngram_hashes in _iter_ngram_hashes(self._words, self._lengths):
            seed_hashes[lengths == length] = ngram_hashes[
                (words.bounds[item_indices] + starts)[lengths == length]
            ]
        unique_hashes, seed_counts = np.unique(seed_hashes, return_counts=True)
        self._hashes = pd.Index(unique_hashes)
        self._first_piece = lengths_to_offsets(seed_counts)
        self._pieces = np.column_stack([item_indices, starts])[np.argsort(seed_hashes)]

    def search(self, texts: pa.Array) -> pa.Array:
        words = split_alphanumeric_words(texts)
        word_hashes = words.hashes()
        candidates = defaultdict(set)
        for _, ngram_hashes in _iter_ngram_hashes(word_hashes, self._lengths):
            buckets = self._hashes.get_indexer(ngram_hashes)
            hits = np.flatnonzero(buckets >= 0)
            text_indices = np.searchsorted(words.bounds, hits, side="right") - 1
            for pos, text_idx, bucket in zip(
                hits.tolist(), text_indices.tolist(), buckets[hits].tolist()
            ):
                for item_idx, seed_start in self._pieces[
                    self._first_piece[bucket] : self._first_piece[bucket + 1]
                ].tolist():
                    candidates[text_idx, item_idx].add(pos - seed_start)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), positions in candidates.items():
            start, end = words.bounds[text_idx : text_idx + 2].tolist()
            pattern = self._words[
                slice(*self._bounds[item_idx : item_idx + 2])
            ].tolist()
            budget = int(self._budgets[item_idx])
            distance = _least_distance(
                pattern,
                budget,
                word_hashes[start:end],
                sorted(pos - start for pos in positions),
            )
            if distance <= budget:
                matches[text_idx].append((self._ids[item_idx], distance, len(pattern)))
        return pa.array(matches, _MATCHES)


def _compute_rarity_weights(words: Words) -> np.ndarray:
    """Return a weight per word: 1 by default, and lower the more frequent the common n-grams that contain it."""
    ((_, ngram_hashes),) = _iter_ngram_hashes(words.hashes(), [_PHRASE_WORDS])
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    max_counts = np.full(len(words.ids), _PHRASE_TIMES)
    for offset in range(_PHRASE_WORDS):
        window = max_counts[offset : offset + len(ngram_hashes)]
        np.maximum(window, counts[inverse], out=window)
    return _PHRASE_TIMES / max_counts


def _select_rare_seeds(rarity: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
    """Yield the start and length of ``count`` non-overlapping seeds of roughly equal rarity.

    If a segment matches exactly, so does every substring of it, so long segments are trimmed to their rarest window.
    """
    prefix_sums = np.append(0, np.cumsum(rarity))
    indices = np.arange(count)
    split_points = np.searchsorted(prefix_sums, prefix_sums[-1] * indices / count)
    starts = (
        np.maximum.accumulate(np.minimum(split_points - indices, len(rarity) - count))
        + indices
    )
    max_length = min(math.ceil(len(rarity) / count), _LONGEST_PIECE)
    for start, end in pairwise([*starts.tolist(), len(rarity)]):
        length = min(end - start, max_length)
        yield start + np.argmax(
            prefix_sums[start + length : end + 1]
            - prefix_sums[start : end + 1 - length]
        ), length


def _least_distance(
    pattern: list[int], budget: int, text: np.ndarray, origins: list[int]
) -> int:
    """Return the minimum edit distance near the candidate start positions, or a value above ``budget`` if none match.

    Overlapping windows are merged and scanned once. Windows with too few of the pattern's words cannot match and are
    skipped.
    """
    spans: list[list[int]] = []
    for origin in origins:
        start, end = max(origin - budget, 0), origin + len(pattern) + budget
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    in_pattern = set(pattern).__contains__
    windows = (text[start:end].tolist() for start, end in spans)
    candidates = (
        window
        for window in windows
        if sum(map(in_pattern, window)) >= len(pattern) - budget
    )
    return min(
        (substring_edit_distance(pattern, window) for window in candidates),
        default=budget + 1,
    )


def _iter_ngram_hashes(
    word_hashes: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    target_lengths = set(lengths)
    ngram_hashes = np.zeros_like(word_hashes)
    for length in range(1, max(target_lengths, default=0) + 1):
        ngram_hashes = extend_ngram_hashes(ngram_hashes, word_hashes, length)
        if length in target_lengths:
            yield length, ngram_hashes


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text (Myers, 1999).

    Each column of the dynamic programming matrix is encoded as two bit vectors, marking its +1 and -1 vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance
