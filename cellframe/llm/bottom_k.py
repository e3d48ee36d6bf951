"""Shingle sets, bottom-k sketches, and near-duplicate detection within a bounded group of sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from cellframe.llm.words import extend_ngram_hashes, split_lowercase_words

_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityThreshold:
    """The near-duplicate similarity threshold and the minimum sketch overlap derived from it."""

    shingle_words: int = 5
    percent: int = 80
    """Minimum Jaccard similarity of the shingle sets."""
    sketch_size: int = 64
    miss_chance: float = 1e-8
    """Maximum false negative probability of each of the two sketch filters for a pair exactly at the threshold."""

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be above 50 and at most 100 percent"
            )
        if self.least_shared_neighbours < 1:
            raise ValueError(
                "the sketch is too small for this similarity and chance of a miss"
            )

    @cached_property
    def least_shared_values(self) -> int:
        """Minimum number of the union's ``sketch_size`` smallest hashes that must be in both sets."""
        return self._least_count(after_a_gap=True)

    @cached_property
    def least_shared_neighbours(self) -> int:
        """Minimum number of adjacent pairs in both sketches: shared hashes that follow another one or come first."""
        return self._least_count(after_a_gap=False)

    def _least_count(self, after_a_gap: bool) -> int:
        """Return the count's ``miss_chance`` quantile, with each hash of the union shared at the threshold probability."""
        similarity = self.percent / 100
        pmf_after_shared = np.eye(1, self.sketch_size + 1)[0]
        pmf_after_unshared = np.zeros(self.sketch_size + 1)
        for _ in range(self.sketch_size):
            pmf_if_shared = np.roll(pmf_after_shared, 1) + (
                np.roll(pmf_after_unshared, 1) if after_a_gap else pmf_after_unshared
            )
            pmf_after_shared, pmf_after_unshared = similarity * pmf_if_shared, (
                1 - similarity
            ) * (pmf_after_shared + pmf_after_unshared)
        return int(
            np.searchsorted(
                np.cumsum(pmf_after_shared + pmf_after_unshared),
                self.miss_chance,
                side="right",
            )
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, so its bottom-k sketch is a prefix of the array."""
    words = split_lowercase_words(texts)
    word_hashes = words.hashes()
    starts = words.bounds[:-1]
    lengths = words.lengths
    ngram_hashes = np.zeros_like(word_hashes)
    short_text_hashes = np.zeros(len(texts), np.uint64)
    for length in range(1, shingle_words + 1):
        ngram_hashes = extend_ngram_hashes(ngram_hashes, word_hashes, length)
        short_text_hashes[lengths == length] = ngram_hashes[starts[lengths == length]]
    for text_idx, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
        if length > shingle_words:
            shingles = np.sort(
                ngram_hashes[start : start + length - shingle_words + 1].view(np.int64)
            )
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
        else:
            yield short_text_hashes[text_idx : text_idx + min(length, 1)].view(np.int64)


def find_spanning_edges(
    shingle_sets: Sequence[np.ndarray],
    components: Sequence[int],
    probes: Sequence[int],
    threshold: SimilarityThreshold,
    max_overlaps: Sequence[int] | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield edges, as pairs of ``components``, that connect each probe to all of its near duplicates.

    A size filter and the sketch-based Jaccard estimate prune most candidates; the rest are verified on the full sets.
    ``max_overlaps`` gives an upper bound on each set's intersection with any set from another component.
    Sets already known to be connected are not compared, so there are fewer edges than sets.
    """
    labels = np.array(components)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.full((len(shingle_sets), threshold.sketch_size), _PADDING)
    for row, shingles in zip(sketches, shingle_sets):
        row[: len(shingles)] = shingles[: threshold.sketch_size]
    unvisited = np.ones(len(shingle_sets), bool)
    overlap_bounds = sizes if max_overlaps is None else np.minimum(sizes, max_overlaps)
    for probe in probes:
        unvisited[probe] = False
        passes_size_filter = (100 + threshold.percent) * np.minimum(
            overlap_bounds, overlap_bounds[probe]
        ) >= threshold.percent * (sizes + sizes[probe])
        candidates = np.flatnonzero(
            unvisited & passes_size_filter & (labels != labels[probe])
        )
        for candidate in candidates[
            _passes_sketch_filter(
                shingle_sets[probe][: threshold.sketch_size],
                sketches[candidates],
                threshold,
            )
        ].tolist():
            if labels[candidate] != labels[probe] and _is_near_duplicate(
                shingle_sets[probe], shingle_sets[candidate], threshold.percent
            ):
                yield components[probe], components[candidate]
                labels[labels == labels[candidate]] = labels[probe]


def _passes_sketch_filter(
    sketch: np.ndarray, candidates: np.ndarray, threshold: SimilarityThreshold
) -> np.ndarray:
    sketch_rank = np.searchsorted(sketch, candidates)
    is_shared = sketch[np.minimum(sketch_rank, len(sketch) - 1)] == candidates
    union_rank = (
        np.arange(threshold.sketch_size)
        + sketch_rank
        - (np.cumsum(is_shared, axis=1) - is_shared)
    )
    num_shared = (is_shared & (union_rank < threshold.sketch_size)).sum(axis=1)
    union_size = (
        len(sketch) + (candidates != _PADDING).sum(axis=1) - is_shared.sum(axis=1)
    )
    # If the union is smaller than the sketch size, the sketches hold the full sets and the estimate is exact.
    is_exact = union_size < threshold.sketch_size
    return np.where(
        is_exact,
        100 * num_shared >= threshold.percent * union_size,
        num_shared >= threshold.least_shared_values,
    )


def _is_near_duplicate(
    left: np.ndarray, right: np.ndarray, threshold_percent: int
) -> bool:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return 100 * intersection_size >= threshold_percent * (
        len(merged) - intersection_size
    )
