"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), as run on a single island.

Pieces of equal length are interchangeable, so a gene is a bin pattern (the piece lengths in the bin) plus the number
of bins with that pattern. The memory a packing needs therefore depends only on the capacity, not on the piece count.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable

Bin = tuple[int, ...]
Packing = dict[Bin, int]

_MUTATED_GENES = 12
_TRIES_PER_LENGTH = 4


def packing_cost(packing: Packing) -> tuple[int, int]:
    """Return a cost that favors fewer bins, then uneven fill, since emptier bins are closer to being eliminated."""
    return sum(packing.values()), -sum(
        sum(lengths) ** 2 * count for lengths, count in packing.items()
    )


def initialize_population(
    pieces: Counter[int], capacity: int, size: int, rng: random.Random
) -> list[Packing]:
    """Return a best-fit decreasing baseline, which the search can only improve on, and packings from random full bins."""
    population = [best_fit({}, pieces, capacity)]
    while len(population) < size:
        full_bins = _random_full_bins(pieces, capacity, rng)
        population.append(
            best_fit(full_bins, pieces - _count_pieces(full_bins), capacity)
        )
    return population


def evolve(
    population: list[Packing],
    capacity: int,
    size: int,
    n_children: int,
    rng: random.Random,
) -> list[Packing]:
    """Breed ``n_children`` offspring using tournament selection and return the best ``size`` packings, best first."""
    ranked = sorted(
        ((packing_cost(packing), packing) for packing in population),
        key=lambda entry: entry[0],
    )[:size]
    for _ in range(n_children):
        parent_a, parent_b = (
            ranked[min(rng.choices(range(len(ranked)), k=2))][1] for _ in range(2)
        )
        child = mutate(crossover(parent_a, parent_b, capacity, rng), capacity, rng)
        if (child_cost := packing_cost(child)) not in (cost for cost, _ in ranked):
            insort(ranked, (child_cost, child), key=lambda entry: entry[0])
            del ranked[size:]
    return [packing for _, packing in ranked]


def crossover(
    receiver: Packing, donor: Packing, capacity: int, rng: random.Random
) -> Packing:
    """Inject well-filled donor bins, remove receiver bins that now hold duplicates, and best-fit the displaced pieces."""
    well_filled = sorted(donor, key=sum, reverse=True)[: (len(donor) + 1) // 2]
    selected = rng.sample(well_filled, round(len(well_filled) ** rng.random()))
    injected = {lengths: donor[lengths] for lengths in selected}
    duplicates = _count_pieces(injected)
    displaced = Counter()
    child = Counter(injected)
    for lengths in sorted(
        receiver, key=lambda lengths: (lengths not in injected, sum(lengths))
    ):
        n_removed = 0
        if not duplicates.keys().isdisjoint(lengths):
            n_needed = max(
                -(-duplicates[length] // per_bin)
                for length, per_bin in Counter(lengths).items()
            )
            n_removed = min(receiver[lengths], n_needed)
            for length in lengths:
                n_deduplicated = min(n_removed, duplicates[length])
                displaced[length] += n_removed - n_deduplicated
                duplicates[length] -= n_deduplicated
        if n_removed < receiver[lengths]:
            child[lengths] += receiver[lengths] - n_removed
    return best_fit(child, displaced, capacity)


def mutate(packing: Packing, capacity: int, rng: random.Random) -> Packing:
    """Remove the emptiest bins and a few random ones, then repack their pieces."""
    by_fill = sorted(packing, key=sum)
    n_genes = min(len(packing), rng.randint(1, _MUTATED_GENES))
    removed_bins = {
        lengths: packing[lengths]
        for lengths in by_fill[:n_genes] + rng.sample(by_fill, n_genes)
    }
    unassigned = _count_pieces(removed_bins)
    full_bins = _random_full_bins(unassigned, capacity, rng)
    partial_packing = Counter(
        {
            lengths: count
            for lengths, count in packing.items()
            if lengths not in removed_bins
        }
    )
    partial_packing.update(full_bins)
    return best_fit(partial_packing, unassigned - _count_pieces(full_bins), capacity)


def best_fit(packing: Packing, pieces: Counter[int], capacity: int) -> Packing:
    """Add pieces by best-fit decreasing: longest first, each to the tightest bin that fits, or else to a new bin."""
    bins_by_slack: dict[int, Counter[Bin]] = {}
    sorted_slacks: list[int] = []

    def add_bins(lengths: Bin, count: int) -> None:
        slack = capacity - sum(lengths)
        if slack not in bins_by_slack:
            bins_by_slack[slack] = Counter()
            insort(sorted_slacks, slack)
        bins_by_slack[slack][lengths] += count

    for lengths, count in packing.items():
        add_bins(lengths, count)
    for length, remaining in sorted(pieces.items(), reverse=True):
        while remaining:
            slack, lengths, available = capacity, (), remaining
            if (best_idx := bisect_left(sorted_slacks, length)) < len(sorted_slacks):
                slack = sorted_slacks[best_idx]
                lengths, available = bins_by_slack[slack].popitem()
                if not bins_by_slack[slack]:
                    del bins_by_slack[slack], sorted_slacks[best_idx]
            per_bin = min(slack // length, remaining)
            n_bins = min(available, remaining // per_bin)
            add_bins(_as_bin(lengths + (length,) * per_bin), n_bins)
            if lengths and n_bins < available:
                add_bins(lengths, available - n_bins)
            remaining -= n_bins * per_bin
    return {
        lengths: count
        for bins in bins_by_slack.values()
        for lengths, count in bins.items()
    }


def _random_full_bins(
    pieces: Counter[int], capacity: int, rng: random.Random
) -> Packing:
    """Build full bins by drawing random pieces until one more piece fills the remaining space exactly."""
    remaining = Counter(pieces)
    full_bins = Counter()
    distinct_lengths = sorted(pieces)
    for _ in range(_TRIES_PER_LENGTH * len(distinct_lengths)):
        lengths, slack = [], capacity
        while slack > 0:
            lengths.append(
                slack
                if lengths and remaining[slack] > lengths.count(slack)
                else rng.choice(distinct_lengths)
            )
            slack -= lengths[-1]
        n_bins = min(
            remaining[length] // per_bin for length, per_bin in Counter(lengths).items()
        )
        if slack == 0 and n_bins:
            full_bins[_as_bin(lengths)] += n_bins
            for length in lengths:
                remaining[length] -= n_bins
    return full_bins


def _count_pieces(packing: Packing) -> Counter[int]:
    pieces = Counter()
    for lengths, count in packing.items():
        for length in lengths:
            pieces[length] += count
    return pieces


def _as_bin(lengths: Iterable[int]) -> Bin:
    return tuple(sorted(lengths, reverse=True))
