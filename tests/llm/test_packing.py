from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellframe.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    pack_pieces,
    search_packing,
    tokenize_into_pieces,
)
from cellframe.llm.packing_search import (
    _count_pieces,
    best_fit,
    packing_cost,
    crossover,
    evolve,
    initialize_population,
    mutate,
)
from tests.llm.samples import edge_case_rows, random_words

QUICK_SEARCH = GeneticSearchConfig(islands=2, epochs=2, population=4, children=10)


def assert_gapless(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=80), st.integers(0, 1000))
def test_crossover_and_mutation_preserve_piece_counts(lengths, seed):
    rng = random.Random(seed)
    length_counts = Counter(lengths)
    parent_a, parent_b = initialize_population(length_counts, 30, 3, rng)[1:]
    child = crossover(parent_a, parent_b, 30, rng)
    for packing in (parent_a, child, mutate(child, 30, rng)):
        assert _count_pieces(packing) == length_counts
        assert all(
            0 < sum(pattern) <= 30 and count > 0 for pattern, count in packing.items()
        )


@given(st.lists(st.integers(1, 30), max_size=60))
def test_batched_best_fit_matches_sequential_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 30), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    packing = best_fit({}, Counter(lengths), 30)
    assert sorted(
        sum(pattern) for pattern, count in packing.items() for _ in range(count)
    ) == sorted(bin_loads)


def test_island_search_improves_on_best_fit_decreasing_worst_case(spark):
    length_counts = Counter(
        {51: 6_000_000, 27: 6_000_000, 26: 6_000_000, 23: 12_000_000}
    )
    assert packing_cost(best_fit({}, length_counts, 100))[0] == 11_000_000
    assert (
        packing_cost(
            search_packing(
                spark, length_counts, 100, GeneticSearchConfig(islands=3, epochs=2)
            )
        )[0]
        == 9_000_000
    )


def test_documents_round_trip_through_packed_sequences(documents, tokenizer):
    rng = random.Random(1)
    rows = [(i, " ".join(random_words(rng, rng.randrange(60)))) for i in range(10, 400)]
    rows += [(i, "a third of all rows") for i in range(400, 600)]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(rows), 64, 2), 64, QUICK_SEARCH
    ).cache()
    pieces = sorted(packed_df.collect(), key=lambda piece: (piece.doc_id, piece.piece))
    assert (
        assert_gapless(pieces, 64)
        <= 1.01 * sum(piece.length for piece in pieces) / 64 + 1
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {i: [*tokenizer.encode(text).ids, 2] for i, text in rows}


def test_packs_all_edge_case_rows(documents, tokenizer):
    rows = edge_case_rows()
    pieces = pack_pieces(
        tokenize_into_pieces(documents(rows), 1024, 2).drop("ids"), 1024, QUICK_SEARCH
    ).collect()
    assert_gapless(pieces, 1024)
    actual, expected = Counter(), Counter()
    for piece in pieces:
        actual[piece.doc_id] += piece.length
    for i, text in rows:
        expected[i] += len(tokenizer.encode(text or "").ids) + 1
    assert actual == expected
    assert pack_pieces(tokenize_into_pieces(documents([]), 1024, 2), 1024).count() == 0


def test_document_at_exact_capacity_is_not_split(documents):
    pieces = pack_pieces(
        tokenize_into_pieces(documents([(1, "one two three")]), 4, 2), 4
    ).collect()
    assert [
        (piece.piece, piece.start, piece.length, piece.offset) for piece in pieces
    ] == [(0, 0, 4, 0)]


def test_breaks_ties_by_id_regardless_of_row_order_and_partitioning(frame):
    pieces = [(i, 5 if i % 3 == 0 else 1 + i % 15) for i in range(300)]

    def pack_rows(rows, num_partitions):
        df = frame(rows, "doc_id long, length long").repartition(num_partitions)
        return sorted(pack_pieces(df, 16, QUICK_SEARCH).collect())

    placements = pack_rows(pieces, 1)
    assert placements == pack_rows(pieces[::-1], 5)
    tied_positions = [
        (piece.sequence_id, piece.offset) for piece in placements if piece.length == 5
    ]
    assert tied_positions == sorted(tied_positions) and assert_gapless(placements, 16)


def brute_force_min_bins(lengths, capacity, bin_loads=()):
    """Return the minimum number of bins by trying every bin for every piece."""
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidate_bins = {
        load: n for n, load in enumerate((*bin_loads, 0)) if load + first <= capacity
    }
    return min(
        brute_force_min_bins(
            rest, capacity, (*bin_loads[:n], load + first, *bin_loads[n + 1 :])
        )
        for load, n in candidate_bins.items()
    )


def test_genetic_search_finds_optimum_when_best_fit_does_not():
    rng, num_improved = random.Random(3), 0
    for _ in range(150):
        lengths = [rng.randint(5, 16) for _ in range(8)]
        best, *_ = evolve(
            initialize_population(Counter(lengths), 30, 8, rng), 30, 8, 120, rng
        )
        assert packing_cost(best)[0] == brute_force_min_bins(lengths, 30)
        num_improved += (
            packing_cost(best)[0] < packing_cost(best_fit({}, Counter(lengths), 30))[0]
        )
    assert num_improved
