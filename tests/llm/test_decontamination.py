from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellframe.llm import decontamination
from cellframe.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    find_contamination,
    substring_edit_distance,
)
from tests.llm.samples import edge_case_rows, random_words, collect_row_counts

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(2)
    return words


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_multi_pass_search_matches_brute_force(documents, frame, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", 600)
    rng = random.Random(4)
    shared_prefix = random_words(rng, 6, 12)
    items = [
        shared_prefix * (n > 2) + random_words(rng, rng.randrange(4, 24), 12)
        for n in range(10)
    ]
    texts = [
        random_words(rng, rng.randrange(9), 12)
        + apply_random_edits(rng.choice(items), rng.randrange(8), rng)
        for _ in range(150)
    ]
    benchmark_df = frame(
        [(i, " ".join(words)) for i, words in enumerate(items)], ITEMS_SCHEMA
    )
    actual = find_contamination(
        documents([(i, " ".join(words)) for i, words in enumerate(texts)]), benchmark_df
    ).collect()
    for row in actual:
        distances = [
            (i, reference_edit_distance(item, texts[row.doc_id]))
            for i, item in enumerate(items)
        ]
        expected = [
            (i, distance, len(items[i]))
            for i, distance in distances
            if distance <= len(items[i]) // 4
        ]
        assert (row.matches, row.contaminated) == (expected, bool(expected))
    assert len(actual) == 150 and 50 < sum(row.contaminated for row in actual) < 150


def test_handles_edge_cases_formatting_and_items_split_across_documents(
    documents, frame
):
    item = "Which élan gives the old river its name in the tale?"
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "?!"),
        (None, "一二三四五六七八九"),
    ]
    benchmark_df = frame(items, ITEMS_SCHEMA)
    clean_rows = [*edge_case_rows(), (6, item[:26]), (7, item[26:])]
    reformatted = " WHICH “ÉLAN”\ngives, the old  river its name in the tale"
    contaminated_rows = [
        (8, clean_rows[3][1] + reformatted),
        (9, "〇一二三四五六七八九"),
    ]
    corpus_df = documents(clean_rows + contaminated_rows)
    actual = {
        row.doc_id: row.matches
        for row in find_contamination(corpus_df, benchmark_df).collect()
        if row.contaminated
    }
    assert actual == {8: [(1, 0, 11)], 9: [(None, 0, 9)]}
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns and collect_row_counts(
        clean_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_short_items_match_unless_below_min_words(documents, frame):
    benchmark_df = frame(
        [(1, "Who wrote the old river song?"), (2, "Zanzibar")], ITEMS_SCHEMA
    )
    corpus_df = documents(
        [(1, "who wrote the old river song"), (2, "to Zanzibar!"), (3, "the old man")]
    )
    assert dict(
        find_contamination(corpus_df, benchmark_df)
        .select("doc_id", "matches")
        .collect()
    ) == {
        1: [(1, 0, 6)],
        2: [(2, 0, 1)],
        3: [],
    }
    assert collect_row_counts(
        drop_contaminated(corpus_df, benchmark_df, MatchTolerance(min_words=2)),
        "doc_id",
    ) == {(2,): 1, (3,): 1}


@pytest.mark.parametrize("items", [100, 2000])
def test_verification_count_stays_bounded_with_shared_phrases(monkeypatch, items):
    rng = random.Random(5)
    calls = []
    original_distance = decontamination._least_distance
    texts = [
        f"which of the following {' '.join(random_words(rng, 12))} is the best answer"
        for _ in range(items + 50)
    ]
    index = decontamination._SeedIndex(
        pa.table({"item_id": range(items), "text": texts[:items]}), MatchTolerance()
    )
    monkeypatch.setattr(
        decontamination,
        "_least_distance",
        lambda *args: calls.append(1) or original_distance(*args),
    )
    actual = index.search(pa.array([" ".join(texts[items - 1 :])])).to_pylist()
    assert (
        actual == [[{"item_id": items - 1, "distance": 0, "words": 20}]]
        and len(calls) < 100
    )


def test_handles_empty_benchmark_or_corpus(documents, frame):
    assert collect_row_counts(
        find_contamination(documents([(1, "a")]), frame([], ITEMS_SCHEMA)),
        "contaminated",
    ) == {(False,): 1}
    assert (
        find_contamination(
            documents([]), frame([(1, "a b c d e f g h")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
