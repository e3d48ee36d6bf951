from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cellframe.llm import near_duplicates
from cellframe.llm.bottom_k import SimilarityThreshold
from cellframe.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.samples import (
    edge_case_rows,
    random_words,
    collect_row_counts,
    tokenize_on_whitespace,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force(rows, width):
    shingles = {}
    for i, text in rows:
        words = tokenize_on_whitespace(text)
        shingles[i] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    components = {i: {i} for i in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and components[a] is not components[b]
            and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return Counter(
        (i, len(shingles[i]), min(components[i]), i == min(components[i]))
        for i in shingles
    )


def make_edge_case_corpus(width):
    """Build a corpus of difficult deduplication cases.

    Includes clusters near the similarity threshold, a chain of overlapping texts,
    shared boilerplate, exact duplicates and very short texts.
    """
    rng, texts = random.Random(6), []

    def perturb_words(words, rate):
        return [
            f"v{rng.random()}" if rng.random() < rate / width else word
            for word in words
        ]

    for length in (6, 12, 30, 60, 70, 150, 400):
        original = random_words(rng, length)
        texts += [perturb_words(original, rng.uniform(0, 0.25)) for _ in range(30)]
    chain = random_words(rng, 200)
    boilerplate = random_words(rng, 90)
    texts += [chain[start : start + 100] for start in range(0, 100, 7)]
    texts += [boilerplate + random_words(rng, rng.randrange(5, 60)) for _ in range(80)]
    texts += [texts[100]] * 100 + [
        random_words(rng, rng.randrange(8), 2) for _ in range(60)
    ]
    rng.shuffle(texts)
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize(("width", "few_probes"), [(2, 0), (5, 12)])
def test_components_match_brute_force(documents, monkeypatch, width, few_probes):
    monkeypatch.setattr(near_duplicates, "FEW_PROBES", few_probes)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BLOCK", 3000)
    rows = make_edge_case_corpus(width)
    assert collect_row_counts(
        find_near_duplicates(documents(rows), SimilarityThreshold(width)), *COLUMNS
    ) == brute_force(rows, width)


def test_comparisons_scale_linearly_with_templated_pages(documents, monkeypatch):
    rng = random.Random(7)
    original_tiles = near_duplicates._tiles
    pair_counts = Counter()
    template = random_words(rng, 160)

    def spy_on_tiles(members, threshold):
        anchors = (
            members.rows.groupBy("anchor")
            .agg(F.count_if("is_probe") * F.count("*"))
            .collect()
        )
        pair_counts[num_pages] += sum(num_pairs for _, num_pairs in anchors)
        return original_tiles(members, threshold)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    for num_pages in (400, 800):
        rows = [
            (i, " ".join(template + random_words(rng, 30))) for i in range(num_pages)
        ]
        result_df = find_near_duplicates(
            documents([*rows, (num_pages, rows[-1][1] + " more")]),
            SimilarityThreshold(2),
        )
        assert collect_row_counts(
            result_df.filter("NOT kept"), "doc_id", "component_id"
        ) == {(num_pages, num_pages - 1): 1}
    assert pair_counts[800] <= 2.2 * pair_counts[400] and pair_counts[800] <= 3 * 800


def test_matches_at_similarity_threshold_but_not_below(documents, either_size):
    words = [f"w{i}" for i in range(101)]
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:81]).upper()),
        (3, " ".join(words[21:])),
        (4, "É"),
        (5, "é"),
    ]
    actual = collect_row_counts(
        find_near_duplicates(documents(rows), SimilarityThreshold(2)),
        "doc_id",
        "component_id",
    )
    assert actual == Counter([(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)])


def test_handles_edge_case_rows(documents):
    rows = edge_case_rows()
    corpus_df = documents(
        [*rows, (6, rows[3][1] + " more"), (7, ""), (None, "No id here.")]
    )
    actual = collect_row_counts(
        find_near_duplicates(corpus_df), "doc_id", "component_id", "kept", "n_rows"
    )
    single_rows = [(i, i, True, 1) for i in (1, 2, 3, 4, 7, None, None)]
    assert actual == Counter([*single_rows, (5, 5, True, 2), (6, 4, False, 1)])
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (i,) for i in (1, 2, 3, 4, 5, 7, None, None)
    )


def test_handles_empty_input(documents):
    assert find_near_duplicates(documents([])).count() == 0


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        SimilarityThreshold(sketch_size=8)
