"""Tests for the quality classifier. All low-quality text is synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cellframe.llm.ftrl import Ftrl
from cellframe.llm.quality import (
    HashedNgrams,
    QualityModel,
    filter_by_quality,
    score_quality,
    train_quality,
)
from cellframe.llm.words import extend_ngram_hashes
from tests.llm.samples import edge_case_rows, collect_row_counts

LABELS_SCHEMA = "doc_id long, quality int"


def reference_features(text, bits):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    shapes = [
        re.sub(
            "[0-9]+",
            "0",
            re.sub("[A-Z]+", "A", re.sub("[a-z\x80-\U0010ffff]+", "a", w)),
        )
        for w in words
    ]
    word_hashes, shape_hashes = (
        [xxhash.xxh3_64_intdigest(w.encode()) for w in tokens]
        for tokens in (words, shapes)
    )
    shape_hashes = [
        0 if word in words[max(n - 3, 0) : n] else shape
        for n, (word, shape) in enumerate(zip(words, shape_hashes))
    ]
    features = Counter({0: 1.0})
    for namespace, hashes in enumerate((word_hashes, shape_hashes)):
        for length in (1, 2):
            counts = Counter()
            for start in range(len(hashes) - length + 1):
                ngram_hash = np.array([namespace], np.uint64)
                for token_hash in hashes[start : start + length]:
                    ngram_hash = extend_ngram_hashes(
                        ngram_hash, np.array([token_hash], np.uint64), 1
                    )
                counts[1 + (int(ngram_hash[0]) >> 64 - bits)] += 1
            features.update(
                {
                    feature: math.sqrt(count / counts.total())
                    for feature, count in counts.items()
                }
            )
    return features


def make_corpus(seed, size):
    """Generate labeled clean and junk (uppercase, markup or keyword-stuffed) documents from a per-seed vocabulary."""
    rng, rows = random.Random(seed), []
    vocabulary = [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 7)))
        for _ in range(400)
    ]
    for doc_id in range(size):
        words = rng.choices(vocabulary, k=rng.randint(20, 90))
        sentences = " ".join(
            " ".join(words[n : n + 9]).capitalize() + "."
            for n in range(0, len(words), 9)
        )
        junk_texts = [
            "!! ".join(words).upper(),
            "### ".join(words),
            " ".join(words[:2] * 30),
        ]
        rows.append(
            (doc_id, rng.choice(junk_texts), 0)
            if doc_id % 3 == 0
            else (doc_id, sentences, 1)
        )
    return rows


def train_model(documents, frame, rows, learner=Ftrl()):
    labels_df = frame([(doc_id, label) for doc_id, _, label in rows], LABELS_SCHEMA)
    return train_quality(
        documents([row[:2] for row in rows]), labels_df, learner=learner
    )


def test_scores_match_reference_on_edge_case_rows(documents):
    model = QualityModel(
        HashedNgrams(bits=8), np.random.default_rng(1).normal(size=257) / 4
    )
    rows = [
        *edge_case_rows(long_words=3_000),
        (6, "one"),
        (7, "a b a B a, b 12x3 ÉÉt!!"),
        (8, "ÉÉt!!"),
    ]
    scores_by_id = defaultdict(list)
    for doc_id, score, predicted in score_quality(documents(rows), model).collect():
        assert predicted == (score >= 0.5)
        scores_by_id[doc_id].append(score)
    for doc_id, text in rows:
        log_odds = sum(
            model.weights[feature] * value
            for feature, value in reference_features(text, 8).items()
        )
        assert scores_by_id[doc_id].pop() == pytest.approx(
            1 / (1 + math.exp(-log_odds)), abs=1e-6
        )


def test_ftrl_weights_minimize_regularized_objective():
    """Check by grid search that the weights minimize the accumulated gradient, proximal and penalty terms."""
    learner = Ftrl(l1=0.5)
    rng = np.random.default_rng(2)
    grid = np.linspace(-6, 6, 120_001)
    state = np.zeros((2, 3))
    squared_grad_sum = np.zeros(3)
    objective = np.tile(
        learner.l1 * abs(grid)
        + (learner.l2 + learner.beta / learner.alpha) * grid**2 / 2,
        (3, 1),
    )
    for _ in range(40):
        values = rng.random(3) * [1, 1, 0.01]
        weights = learner.weights(*state)
        assert weights == pytest.approx(grid[objective.argmin(axis=1)], abs=1e-4)
        target = float(values[0] > values[1])
        gradient = (1 / (1 + math.exp(-weights @ values)) - target) * values
        sigma = (
            np.sqrt(squared_grad_sum + gradient**2) - np.sqrt(squared_grad_sum)
        ) / learner.alpha
        objective += (
            gradient[:, None] * grid
            + sigma[:, None] * (grid - weights[:, None]) ** 2 / 2
        )
        squared_grad_sum += gradient**2
        learner.update(state, np.arange(3), values, target)
    assert weights[0] > weights[2] == 0 > weights[1]


@pytest.mark.parametrize(
    "learner", [Ftrl(), Ftrl(shard_bytes=15_000)], ids=["one shard", "many shards"]
)
def test_model_generalizes_to_unseen_words_and_ignores_row_order_and_duplicates(
    documents, frame, learner
):
    train_rows = make_corpus(1, 240)
    test_rows = make_corpus(2, 90)
    model = train_model(documents, frame, train_rows, learner)
    filtered_df = filter_by_quality(documents([row[:2] for row in test_rows]), model)
    assert collect_row_counts(filtered_df, "doc_id", "score") == Counter(
        (doc_id, "extra") for doc_id, _, label in test_rows if label
    )
    assert np.array_equal(
        model.weights,
        train_model(
            documents, frame, train_rows[::-1] + train_rows[:1] * 120, learner
        ).weights,
    )


def test_empty_or_unusable_labels_give_neutral_score(documents, frame):
    unusable_rows = [
        (None, "no id", 1),
        (1, "unknown", None),
        (2, "unknown", 7),
        (3, None, 0),
        (3, None, 1),
    ]
    for rows in ([], unusable_rows):
        model = train_model(documents, frame, rows)
        assert collect_row_counts(
            score_quality(documents([(1, "any text")]), model)
        ) == Counter([(1, 0.5, 1)])
    assert score_quality(documents([]), model).collect() == []


def test_training_does_not_truncate_long_text(documents, frame):
    prefix = "same " * 300_000
    rows = [
        (1, prefix + "Good end. " * 20_000, 1),
        (2, prefix + "BAD END!! " * 20_000, 0),
    ]
    good_score, bad_score = (
        train_model(documents, frame, rows)
        .score(pa.array(["Good end.", "BAD END!!"]))
        .to_pylist()
    )
    assert good_score > bad_score
