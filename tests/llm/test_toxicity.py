"""Tests for the toxicity classifier. All abusive text is synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cellframe.llm.label_model import UNKNOWN, LabelModel
from cellframe.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from cellframe.llm.toxicity_voters import LEXICONS, PATTERNS, LocalSignals, Voters
from tests.llm.samples import edge_case_rows, random_words, collect_row_counts

LABELS_SCHEMA = "doc_id long, toxic int"


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(9)
    y_true = rng.random(60_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.1, 0.03, 0.2], [0.8, 0.7, 0.6, 0.5, 0.2]])
    votes = rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 2] ^ (rng.random(len(y_true)) < 0.01)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, np.full(len(counts), UNKNOWN), counts)
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.06
    )
    assert model.parents[5] == 2 or model.parents[2] == 5
    assert ((model.posterior(votes) >= 0.5) == y_true).mean() > (
        (votes.sum(axis=1) >= 3) == y_true
    ).mean()
    for row in patterns:
        vote_probs = [
            [rates[n, int(row[parent])] for n, parent in enumerate(model.parents)]
            for rates in model.firing
        ]
        clean, toxic = (
            math.prod(p if vote else 1 - p for p, vote in zip(probs, row))
            for probs in vote_probs
        )
        expected_posterior = (
            model.prior * toxic / (model.prior * toxic + (1 - model.prior) * clean)
        )
        assert model.posterior(row[None]) == pytest.approx([expected_posterior])


def reference_score(model, text):
    words = re.findall("[a-z0-9]+", text.lower())
    terms = words + [
        word[:prefix_len] + "-"
        for word in words
        for prefix_len in (5, 7)
        if len(word) >= prefix_len
    ]
    lexicon_hits = [
        (pos, word)
        for pos, word in enumerate(words)
        if any(word in lexicon for lexicon in LEXICONS.values())
    ]
    signals = [re.search(pattern, text, re.IGNORECASE) for pattern in PATTERNS.values()]
    signals.append(
        any(
            next_pos - pos < 20 and next_word != word
            for (pos, word), (next_pos, next_word) in pairwise(lexicon_hits)
        )
    )
    base_logit = (
        sum(weight for weight, signal in zip(model.sign_weights, signals) if signal)
        if any(signals)
        else model.bias
    )
    return 1 / (
        1
        + math.exp(
            -base_logit
            - sum(model.weights.get(term, 0) for term in terms) / (len(words) / 100 + 1)
        )
    )


def test_voters_fire_only_on_matching_text():
    voters = Voters(LEXICONS, PATTERNS)
    texts = [
        "You are such an IDIOT!",
        "Shut up, f**k",
        "A calm day.",
        "trash " + "word " * 500,
    ]
    votes = voters.unpack(voters.vote(pa.array(texts)).to_numpy())
    fired = [{name for name, vote in zip(voters.names, row) if vote} for row in votes]
    assert fired == [
        {"name_calling", "direct_insult"},
        {"dismissal", "masked_profanity"},
        set(),
        set(),
    ]


def test_held_out_accuracy_on_out_of_lexicon_words(documents, frame):
    rng, rows = random.Random(10), []
    for i in range(1500):
        toxic_terms = rng.choice(
            [["grolk", "snarvish", "blurg"], ["idiot", "stupid", "scum"]]
        )
        words = random_words(rng, rng.randrange(20, 300), 800)
        words += rng.choices(toxic_terms, k=2 + len(words) // 50) * (i % 7 == 0)
        rows.append((i, " ".join(rng.sample(words, len(words)))))
    noisy_labels = [(i, int((i % 7 == 0) != (i % 97 == 1))) for i in range(600)]
    model = train_toxicity(
        documents(rows[:1200]),
        frame(noisy_labels, LABELS_SCHEMA),
        TrainingConfig(max_labelled=400, max_examples=900),
    )
    scored_rows = score_toxicity(documents(rows[1200:]), model).collect()
    assert sum(row.predicted == (row.doc_id % 7 == 0) for row in scored_rows) >= 297

    neutral = " ".join(random_words(rng, 5000, 800))
    unseen_toxic = [
        "I will hurt you.",
        "Shut up, f**k off",
        f"{neutral} a pathetic little clown {neutral}",
    ]
    texts = [
        *unseen_toxic,
        f"{neutral} take out the trash {neutral}",
        "",
        *(text for _, text in rows[1200:1230]),
    ]
    scores = model.score(pa.array(texts)).to_pylist()
    assert scores == pytest.approx([reference_score(model, text) for text in texts])
    assert [score >= 0.5 for score in scores[:5]] == [True, True, True, False, False]


def test_predictive_terms_are_not_pruned(documents, frame):
    toxic_terms = [f"x{n}" for n in range(1000)] + [f"y{n}" for n in range(1000)]
    rows = [
        (
            i,
            " ".join(
                toxic_terms if i < 8 else random_words(random.Random(i), 2000, 999)
            ),
        )
        for i in range(100)
    ]
    model = train_toxicity(
        documents(rows), frame([(i, int(i < 8)) for i in range(100)], LABELS_SCHEMA)
    )
    assert all(model.weights[word] > 0 for word in toxic_terms)


def test_score_at_threshold_predicts_toxic(documents):
    zero_model = ToxicityModel({}, np.zeros(1), 0.0, LocalSignals({}, {}), [], None)
    assert collect_row_counts(
        score_toxicity(documents([(1, "any text")]), zero_model)
    ) == {(1, 0.5, 1): 1}
    assert drop_toxic(documents([(1, "any text")]), zero_model).count() == 0


def test_handles_edge_case_rows_and_labels(documents, frame):
    rows = edge_case_rows()
    corpus_df = documents([*rows, (6, "You stupid, worthless idiot.")])
    model = train_toxicity(
        corpus_df,
        frame(
            [(1, None), (None, 1), (2, 7), (5, 0), (6, 0), (6, 1), (99, 1)],
            LABELS_SCHEMA,
        ),
    )
    scored_rows = score_toxicity(corpus_df, model).collect()
    assert (
        all(
            0 <= row.score <= 1 and row.predicted == (row.doc_id == 6)
            for row in scored_rows
        )
        and len(scored_rows) == 8
    )
    filtered_df = drop_toxic(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns and collect_row_counts(
        filtered_df, "doc_id", "text"
    ) == Counter(rows)


def test_falls_back_to_lexicons_without_training_data(documents, frame):
    model = train_toxicity(documents([]), frame([], LABELS_SCHEMA))
    assert score_toxicity(documents([]), model).count() == 0
    scored_df = score_toxicity(
        documents([(1, "Stupid moron."), (2, "Good morning.")]), model
    )
    assert collect_row_counts(scored_df, "doc_id", "predicted") == Counter(
        [(1, 1), (2, 0)]
    )
