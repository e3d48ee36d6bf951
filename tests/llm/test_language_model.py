from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from cellframe.llm import language_model
from cellframe.llm.language_model import score_texts
from tests.llm.samples import (
    lower_ascii,
    edge_case_rows,
    random_words,
    tokenize_on_whitespace,
)


def bits_with_context(text, depth):
    """Yield (prefix, context, bit) for each bit of the text and its end marker.

    The prefix holds the earlier bits of the current byte. The context holds the
    previous `depth` bytes, most recent first.
    """
    padded = b"\xff" * depth + lower_ascii(text).encode() + b"\xff"
    for position in range(depth, len(padded)):
        bits = f"{padded[position]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], padded[position - depth : position][::-1], int(
                bits[bit_index]
            )


def weighted_log10(train_texts, text, depth):
    """Compute the text's log10 probability from the definition of context tree weighting.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        sample for doc in train_texts for sample in bits_with_context(doc, depth)
    ):
        for length in range(depth + 1):
            counts[prefix, context[:length]][bit] += 1
            children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def log_prob(prefix, node, path=None, bit=None):
        zeros, ones = (
            count + (bit == value) for value, count in enumerate(counts[prefix, node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return log_kt
        on_path = set() if path is None else {path[: len(node) + 1]}
        log_split = sum(
            log_prob(prefix, child) for child in children[prefix, node] - on_path
        )
        log_split += sum(log_prob(prefix, child, path, bit) for child in on_path)
        return (
            max(log_kt, log_split)
            + math.log1p(math.exp(-abs(log_kt - log_split)))
            - math.log(2)
        )

    log_ratios = (
        log_prob(p, b"", context, bit) - log_prob(p, b"")
        for p, context, bit in bits_with_context(text, depth)
    )
    return sum(log_ratios) / math.log(10)


def reference_baseline(train_texts, text):
    counts = Counter(
        token for doc in train_texts for token in [*tokenize_on_whitespace(doc), None]
    )
    tokens = [*tokenize_on_whitespace(text), None]
    total = counts.total() + 0.1 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
    return (
        len(tokens),
        sum(counts[token] > 0 for token in tokens),
        counts.total(),
        score,
    )


@pytest.mark.parametrize("depth", [0, 3])
def test_scores_match_reference_implementation(documents, depth):
    rng = random.Random(7)
    rows = [
        (i, " ".join(rng.choices(["The", "cat", "café", "a\n", "then"], k=i)))
        for i in range(10, 30)
    ]
    rows += [*edge_case_rows(long_words=20), (40, "Unseen ☃ bytes")]
    train_texts = [text for i, text in rows if i is not None and i % 10]
    scored = score_texts(documents(rows), F.col("doc_id") % 10 == 0, depth).collect()
    assert Counter(row.doc_id for row in scored) == Counter(i for i, _ in rows)
    for row in scored:
        text = dict(rows)[row.doc_id]
        assert row.held_out == (not row.doc_id or row.doc_id % 10 == 0)
        assert row[2:7] == pytest.approx(
            (
                *reference_baseline(train_texts, text),
                weighted_log10(train_texts, text, depth),
            ),
            rel=1e-7,
        )


def test_scores_long_texts_in_multiple_bundles_and_held_out_noise(
    documents, monkeypatch
):
    monkeypatch.setattr(language_model, "BUNDLE_BYTES", 1 << 20)
    rng = random.Random(8)
    rows = [
        (i, " ".join(random_words(rng, 450_000 if i < 3 else 50))) for i in range(1, 12)
    ] + [(20, "#$%&" * 40)]
    scored = {
        row.doc_id: row
        for row in score_texts(
            documents(rows).coalesce(1), F.col("doc_id") % 10 == 0
        ).collect()
    }
    assert scored[1][2:6] == pytest.approx(
        reference_baseline([text for i, text in rows if i % 10], rows[0][1])
    )
    assert scored[10].bits_per_byte < 2.6 and scored[20].bits_per_byte > 8


def test_scoring_parallelism_depends_on_bundles_not_shuffle_partitions(spark):
    texts_df = spark.range(11, numPartitions=11).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )
    scored = (
        score_texts(texts_df, F.lit(False), depth=0)
        .select("doc_id", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert sorted(row.doc_id for row in scored) == list(range(11))
    assert len({row.task for row in scored}) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_handles_empty_training_set(documents):
    (row,) = score_texts(documents([(1, "a b")]), F.lit(True), depth=1).collect()
    assert (
        row.n_known,
        row.train_tokens,
        row.base_score,
        row.bits_per_byte,
    ) == pytest.approx((0, 0, 0, 8))
    assert score_texts(documents([]), F.lit(False), depth=1).count() == 0
