"""A quality classifier: logistic regression on hashed word n-grams, scored as sparse dot products.

Each word is featurized by its spelling and by its word shape, which collapses a run of capitals, other letters or
digits into one character. For example, ``Today,`` and ``BUY!!`` have the shapes ``Aa,`` and ``A!!``. A word that
repeats a recent word gets a dedicated shape. This lets signals such as all caps, markup and keyword stuffing
generalize to words not seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.llm.ftrl import Ftrl, SparseRows, probability
from cellframe.llm.tasks import (
    lengths_to_offsets,
    array_from_bytes,
    text_bytes,
    apply_text_udf,
    sanitize_text,
)
from cellframe.llm.words import Words, extend_ngram_hashes, split_words
from cellframe.operators.skew import join_unique
from cellframe.scratch import materialize

_REPEAT_NGRAM_LENGTH = 3
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
for _first, _last, _mark in (b"AZA", b"aza", b"090", b"\x80\xffa"):
    _SHAPE_OF_BYTE[_first : _last + 1] = _mark


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer for word and word-shape n-grams.

    Feature 0 is the bias term and is always 1. Each combination of feature type (spelling or shape) and n-gram length
    adds a unit vector holding the square roots of its relative n-gram frequencies.
    """

    bits: int = 18
    longest: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 24 or self.longest < 1:
            raise ValueError("bits must be from 1 to 24, and n-grams need a word")

    @property
    def width(self) -> int:
        return (1 << self.bits) + 1

    def __call__(self, texts: pa.Array) -> SparseRows:
        words = split_words(texts)
        text_indices = words.owners
        keys = [np.arange(len(texts)) * self.width]
        values = [np.ones(len(texts))]
        for seed, hashes in enumerate((words.hashes(), _shape_hashes(words))):
            ngram_hashes = np.full_like(hashes, seed)
            for length in range(1, self.longest + 1):
                ngram_hashes = extend_ngram_hashes(ngram_hashes, hashes, length)
                start_rows = text_indices[: len(ngram_hashes)]
                ngram_keys = (
                    start_rows * self.width
                    + 1
                    + (ngram_hashes >> np.uint64(64 - self.bits)).view(np.int64)
                )
                unique_keys, counts = np.unique(
                    ngram_keys[start_rows == text_indices[length - 1 :]],
                    return_counts=True,
                )
                keys.append(unique_keys)
                values.append(
                    np.sqrt(
                        counts / (words.lengths - length + 1)[unique_keys // self.width]
                    )
                )
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        rows, features = np.divmod(unique_keys, self.width)
        feature_values = np.bincount(inverse, np.concatenate(values)).astype(np.float32)
        return SparseRows(
            features.astype(np.int32),
            feature_values,
            rows.searchsorted(np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class QualityModel:
    ngrams: HashedNgrams
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(probability(self.ngrams(texts).dot(self.weights)))


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
    learner: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on every document that has a row in ``labels`` (``doc_id``, ``quality``), without sampling.

    Labels other than 0 or 1 are ignored, and an id with both labels gets a target of 0.5. Rows with a null id are
    skipped, duplicate rows count once, and null text is treated as empty. With no training data, every text scores 0.5.
    """
    grouped_labels = labels.filter(F.col("quality").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    with materialize(
        grouped_labels.agg(F.expr("avg(DISTINCT DOUBLE(quality)) AS target"))
    ) as targets:
        texts = documents.select("doc_id", sanitize_text().alias("text"))
        with materialize(
            join_unique(
                texts, targets.rows, ["doc_id"], other_size=targets.size
            ).distinct()
        ) as examples:
            return QualityModel(ngrams, learner.fit(examples, ngrams, ngrams.width))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each row. The score is in [0, 1] and depends only on the text.

    A score of exactly 0.5 predicts 1. Null or empty text is scored on the bias term alone, and long texts are never
    truncated. Duplicate rows and rows with a null id are scored like any other. Empty input gives an empty result.
    """
    scored_df = documents.select(
        "doc_id", _score_column(documents, model).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, keeping all their columns."""
    return documents.filter(_score_column(documents, model) >= min_score)


def _score_column(documents: DataFrame, model: QualityModel) -> Column:
    return apply_text_udf(documents.sparkSession, model.score, "double")


def _shape_hashes(words: Words) -> np.ndarray:
    data, offsets = text_bytes(words.vocabulary)
    shape_bytes = _SHAPE_OF_BYTE[data]
    keep_mask = (shape_bytes != np.roll(shape_bytes, 1)) | ~np.isin(
        shape_bytes, list(b"Aa0")
    )
    keep_mask[offsets[:-1]] = True
    shapes = array_from_bytes(
        shape_bytes[keep_mask], lengths_to_offsets(keep_mask)[offsets], pa.string()
    ).dictionary_encode()
    hashes = Words(
        shapes.dictionary, shapes.indices.to_numpy()[words.ids], words.bounds
    ).hashes()
    text_word_keys = words.owners * len(words.vocabulary) + words.ids
    for distance in range(1, _REPEAT_NGRAM_LENGTH + 1):
        hashes[distance:][text_word_keys[distance:] == text_word_keys[:-distance]] = 0
    return hashes
