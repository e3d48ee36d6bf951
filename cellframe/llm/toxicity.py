"""A toxicity classifier trained by weak supervision (Ratner et al., "Data Programming", 2016).

1. Lexicon and regex voters (labelling functions) vote on every training text. Additional lexicons are mined from the
   labelled texts to cover languages that the built-in ones do not.
2. A label model estimates the voters' accuracies and correlations from the votes on all training texts.
3. A linear classifier over words, stems, patterns and abusive passages is trained on the label model's posteriors.
   Only this classifier is used for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.llm.label_model import UNKNOWN, LabelModel, sigmoid
from cellframe.llm.tasks import (
    block_slices,
    distribute_package,
    to_struct_array,
    apply_text_udf,
    sanitize_text,
)
from cellframe.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    STEM_MARK,
    LocalSignals,
    Terms,
    Voters,
)
from cellframe.operators.skew import join_unique
from cellframe.scratch import Materialized, materialize

# Limits the number of distinct vote patterns, and therefore the size of the label model's training data.
MAX_VOTERS = 18
# Lexicon name -> (uses stems, minimum G statistic, minimum fraction of toxic texts).
_MINED_LEXICON_SPECS = {
    "sure_words": (False, 24, 0.8),
    "likely_words": (False, 12, 0.6),
    "sure_stems": (True, 24, 0.8),
    "likely_stems": (True, 12, 0.6),
}
_FEATURE_EVIDENCE, _FEATURE_SHARE = 8, 0.4
_PRIOR_WORDS = 100
_TRUSTED_WEIGHT = 3.0
_EXPECTED_SIGN = 1.5
_EXPECTED_BIAS = -3.0
_PENALTY, _STEPS, _STEP_SIZE = 0.05, 400, 0.1


@dataclass(frozen=True)
class TrainingConfig:
    max_labelled: int = 20_000
    """Maximum number of labelled texts used to mine lexicons, sampled by a hash of their ids."""
    max_examples: int = 30_000
    """Maximum number of soft-labelled texts used to fit the classifier, sampled the same way."""
    lexicons: Mapping[str, Sequence[str]] = field(default_factory=lambda: LEXICONS)
    patterns: Mapping[str, str] = field(default_factory=lambda: PATTERNS)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier. A text's log-odds are the sum of its term ``weights`` divided by
    ``1 + word_count / 100``, plus the ``sign_weights`` of its local signals, or the ``bias`` if it has none.
    """

    weights: dict[str, float]
    sign_weights: np.ndarray
    bias: float
    signs: LocalSignals
    voters: list[str]
    label_model: LabelModel

    def score(self, texts: pa.Array) -> pa.Array:
        terms = Terms.of(texts)
        text_ids, term_ids = terms.occurrences(
            pa.array(list(self.weights), pa.string())
        )
        weight_sums = np.bincount(
            text_ids, np.fromiter(self.weights.values(), float)[term_ids], len(texts)
        )
        signal_matrix = self.signs.shown(texts, terms.words)
        base_logits = np.where(
            signal_matrix.any(axis=1), signal_matrix @ self.sign_weights, self.bias
        )
        return pa.array(
            sigmoid(base_logits + weight_sums * _term_occurrence_weight(terms))
        )


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model from documents and ``labels`` (``doc_id``, ``toxic``), which may be partial or empty.

    Labels other than 0 or 1 are treated as unknown, and conflicting labels resolve to toxic. Rows with a null id are
    excluded, and duplicate rows each contribute a vote. Without training texts, the model uses only the configured
    lexicons and patterns. Every term with enough evidence in the samples becomes a feature.
    """
    if (
        len(config.lexicons) + len(config.patterns) + len(_MINED_LEXICON_SPECS)
        > MAX_VOTERS
    ):
        raise ValueError(
            f"there may be at most {MAX_VOTERS} voters; merge some lexicons or patterns"
        )
    spark = documents.sparkSession
    distribute_package(spark)
    texts = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", sanitize_text().alias("text")
    )
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    with materialize(
        valid_labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("int")).alias("label")
        )
    ) as doc_labels:
        label_sample = _sample_by_hash(doc_labels, config.max_labelled).selectExpr(
            "doc_id", "DOUBLE(label) AS target"
        )
        with materialize(label_sample) as sampled:
            term_stats = _find_discriminative_terms(_join_texts(sampled, texts))
        voters = Voters(
            {**config.lexicons, **_build_mined_lexicons(term_stats)}, config.patterns
        )
        votes_df = texts.select(
            "doc_id", apply_text_udf(spark, voters.vote, "long").alias("votes")
        )
        with materialize(votes_df) as votes:
            labelled_votes = materialize(
                join_unique(
                    votes.rows, doc_labels.rows, ["doc_id"], "left", doc_labels.size
                ).fillna(UNKNOWN)
            )

    with labelled_votes:
        vote_counts = (
            labelled_votes.rows.groupBy("votes", "label")
            .count()
            .orderBy("votes", "label")
            .toArrow()
        )
        bitmasks, gold_labels, counts = (
            column.to_numpy() for column in vote_counts.columns
        )
        label_model = LabelModel.fit(voters.unpack(bitmasks), gold_labels, counts)
        sample = _sample_by_hash(labelled_votes, config.max_examples).toArrow()
    gold_labels = sample["label"].to_numpy()
    posteriors = label_model.posterior(voters.unpack(sample["votes"].to_numpy()))
    targets = pa.table(
        {
            "doc_id": sample["doc_id"],
            "target": np.where(gold_labels == UNKNOWN, posteriors, gold_labels),
        }
    )
    deduped_targets = (
        spark.createDataFrame(targets)
        .groupBy("doc_id")
        .agg(F.max("target").alias("target"))
    )
    with materialize(deduped_targets) as sampled, materialize(
        _join_texts(sampled, texts)
    ) as examples:
        extra_terms = _find_discriminative_terms(examples.rows)["term"].to_pylist()
        signals = LocalSignals(config.lexicons, config.patterns)
        coefficients = _fit_classifier(
            examples.rows, voters, extra_terms, signals, len(config.lexicons)
        )
    return ToxicityModel(*coefficients, signals, voters.names, label_model)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 that depends only on the text, and ``predicted`` for each row.

    A score of 0.5 or more predicts 1. Null or empty texts are scored from the bias alone, and long texts are never
    truncated. Duplicate rows and rows with a null id are scored normally. Empty input returns no rows.
    """
    scored = documents.select("doc_id", _score_column(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_toxicity`` predicts as non-toxic, preserving all columns."""
    return documents.filter(_score_column(documents, model) < 0.5)


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(documents.sparkSession, model.score, "double")


def _term_occurrence_weight(terms: Terms) -> np.ndarray:
    """Return each text's length normalization factor, smoothed so that one word cannot dominate a very short text."""
    return _PRIOR_WORDS / (terms.words.lengths + _PRIOR_WORDS)


def _sample_by_hash(source: Materialized, max_rows: int) -> DataFrame:
    """Return the rows with the smallest id hashes. The pre-filter only avoids sending every task's top N to one node."""
    unit_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    return (
        source.rows.filter(unit_hash <= (2 * max_rows + 100) / max(source.count, 1))
        .orderBy(unit_hash, *source.rows.columns)
        .limit(max_rows)
    )


def _join_texts(sampled: Materialized, texts: DataFrame) -> DataFrame:
    """Join each sampled id and its ``target`` to its text, keeping one text per id."""
    joined = join_unique(texts, sampled.rows, ["doc_id"], other_size=sampled.size)
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    return (
        joined.repartition(num_partitions, "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.min("text").alias("text"))
    )


def _find_discriminative_terms(examples: DataFrame) -> pa.Table:
    """Return terms strongly associated with toxicity, with their ``evidence`` (G statistic) and toxic ``share``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in block_slices(batch["text"])
        ):
            vocabulary, text_ids, term_ids = Terms.of(block["text"]).presence()
            text_counts, toxic_counts = (
                np.bincount(term_ids, w, len(vocabulary))
                for w in (None, block["target"].to_numpy()[text_ids])
            )
            yield pa.record_batch(
                [vocabulary, text_counts, toxic_counts.astype(float)],
                ["term", "texts", "toxic"],
            )

    partial_counts = examples.mapInArrow(
        count_terms, "term string, texts long, toxic double"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    shares_df = totals.withColumn("share", F.col("toxic") / F.col("texts"))
    with materialize(
        shares_df, base=F.try_divide(F.sum("toxic"), F.sum("texts"))
    ) as shares:
        base_rate = min(max(shares.measures["base"] or 0, 1e-6), 1 - 1e-6)
        toxic_log_ratio = F.expr(f"coalesce(toxic * ln(share / {base_rate}D), 0)")
        clean_log_ratio = F.expr(
            f"coalesce((texts - toxic) * ln((1 - share) / {1 - base_rate}D), 0)"
        )
        scored = shares.rows.select(
            "term",
            F.round(2 * (toxic_log_ratio + clean_log_ratio), 6).alias("evidence"),
            "share",
        )
        selected = scored.filter(
            (F.col("share") >= max(_FEATURE_SHARE, base_rate))
            & (F.col("evidence") >= _FEATURE_EVIDENCE)
        )
        return selected.toArrow()


def _build_mined_lexicons(term_stats: pa.Table) -> dict[str, list[str]]:
    return {
        name: [
            row["term"]
            for row in term_stats.to_pylist()
            if row["term"].endswith(STEM_MARK) == use_stems
            and row["evidence"] >= min_evidence
            and row["share"] >= min_share
        ]
        for name, (use_stems, min_evidence, min_share) in _MINED_LEXICON_SPECS.items()
    }


def _fit_classifier(
    examples: DataFrame,
    voters: Voters,
    extra_terms: list[str],
    signals: LocalSignals,
    num_trusted_lexicons: int,
) -> tuple[dict[str, float], np.ndarray, float]:
    """Fit logistic regression on soft labels. A term's weight is its own plus that of each lexicon containing it.

    Signal weights are fitted independently of the terms. In a joint fit the terms would absorb all the weight on
    short texts, leaving the signals ineffective on long texts, where terms contribute little.
    """
    vocabulary = voters.terms + sorted(set(extra_terms) - set(voters.terms))

    def extract_features(texts: pa.Array) -> pa.Array:
        terms = Terms.of(texts)
        text_ids, term_ids = terms.occurrences(pa.array(vocabulary, pa.string()))
        pair_keys, counts = np.unique(
            text_ids * len(vocabulary) + term_ids, return_counts=True
        )
        text_ids, term_ids = np.divmod(pair_keys, max(len(vocabulary), 1))
        entries = to_struct_array(
            term=term_ids, value=counts * _term_occurrence_weight(terms)[text_ids]
        )
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1)).astype(np.int32)
        return to_struct_array(
            entries=pa.ListArray.from_arrays(offsets, entries),
            bits=signals.shown(texts, terms.words) @ signal_bits,
        )

    signal_bits = 1 << np.arange(len(signals.names))
    schema = "entries array<struct<term: int, value: float>>, bits long"
    features_df = examples.select(
        "doc_id",
        "target",
        apply_text_udf(examples.sparkSession, extract_features, schema).alias("found"),
    )
    table = (
        features_df.select("doc_id", "target", "found.*").toArrow().sort_by("doc_id")
    )
    entry_lists = table["entries"].combine_chunks()
    targets = table["target"].to_numpy()
    row_ids, (term_ids, values) = entry_lists.value_parent_indices().to_numpy(), map(
        np.asarray, entry_lists.flatten().flatten()
    )
    signal_matrix = (table["bits"].to_numpy()[:, None] & signal_bits > 0).astype(float)
    membership = np.pad(
        voters.membership, ((0, 0), (0, len(vocabulary) - len(voters.terms)))
    ).astype(float)

    # Parameter layout: term weights, lexicon weights, signal weights, bias. The prior lets the configured lexicons
    # and patterns flag a text even without training data.
    sizes = len(vocabulary), len(membership), len(signals.names), 1
    prior = np.repeat([0, 0, _EXPECTED_SIGN, _EXPECTED_BIAS], sizes)
    prior[len(vocabulary) :][:num_trusted_lexicons] = _TRUSTED_WEIGHT
    theta = prior.copy()
    second_moment = np.zeros_like(prior)
    momentum = np.zeros_like(prior)
    term_weights, lexicon_weights, signal_weights, bias = np.split(
        theta, np.cumsum(sizes[:-1])
    )
    for step in range(_STEPS):
        weights = term_weights + lexicon_weights @ membership
        errors = (
            sigmoid(
                np.bincount(row_ids, weights[term_ids] * values, len(targets)) + bias
            )
            - targets
        )
        term_grad = np.bincount(term_ids, errors[row_ids] * values, len(vocabulary))
        signal_grad = (
            sigmoid(signal_matrix @ signal_weights) - targets
        ) @ signal_matrix
        gradient = np.concatenate(
            [term_grad, membership @ term_grad, signal_grad, [errors.sum()]]
        ) + _PENALTY * (theta - prior)
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        theta -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * momentum
            / (np.sqrt(second_moment) + 1e-8)
        )
    return dict(zip(vocabulary, weights.tolist())), signal_weights, bias.item()
