"""Convert raw documents into training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Null and empty texts
are treated as clean and never as duplicates, so they are retained and tokenize to just the EOS token. Texts are never
truncated, and an empty input table produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.llm.bottom_k import SimilarityThreshold
from cellframe.llm.decontamination import drop_contaminated
from cellframe.llm.jobs import (
    EOS_TOKEN_ID,
    SEQUENCE_TOKENS,
    read_table,
    train_toxicity_model,
)
from cellframe.llm.memory import release_heap
from cellframe.llm.near_duplicates import drop_near_duplicates
from cellframe.llm.packing import pack_pieces, tokenize_into_pieces
from cellframe.llm.personal_data import redact_personal_data
from cellframe.llm.toxicity import drop_toxic
from cellframe.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and their ``labels``, then drop documents scoring 0.5 or higher."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity over five-word shingles, keeping one row with the lowest ID per cluster."""
    release_heap(spark)
    return drop_near_duplicates(docs, SimilarityThreshold(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item."""
    release_heap(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars``, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted_df = redact_personal_data(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence."""
    release_heap(spark)
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, SEQUENCE_TOKENS, EOS_TOKEN_ID), SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
