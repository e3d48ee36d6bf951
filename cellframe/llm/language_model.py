"""Score texts with a byte-level context-tree model of the corpus and a unigram baseline.

Both models grow with the corpus, so neither is broadcast. The corpus is read once and split into size-bounded
bundles, each of which lists the words and byte n-grams it contains. These lists are aggregated into the training
counts, then joined with the models so that each bundle receives only the entries needed to score its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DataType

from cellframe.llm.context_tree import MAX_DEPTH, compute_gram_code_lengths
from cellframe.llm.tasks import (
    block_slices,
    distribute_package,
    segment_sums,
    text_bytes,
    sanitize_text,
)
from cellframe.llm.words import split_lowercase_words
from cellframe.scratch import materialize

BUNDLE_BYTES = 16 << 20
# Sentinel byte that marks the start and end of each text. It never occurs in valid UTF-8.
_BOUNDARY = 0xFF
# End-of-text token, chosen so that it cannot collide with a word.
_END_TOKEN = " "
_INVENTORY = pa.schema(
    {
        "bundle": pa.int64(),
        "block": pa.binary(),
        "word": pa.string(),
        "gram": pa.int64(),
        "count": pa.int64(),
    }
)
_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "bits_per_byte double"
)


def score_texts(
    documents: DataFrame, held_out: Column, depth: int = 3, smoothing: float = 0.1
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row, lowercasing ASCII letters first.

    ``score`` is the log10 probability of a text's bytes and end marker, given contexts of up to ``depth`` bytes.
    ``bits_per_byte`` expresses the same value as a code length. ``base_score`` is the unigram log10 probability of
    the text's ``n_tokens`` tokens (its words plus an end token), estimated from the ``train_tokens`` training tokens
    with additive ``smoothing``. ``n_known`` is the number of the text's tokens that occur in the training data.

    Null and empty texts consist of the end marker only, and texts are never truncated. Duplicate rows are each used
    for training and scored. A null ``held_out`` is treated as true. Without training data, every byte costs eight
    bits. An empty input returns an empty result.
    """
    if not 0 <= depth <= MAX_DEPTH or smoothing <= 0:
        raise ValueError(
            f"the depth must be from 0 to {MAX_DEPTH}, and the smoothing positive"
        )
    distribute_package(documents.sparkSession)
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    build_bundles = partial(
        _compress_and_count_ngrams, depth=depth, bundle_bytes=BUNDLE_BYTES
    )
    bundled_df = texts_df.mapInArrow(build_bundles, from_arrow_schema(_INVENTORY))
    # Each bundle has exactly one row for the end token, so counting those rows gives the number of bundles.
    materialized = materialize(
        bundled_df, bundles=F.count_if(F.col("word") == _END_TOKEN)
    )
    bundles_df = materialized.rows
    words_df, grams_df = (
        bundles_df.where(F.col(key).isNotNull()).select("bundle", key, "count")
        for key in ("word", "gram")
    )

    word_counts_df = (
        words_df.groupBy("word").agg(F.sum("count").alias("count")).where("count > 0")
    )
    vocabulary = materialize(
        word_counts_df, tokens=F.coalesce(F.sum("count"), F.lit(0))
    )
    with materialize(
        grams_df.groupBy("gram").agg(F.sum("count").alias("count"))
    ) as gram_counts:
        code_lengths = compute_gram_code_lengths(gram_counts.rows, depth)
    train_tokens = vocabulary.measures["tokens"]
    smoothed_total = train_tokens + smoothing * (vocabulary.count + 1)

    def score_bundle(blocks: pa.Table, model: pa.Table) -> pa.Table:
        word_model, gram_model = (
            model.filter(model[key].is_valid()).combine_chunks()
            for key in ("word", "gram")
        )
        gram_index = pd.Index(gram_model["gram"].to_numpy())
        gram_bits = gram_model["bits"].to_numpy()
        results = []
        for block in map(_deserialize_batch, blocks["block"]):
            tokens, ids, offsets = _tokenize(block["text"])
            counts = (
                word_model["count"]
                .take(pc.index_in(tokens, word_model["word"]))
                .fill_null(0)
                .to_numpy()
            )
            byte_grams, byte_offsets = _extract_ngrams(block["text"], depth)
            bits = segment_sums(
                gram_bits[gram_index.get_indexer(byte_grams)], byte_offsets
            )
            columns = [
                block["doc_id"],
                block["held_out"],
                np.diff(offsets),
                segment_sums((counts > 0)[ids], offsets),
            ]
            base_score = segment_sums(
                np.log10((counts + smoothing) / smoothed_total)[ids], offsets
            )
            scores = [
                np.full(len(block), train_tokens),
                base_score,
                -bits * math.log10(2),
                bits / np.diff(byte_offsets),
            ]
            results.append(pa.record_batch(columns + scores, schema))
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(results, schema)

    schema = to_arrow_schema(DataType.fromDDL(_SCORES))
    # Each join key occurs at most once per bundle, so frequent words do not skew these joins.
    bundle_models_df = (
        words_df.drop("count")
        .join(vocabulary.rows, "word")
        .unionByName(
            grams_df.drop("count").join(code_lengths.rows, "gram"),
            allowMissingColumns=True,
        )
    )
    blocks_df = bundles_df.where("block IS NOT NULL").select(
        F.col("bundle").alias("own_bundle"), "block"
    )
    # Use as many partitions as bundles so that task input does not grow with the corpus under any shuffle config.
    num_partitions = max(materialized.measures["bundles"], 1)
    grouped_models = bundle_models_df.repartition(num_partitions, "bundle").groupBy(
        "bundle"
    )
    grouped_blocks = blocks_df.repartition(num_partitions, "own_bundle").groupBy(
        "own_bundle"
    )
    return grouped_blocks.cogroup(grouped_models).applyInArrow(score_bundle, _SCORES)


def _compress_and_count_ngrams(
    batches: Iterator[pa.RecordBatch], depth: int, bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each bundle, yield a row per compressed text block and a row per word or n-gram with its training count."""

    def assign_bundle_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in block_slices(batch["text"])
        ):
            yield TaskContext.get().partitionId() << 24 | bytes_read // bundle_bytes, block
            bytes_read += block.nbytes

    def to_output_batches(bundle_id: int, table: pa.Table) -> list[pa.RecordBatch]:
        table = table.append_column("bundle", pa.repeat(bundle_id, len(table)))
        columns = [
            (
                table[f.name]
                if f.name in table.column_names
                else pa.nulls(len(table), f.type)
            )
            for f in _INVENTORY
        ]
        return pa.table(columns, _INVENTORY).to_batches(50_000)

    for bundle_id, blocks in groupby(assign_bundle_ids(), lambda pair: pair[0]):
        partial_counts: dict[str, list[pa.Table]] = {"word": [], "gram": []}
        for _, block in blocks:
            yield from to_output_batches(
                bundle_id, pa.table({"block": [_serialize_batch(block)]})
            )
            train_mask = ~block["held_out"].to_numpy(zero_copy_only=False)
            byte_grams, byte_offsets = _extract_ngrams(block["text"], depth)
            gram_ids, distinct_grams = pd.factorize(byte_grams)
            encodings = {
                "word": _tokenize(block["text"]),
                "gram": (distinct_grams, gram_ids, byte_offsets),
            }
            for key, (distinct, ids, offsets) in encodings.items():
                counts = np.bincount(
                    ids[np.repeat(train_mask, np.diff(offsets))],
                    minlength=len(distinct),
                )
                partial_counts[key].append(pa.table({key: distinct, "count": counts}))
        for key, tables in partial_counts.items():
            totals = (
                pa.concat_tables(tables)
                .group_by(key, use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from to_output_batches(
                bundle_id, totals.rename_columns({"count_sum": "count"})
            )
            # Python workers are reused across tasks, and Arrow would otherwise retain the largest bundle's memory.
            pa.default_memory_pool().release_unused()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the vocabulary index of each token, and the token offsets of each text."""
    words = split_lowercase_words(texts)
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])])
    ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    return vocabulary, ids, words.bounds + np.arange(len(words.bounds))


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte and end marker packed with its preceding context, and the n-gram offsets of each text."""
    content, offsets = text_bytes(pc.ascii_lower(texts))
    symbols = np.insert(content, offsets[1:], _BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    grams, lagged = symbols.astype(np.int64), symbols
    for lag in range(1, depth + 1):
        lagged = np.roll(lagged, 1)
        lagged[offsets[:-1]] = _BOUNDARY
        grams |= lagged.astype(np.int64) << 8 * lag
    return grams, offsets


def _serialize_batch(block: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
        stream.write_batch(block)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
