"""Token alignment between two tokenizers on the same texts, as needed for cross-tokenizer distillation.

Wherever both tokenizers start a token at the same space, they are guaranteed to share a token boundary. These anchors
split a document into windows of roughly one word. A window's alignment depends only on its token ids, so it is
computed once per distinct pair of id tuples and cached.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellframe.llm.tasks import (
    block_slices,
    lengths_to_offsets,
    distribute_package,
    segment_sums,
    text_bytes,
    sanitize_text,
)
from cellframe.llm.tokenizer_pair import (
    TokenizerPair,
    Tokens,
    encode_id_pairs,
    read_piece_model,
    decode_id_pairs,
)
from cellframe.llm.tokens import read_tokenizer
from cellframe.scratch import Materialized, materialize

REMEMBERED_BYTES = 24 << 20
# Maximum number of id pairs to broadcast, most frequent first. Each takes about 64 bytes.
BROADCAST_PAIRS = 1_000_000
_ID_BITS = 20
_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def align_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the alignment of a byte-level BPE tokenizer (A) with a SentencePiece model (B).

    Both encode the text with a leading space, treating special tokens as plain text, into ``n_a`` and ``n_b``
    tokens. Their shared token boundaries split the tokens into ``n_groups`` groups, and ``groups`` lists the
    ids as ``a1,a2|b1;a3|b2,b3``. Each A token is linked to every B token in its group, giving ``n_links`` links.
    ``pairs`` holds the distinct linked id pairs, packed as ``a * 2**20 + b``, and ``times`` the link count of each.

    A text yields no tokens if it is null or empty, or if either tokenizer does not round-trip it byte for byte. Texts
    are never truncated, duplicate rows and rows with a null id each produce an output row, and an empty input gives
    an empty result.
    """
    tokenizer_files = read_tokenizer(tokenizer_path), read_piece_model(piece_path)
    distribute_package(documents.sparkSession)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in block_slices(batch["text"])
        ):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    **_get_cached_aligner(*tokenizer_files).align(block["text"]),
                }
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(align_batches, f"doc_id long, {_ALIGNED}")


def group_ids(groups: Column | str = "groups") -> Column:
    """Parse the ``groups`` column of ``align_tokens`` into an array of structs with id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        a, b = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(a.alias("a"), b.alias("b"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the rows containing each linked (``a_id``, ``b_id``) pair as ``documents``. ``is_best`` flags the most
    frequent pair for each ``a_id``, including ties. The best pairs map one vocabulary to the other.
    """
    b_id = F.col("pair").bitwiseAND((1 << _ID_BITS) - 1).alias("b_id")
    return _count_pairs(aligned_df).select(
        F.shiftright("pair", _ID_BITS).alias("a_id"), b_id, "documents", "is_best"
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` in the output of ``align_tokens`` with ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair ``count_links`` flags as best over the whole input, and ``count_sum``
    sums ``documents`` over the row's links. Both are 0 for a row without tokens.
    """
    indexed_df = materialize(
        aligned_df.withColumn("_row", F.monotonically_increasing_id())
    ).rows
    links_df = indexed_df.select(
        "_row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times")
    )
    totals_df = (
        _join_pair_counts(links_df, materialize(_count_pairs(indexed_df)))
        .groupBy("_row")
        .agg(
            F.expr("sum(IF(is_best, times, 0)) AS n_best"),
            F.expr("sum(times * documents) AS count_sum"),
        )
    )
    scored_df = indexed_df.drop("pairs", "times", "n_best", "count_sum").join(
        totals_df.hint("shuffle_hash"), "_row", "left"
    )
    return scored_df.fillna(0, ["n_best", "count_sum"]).drop("_row")


def _count_pairs(aligned_df: DataFrame) -> DataFrame:
    counts_df = (
        aligned_df.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("documents"))
    )
    # Each window partition is bounded by the size of the other vocabulary.
    max_count = F.max("documents").over(
        Window.partitionBy(F.shiftright("pair", _ID_BITS))
    )
    return counts_df.withColumn("is_best", F.col("documents") == max_count)


def _join_pair_counts(links_df: DataFrame, pair_counts: Materialized) -> DataFrame:
    """Join links to pair counts. Frequent pairs are broadcast, so only rare pairs, never hot keys, are shuffled."""
    count_bucket = F.floor(F.log2("documents"))
    max_rare_bucket = None
    broadcast_budget = BROADCAST_PAIRS
    for bucket, num_pairs in sorted(
        pair_counts.rows.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (broadcast_budget := broadcast_budget - num_pairs) < 0:
            max_rare_bucket = bucket
            break
    if max_rare_bucket is None:
        return links_df.join(F.broadcast(pair_counts.rows), "pair")
    frequent_df = F.broadcast(pair_counts.rows.filter(count_bucket > max_rare_bucket))
    rare_links_df = links_df.join(frequent_df, "pair", "left_anti").join(
        pair_counts.rows.filter(count_bucket <= max_rare_bucket), "pair"
    )
    return links_df.join(frequent_df, "pair").unionByName(rare_links_df)


class Aligner:
    """Aligns blocks of texts, caching up to ``REMEMBERED_BYTES`` of window alignments across blocks."""

    def __init__(self, tokenizers: TokenizerPair):
        if max(len(tokenizers.a.widths), len(tokenizers.b.widths)) > 1 << _ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << _ID_BITS} entries")
        self.tokenizers = tokenizers
        self._keys = pa.array([], pa.binary())
        self._alignments = self.align_windows(self._keys)

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        a, b = self.tokenizers.encode(texts)
        a_windows, b_windows = self._cut_at_anchors(a, b)
        windows = self._look_up(encode_id_pairs(a_windows, b_windows))
        window_bounds = a_windows.bounds.searchsorted(a.bounds)

        pair_bounds = lengths_to_offsets(windows["pairs"].value_lengths().to_numpy())[
            window_bounds
        ]
        pairs, counts = (
            windows[name].flatten().to_numpy() for name in ("pairs", "times")
        )
        pairs, counts, bounds = _sum_weights_by_segment(pairs, counts, pair_bounds)
        return {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": segment_sums(windows["n_groups"].to_numpy(), window_bounds),
            "n_links": segment_sums(counts, bounds),
            "groups": pc.binary_join(
                _to_list_array(window_bounds, windows["groups"]), ";"
            ),
            "pairs": _to_list_array(bounds, pairs),
            "times": _to_list_array(bounds, counts),
        }

    def align_windows(self, keys: pa.Array) -> pa.RecordBatch:
        """Compute ``groups``, ``n_groups``, ``pairs`` and ``times`` for each encoded pair of id tuples."""
        key_bytes, key_offsets = text_bytes(keys)
        a, b = decode_id_pairs(key_bytes.view(np.int32), key_offsets // 4)
        _, a_splits, b_splits = np.intersect1d(
            *self._offsets(a, b), assume_unique=True, return_indices=True
        )
        group_bounds = a_splits.searchsorted(a.bounds)
        sides = ((a.ids, a_splits), (b.ids, b_splits))
        id_strings = (
            pc.binary_join(_to_list_array(splits, pa.array(ids).cast(pa.string())), ",")
            for ids, splits in sides
        )

        # Aggregate duplicate ids within each group, so a long run of one character does not blow up the cross product.
        (a_ids, a_counts, a_bounds), (b_ids, b_counts, b_bounds) = (
            _sum_weights_by_segment(ids, np.ones(len(ids), np.int64), splits)
            for ids, splits in sides
        )
        bounds = lengths_to_offsets(np.diff(a_bounds) * np.diff(b_bounds))
        group_idx = _segment_ids(bounds)
        a_idx, b_idx = np.divmod(
            np.arange(bounds[-1]) - bounds[group_idx], np.diff(b_bounds)[group_idx]
        )
        a_idx = a_idx + a_bounds[group_idx]
        b_idx = b_idx + b_bounds[group_idx]
        return pa.record_batch(
            {
                "groups": pc.binary_join(
                    _to_list_array(
                        group_bounds, pc.binary_join_element_wise(*id_strings, "|")
                    ),
                    ";",
                ),
                "n_groups": np.diff(group_bounds),
                "pairs": _to_list_array(
                    bounds[group_bounds], a_ids[a_idx] << _ID_BITS | b_ids[b_idx]
                ),
                "times": _to_list_array(
                    bounds[group_bounds], a_counts[a_idx] * b_counts[b_idx]
                ),
            }
        )

    def _offsets(self, a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each side, the start byte offset of every token followed by the end offset of the last."""
        return lengths_to_offsets(self.tokenizers.a.widths[a.ids]), lengths_to_offsets(
            self.tokenizers.b.widths[b.ids]
        )

    def _cut_at_anchors(self, a: Tokens, b: Tokens) -> tuple[Tokens, Tokens]:
        """Split the ids into windows. The tokenizers may split runs of spaces differently, so anchors must match in both."""
        a_offsets, b_offsets = self._offsets(a, b)
        space_start_counts = np.zeros(a_offsets[-1] + 1, np.uint8)
        space_start_counts[
            a_offsets[:-1][self.tokenizers.a.begins_with_space[a.ids]]
        ] += 1
        space_start_counts[
            b_offsets[:-1][self.tokenizers.b.begins_with_space[b.ids]]
        ] += 1
        is_anchor = space_start_counts == 2
        is_anchor[a_offsets[a.bounds]] = True
        return Tokens(a.ids, np.flatnonzero(is_anchor[a_offsets])), Tokens(
            b.ids, np.flatnonzero(is_anchor[b_offsets])
        )

    def _look_up(self, keys: pa.Array) -> pa.RecordBatch:
        """Return alignments, computing cache misses. Dictionary encoding keeps first-seen order, so cached keys come first."""
        num_cached = len(self._keys)
        encoded = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        self._keys, indices = encoded.dictionary, encoded.indices[num_cached:]
        self._alignments = pa.concat_batches(
            [self._alignments, self.align_windows(self._keys[num_cached:])]
        )
        alignments = self._alignments.take(indices)
        if self._keys.nbytes + self._alignments.nbytes > REMEMBERED_BYTES:
            reused_indices = np.flatnonzero(np.bincount(encoded.indices.to_numpy()) > 1)
            self._keys, self._alignments = self._keys.take(
                reused_indices
            ), self._alignments.take(reused_indices)
        return alignments


@lru_cache(maxsize=1)
def _get_cached_aligner(definition: str, piece_model: bytes) -> Aligner:
    """Return one aligner per Python worker, so its cache is reused across tasks."""
    return Aligner(TokenizerPair(definition, piece_model))


def _sum_weights_by_segment(
    values: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids or pairs in each segment, their summed weights, and the new segment bounds."""
    keys = _segment_ids(bounds) << 2 * _ID_BITS | values
    order = np.argsort(keys)
    key_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    segments, distinct_values = np.divmod(keys[order[key_starts]], 1 << 2 * _ID_BITS)
    totals = segment_sums(weights[order], np.append(key_starts, len(keys)))
    return distinct_values, totals, segments.searchsorted(np.arange(len(bounds)))


def _segment_ids(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
