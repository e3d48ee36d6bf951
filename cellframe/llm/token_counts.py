"""Exact token counts for every prefix of every text, computed by dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair, encoded on its own, yields the same two
tokens. So of the tokens ending at a given position, exactly one can follow the last token of the preceding prefix,
and the count at that position is that prefix's count plus one. With the table of counts, truncation and budget
queries need no further encoding. Counts are not monotonic: one more character can merge several tokens into one.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.llm.tasks import (
    lengths_to_offsets,
    to_struct_array,
    text_bytes,
    apply_text_udf,
    sanitize_text,
)
from cellframe.llm.tokens import ChunkTable, load_tokenizer, read_tokenizer

PAIR_CACHE_SIZE = 500_000
# Contractions that the pre-tokenizer keeps in one piece with their apostrophe, but only when both letters are present.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def count_tokens(
    documents: DataFrame, budget: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` for each row.

    ``fitting_chars`` is the length of the longest prefix with at most ``budget`` tokens. A special token that appears
    in a text counts as one token. Null text is treated as empty and has no tokens, and long texts are never truncated.
    Duplicate rows and rows with a null id are counted like any other. Empty input gives an empty result.
    """
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    definition = read_tokenizer(tokenizer_path)

    def compute_token_stats(texts: pa.Array) -> pa.Array:
        tables = _build_prefix_tables(definition, texts)
        fitting_chars = [
            len(table) - 1 - int(np.argmax(table[::-1] <= budget)) for table in tables
        ]
        return to_struct_array(
            n_tokens=[int(table[-1]) for table in tables], fitting_chars=fitting_chars
        )

    token_stats = apply_text_udf(
        documents.sparkSession, compute_token_stats, "n_tokens long, fitting_chars long"
    )
    return documents.select(
        "doc_id",
        F.octet_length(sanitize_text()).alias("n_bytes"),
        token_stats.alias("found"),
    ).select(
        "doc_id",
        F.col("n_bytes").cast("long"),
        "found.n_tokens",
        (F.col("found.n_tokens") > budget).alias("over_limit"),
        "found.fitting_chars",
    )


def prefix_token_counts(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``prefix_tokens``, whose 0-based element ``i`` is the token count of the first ``i`` characters.

    Store the result to query it later with ``tokens_in_prefix`` and ``longest_prefix_within``. Null or empty text
    gives ``[0]``.
    """
    definition = read_tokenizer(tokenizer_path)

    def compute_prefix_counts(texts: pa.Array) -> pa.Array:
        return pa.array(_build_prefix_tables(definition, texts), pa.list_(pa.int32()))

    prefix_counts = apply_text_udf(
        documents.sparkSession, compute_prefix_counts, "array<int>"
    )
    return documents.select("doc_id", prefix_counts.alias("prefix_tokens"))


def tokens_in_prefix(prefix_counts: Column, num_chars: Column) -> Column:
    """Return the token count of the first ``num_chars`` characters, or of the whole text if it is shorter."""
    return F.get(prefix_counts, F.least(num_chars, F.size(prefix_counts) - 1))


def longest_prefix_within(prefix_counts: Column, budget: Column) -> Column:
    """Return the length in characters of the longest prefix that fits the token budget."""
    return F.array_max(
        F.transform(
            prefix_counts,
            lambda num_tokens, num_chars: F.when(num_tokens <= budget, num_chars),
        )
    )


def _build_prefix_tables(definition: str, texts: pa.Array) -> list[np.ndarray]:
    deltas, offsets = _build_count_delta_table(definition).numbers(texts)
    cumulative_counts = lengths_to_offsets(deltas)
    is_char_start = np.append(text_bytes(texts)[0] & 0xC0 != 0x80, True)
    return [
        (
            cumulative_counts[start : end + 1][is_char_start[start : end + 1]]
            - cumulative_counts[start]
        ).astype(np.int32)
        for start, end in zip(offsets[:-1], offsets[1:])
    ]


@lru_cache(maxsize=1)
def _build_count_delta_table(definition: str) -> ChunkTable:
    """Build a ``ChunkTable`` that gives the change in token count at each byte of a text."""
    counter = _PrefixCounter(definition)

    def compute_deltas(chunks: list[str]) -> list[bytes]:
        return [
            array("i", map(sub, counts[1:], counts)).tobytes()
            for counts in map(counter.counts, chunks)
        ]

    return ChunkTable(compute_deltas)


class _PrefixCounter:
    """Counts tokens for each byte prefix of a chunk, including the empty one. Exact at character boundaries."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        self._model = tokenizer.model
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._token_ends = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._token_ends.add_word(token, token)
        self._token_ends.make_automaton()
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def counts(self, chunk: str) -> list[int]:
        counts, start = [0], 0
        for match in self._special.finditer(chunk):
            match_offset = len(counts) - 1 + len(chunk[start : match.start()].encode())
            # A special token is tokenized as ordinary text until the prefix includes its last character.
            self._add_ordinary(chunk[start : match.end()], counts)
            counts[-1], start = counts[match_offset] + 1, match.end()
        self._add_ordinary(chunk[start:], counts)
        return counts

    def _add_ordinary(self, text: str, counts: list[int]) -> None:
        prev_whitespace = ""
        count_before_whitespace = 0
        overrides = {}
        for piece, (start, end) in self._pieces(text):
            piece_offset = len(counts)
            self._add_piece(piece, counts)
            if piece in _LONG_CONTRACTIONS:
                overrides[piece_offset + 1] = counts[piece_offset - 1] + 2
            if prev_whitespace and _is_whitespace(text[start]):
                # The pre-tokenizer splits off the last character of a whitespace run only when non-whitespace follows.
                char_width = len(text[start].encode())
                unsplit_counts = [count_before_whitespace]
                self._add_piece(prev_whitespace + piece[:char_width], unsplit_counts)
                overrides[piece_offset + char_width - 1] = unsplit_counts[-1]
            prev_whitespace = piece if _is_whitespace(text[start:end]) else ""
            count_before_whitespace = counts[piece_offset - 1]
        for position, count in overrides.items():
            counts[position] = count

    def _add_piece(self, piece: str, counts: list[int]) -> None:
        """Extend ``counts`` by applying the recurrence to a piece in byte-level form (one character per byte)."""
        base = len(counts) - 1
        last_tokens = [""]
        may_follow = self._may_follow
        for end, token in self._token_ends.iter(piece):
            if end + 1 == len(last_tokens):
                start = end + 1 - len(token)
                if may_follow(last_tokens[start], token):
                    last_tokens.append(token)
                    counts.append(counts[base + start] + 1)

    def _stay_apart(self, first: str, second: str) -> bool:
        encoded = [token.value for token in self._model.tokenize(first + second)]
        return encoded == ([first, second] if first else [second])


def _is_whitespace(text: str) -> bool:
    """Check for Unicode whitespace, excluding the four ASCII separators that ``str.isspace`` also accepts."""
    return text.isspace() and not any(
        separator in text for separator in "\x1c\x1d\x1e\x1f"
    )
