from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellframe.llm import tokens
from cellframe.llm.token_counts import (
    _build_prefix_tables,
    count_tokens,
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from tests.llm.samples import edge_case_rows, collect_row_counts

TOKENIZER_DEFINITION = tokens.read_tokenizer()
TEXT_FRAGMENTS = [
    "'",
    "re",
    "ll",
    "s",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "é",
    "the",
    "1",
    "!",
    "<|",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=10).map(
        "".join
    ),
    min_size=1,
)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_prefix_counts_match_tokenizer(tokenizer, texts):
    for text, table in zip(
        texts, _build_prefix_tables(TOKENIZER_DEFINITION, pa.array(texts))
    ):
        assert table.tolist() == [
            len(tokenizer.encode(text[:end]).ids) for end in range(len(text) + 1)
        ]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_chunked_token_ids_match_full_text_encoding(tokenizer, texts):
    ids, offsets = tokens.token_ids(TOKENIZER_DEFINITION).numbers(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_CHUNKS", 5)
    table = tokens.ChunkTable(
        lambda chunks: [len(chunk).to_bytes(4, "little") for chunk in chunks]
    )
    for _ in range(3):
        assert table.numbers(pa.array(["a bb ccc d e f g hh"]))[0].tolist() == [
            1,
            3,
            4,
            2,
            2,
            2,
            2,
            3,
        ]


def test_caches_words_but_not_long_lines_without_spaces():
    computed_chunks = []

    def compute_lengths(chunks):
        computed_chunks.extend(chunks)
        return [len(chunk).to_bytes(4, "little") for chunk in chunks]

    table = tokens.ChunkTable(compute_lengths)
    line = "日本語" * 100
    for _ in range(2):
        assert table.numbers(pa.array(["word", line, line]))[0].tolist() == [
            4,
            300,
            300,
        ]
    assert computed_chunks == ["word", line, line]


def test_count_tokens_handles_edge_case_rows(documents, tokenizer):
    rows = [
        *edge_case_rows(),
        (6, "one two three"),
        (7, "one two three four"),
        (8, "x" * 50_000),
    ]
    counts = [len(tokenizer.encode(text or "").ids) for _, text in rows]
    expected = Counter(
        (i, len((text or "").encode()), n, n > 3) for (i, text), n in zip(rows, counts)
    )
    assert (
        collect_row_counts(
            count_tokens(documents(rows), 3),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )
    assert count_tokens(documents([]), 3).count() == 0


def test_prefix_table_supports_token_budget_lookups(documents, tokenizer):
    text = "Internationalization isn't easy"
    counts = [len(tokenizer.encode(text[:end]).ids) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    max_prefix_len = max(end for end, count in enumerate(counts) if count <= 2)
    df = documents([(1, text), (2, None)])
    prefix_col = F.col("prefix_tokens")
    result_df = prefix_token_counts(df).select(
        "doc_id",
        longest_prefix_within(prefix_col, F.lit(2)),
        *(tokens_in_prefix(prefix_col, F.lit(n)) for n in (7, 99)),
    )
    assert sorted(result_df.collect()) == [
        (1, max_prefix_len, counts[7], counts[-1]),
        (2, 0, 0, 0),
    ]
    assert collect_row_counts(
        count_tokens(df, 2), "doc_id", "fitting_chars"
    ) == Counter([(1, max_prefix_len), (2, 0)])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
