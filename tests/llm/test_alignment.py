from __future__ import annotations

import json
import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from cellframe.llm import alignment
from cellframe.llm.alignment import (
    Aligner,
    align_tokens,
    group_ids,
    count_links,
    score_links,
)
from cellframe.llm.tokenizer_pair import (
    DEFAULT_PIECE_MODEL,
    TokenizerPair,
    read_piece_model,
)
from cellframe.llm.tokens import read_tokenizer
from tests.llm.samples import edge_case_rows, random_words, collect_row_counts

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "▁",
        "　",
        "\x00",
        "\x1f",
        "\x85",
        "�",
        ";",
        "'s",
        "'",
    ),
    *(
        "a",
        "the",
        "unbelievable",
        "é",
        "é",
        "日本",
        "😀",
        "123",
        "<s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
    ),
]


@cache
def libraries():
    """Return a reference encoder for each tokenizer, mapping a full text to (token ID, bytes) pairs."""
    hf_tokenizer = Tokenizer.from_str(read_tokenizer())
    hf_tokenizer.encode_special_tokens = True
    sp_model = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL))
    )
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    remapped_bytes = iter(byte for byte in range(256) if chr(byte) not in alphabet)
    char_to_byte = {
        char: ord(char) if ord(char) < 256 else next(remapped_bytes)
        for char in alphabet
    }

    def encode_byte_level(text):
        ids = hf_tokenizer.encode(" " + text, add_special_tokens=False).ids
        return [
            (i, bytes(char_to_byte[char] for char in hf_tokenizer.id_to_token(i)))
            for i in ids
        ]

    def encode_sentencepiece(text):
        pieces = (
            (i, sp_model.id_to_piece(i).replace("▁", " "))
            for i in sp_model.encode(text)
        )
        return [
            (
                i,
                (
                    bytes([int(piece[1:-1], 16)])
                    if sp_model.is_byte(i)
                    else piece.encode()
                ),
            )
            for i, piece in pieces
        ]

    return encode_byte_level, encode_sentencepiece


def reference_groups(text):
    encodings = [encode(text) for encode in libraries()] if text else []
    if not text or any(
        b"".join(raw for _, raw in tokens) != f" {text}".encode()
        for tokens in encodings
    ):
        return []
    ends = [
        {
            end: n
            for n, end in enumerate(
                accumulate((len(raw) for _, raw in tokens), initial=0)
            )
        }
        for tokens in encodings
    ]
    return [
        tuple(
            [i for i, _ in tokens[index[start] : index[stop]]]
            for tokens, index in zip(encodings, ends)
        )
        for start, stop in pairwise(sorted(ends[0].keys() & ends[1].keys()))
    ]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def brute_force(rows):
    aligned = [(doc_id, reference_groups(text)) for doc_id, text in rows]
    links = [
        [pair for group in groups for pair in product(*group)] for _, groups in aligned
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return Counter(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *(len(groups), len(doc_links), format_groups(groups)),
            *(
                sum(counts[pair] == max_counts[pair[0]] for pair in doc_links),
                sum(counts[pair] for pair in doc_links),
            ),
        )
        for (doc_id, groups), doc_links in zip(aligned, links)
    )


@pytest.fixture(scope="module")
def aligner():
    return Aligner(TokenizerPair(read_tokenizer(), read_piece_model()))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_windowed_alignment_matches_full_text_alignment(aligner, texts):
    actual = aligner.align(pa.array(texts, pa.string()))
    assert actual["groups"].to_pylist() == [
        format_groups(reference_groups(text)) for text in texts
    ]


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 40, 0])
def test_link_scores_match_brute_force_on_edge_cases(
    documents, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    rng = random.Random(1)
    rows = edge_case_rows(long_words=40_000) + [
        (7, "not▁spelled"),
        (8, "x" * 3001 + " " * 500 + "7" * 400),
    ]
    rows += [
        (
            n,
            "".join(
                rng.choices([*EDGE_CASE_FRAGMENTS[:6], *EDGE_CASE_FRAGMENTS[7:]], k=40)
            ),
        )
        for n in range(10, 60)
    ]
    assert collect_row_counts(
        score_links(align_tokens(documents(rows)))
    ) == brute_force(rows)


def test_window_cache_avoids_recomputation_and_stays_bounded(monkeypatch):
    aligner = Aligner(TokenizerPair(read_tokenizer(), read_piece_model()))
    cache_misses = []
    align_windows = aligner.align_windows
    monkeypatch.setattr(
        aligner,
        "align_windows",
        lambda keys: cache_misses.append(len(keys)) or align_windows(keys),
    )
    aligner.align(pa.array(["to be or not to be"] * 50))
    aligner.align(pa.array(["or to be seen"]))
    assert cache_misses == [4, 1]
    monkeypatch.setattr(alignment, "REMEMBERED_BYTES", 10_000)
    for seed in range(20):
        text = " ".join(random_words(random.Random(seed), 200, 10**9))
        assert aligner.align(pa.array([text]))["groups"].to_pylist() == [
            format_groups(reference_groups(text))
        ]
    assert len(aligner._keys) < 200


def test_count_links_uses_document_frequency_and_marks_all_ties_as_best(documents):
    aligned_df = align_tokens(documents([(1, "2024 2024"), (2, "2024"), (3, "")]))
    ((a_ids, b_ids),) = reference_groups("2024")
    assert len(a_ids) == 1 and collect_row_counts(count_links(aligned_df)) == Counter(
        (a_ids[0], b, 2, True) for b in set(b_ids)
    )
    groups_by_doc = dict(aligned_df.select("doc_id", group_ids()).collect())
    assert groups_by_doc == {1: [(a_ids, b_ids)] * 2, 2: [(a_ids, b_ids)], 3: []}


def test_handles_empty_input(documents):
    assert score_links(align_tokens(documents([]))).collect() == []


def test_rejects_tokenizer_that_normalizes_text(documents, tmp_path):
    lowercase_config = json.loads(read_tokenizer()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "altering.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(documents([]), str(tmp_path / "altering.json"))
