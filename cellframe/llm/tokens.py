"""Byte-level BPE tokenization of whole texts, cached so that each distinct word is encoded once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cellframe.llm.tasks import lengths_to_offsets, array_from_bytes, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_CHUNKS = 600_000
# Cap the cache entry size: in scripts without spaces a chunk is a whole line, which rarely repeats and would fill memory.
LARGEST_REMEMBERED = 256
_CHUNKS_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """Read a byte-level BPE tokenizer's JSON definition, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Raises ``ValueError`` if the tokenizer's tokens could span word boundaries.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    alters_merges = any(
        map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        )
    )
    has_unsupported_added_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if (
        model["type"] != "BPE"
        or not splits_words
        or alters_text
        or alters_merges
        or has_unsupported_added_tokens
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkTable:
    """Builds integer sequences for whole texts by concatenating cached per-chunk results.

    A chunk is a word with its leading whitespace. No token spans a word and the whitespace after it, so a chunk has
    the same tokens in any context. ``compute`` returns each chunk's values as packed 32-bit integers.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]]):
        self._compute = compute
        self._known: dict[str, bytes] = {}

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all texts, and each text's offsets into them."""
        data, text_offsets = text_bytes(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = array_from_bytes(data, boundaries, pa.string()).dictionary_encode()
        dictionary_values = pa.array(
            self._look_up(chunks.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        packed, chunk_offsets = text_bytes(dictionary_values.take(chunks.indices))
        return (
            packed.view(np.int32),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _look_up(self, chunks: np.ndarray) -> list[bytes]:
        cache = self._known
        if len(cache) > REMEMBERED_CHUNKS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for chunk in list(
                islice(reversed(cache), len(cache) - REMEMBERED_CHUNKS * 4 // 5)
            ):
                del cache[chunk]
        results = list(map(cache.get, chunks))
        miss_indices = [index for index, packed in enumerate(results) if packed is None]
        uncached_chunks = chunks[miss_indices].tolist()
        for index, chunk, packed in zip(
            miss_indices, uncached_chunks, self._compute(uncached_chunks)
        ):
            results[index] = packed
            if len(chunk) + len(packed) <= LARGEST_REMEMBERED:
                cache[chunk] = packed
        return results


@lru_cache(maxsize=1)
def token_ids(definition: str) -> ChunkTable:
    """Return a ``ChunkTable`` of token ids, without adding special tokens. Each worker reuses it across tasks."""
    tokenizer = load_tokenizer(definition)
    length_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    length_by_id |= {
        token_id: len(t.content.encode())
        for token_id, t in tokenizer.get_added_tokens_decoder().items()
    }
    byte_lengths = np.zeros(max(length_by_id) + 1, np.int64)
    byte_lengths[list(length_by_id)] = list(length_by_id.values())

    def encode(chunks: list[str]) -> list[bytes]:
        # Per-call overhead exceeds the cost of a word, so batch chunks wherever joining them preserves their boundary.
        batches: list[list[str]] = []
        for chunk in chunks:
            if (
                batches
                and len(batches[-1]) < _CHUNKS_PER_CALL
                and chunk[0] in " \n"
                and not batches[-1][-1][-1].isspace()
            ):
                batches[-1].append(chunk)
            else:
                batches.append([chunk])
        encoded = (
            tokenizer.encode("".join(batch), add_special_tokens=False).ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        offsets = np.searchsorted(
            lengths_to_offsets(byte_lengths[ids]),
            lengths_to_offsets([len(chunk.encode()) for chunk in chunks]),
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise((offsets * 4).tolist())]

    return ChunkTable(encode)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and newlines that follow a character which is definitely not whitespace."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    may_follow_whitespace = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    return ((current == 0x20) | (current == 0x0A)) & ~may_follow_whitespace
