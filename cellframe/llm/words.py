"""Tokenize a block of texts into words, dictionary-encoded against a per-block vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cellframe.llm.tasks import lengths_to_offsets, array_from_bytes, text_bytes

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Matches non-ASCII punctuation and symbols, or captures one character of a script written without spaces.
_WIDE_SEPARATOR_OR_IDEOGRAPH = (
    r"[^\x00-\x7F\p{L}\p{N}\p{M}]|([\p{Han}\p{Hiragana}\p{Katakana}])"
)


@dataclass(frozen=True)
class Words:
    vocabulary: pa.StringArray
    ids: np.ndarray
    """The vocabulary index of every word, concatenated across texts."""
    bounds: np.ndarray
    """Offsets into ``ids``: the words of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, stable across blocks."""
        vocab_bytes = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace without normalizing the words."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return split_words(pc.ascii_lower(texts))


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
    content, offsets = text_bytes(
        pc.replace_substring_regex(texts, _WIDE_SEPARATOR_OR_IDEOGRAPH, r" \1 ")
    )
    normalized = content.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE)
    return split_words(
        pc.utf8_lower(array_from_bytes(normalized, offsets, pa.string()))
    )


def extend_ngram_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray, n: int
) -> np.ndarray:
    """Compute all n-gram hashes from the (n - 1)-gram hashes. Pass zeros as ``prefix_hashes`` when ``n`` is 1."""
    next_word_hashes = word_hashes[n - 1 :]
    mixed = (prefix_hashes[: len(next_word_hashes)] + next_word_hashes) * np.uint64(
        0x9E3779B97F4A7C15
    )
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))
