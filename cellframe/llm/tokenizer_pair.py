"""Encode the same texts with a byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B)."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cellframe.llm.tasks import lengths_to_offsets, array_from_bytes, text_bytes
from cellframe.llm.tokens import ChunkTable, load_tokenizer

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
_CHUNKS_PER_CALL = 64
# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def read_piece_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Raises ``ValueError`` if the model does not prepend a space to the text, or if its
    pieces could span word boundaries.
    """
    model = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    ).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    entries = _piece_bytes(processor)
    adds_prefix_space = (
        b"".join(entries[token_id] for token_id in processor.encode("a")) == b" a"
    )
    if not adds_prefix_space or any(
        re.search(rb"[^\x00-\x20][ \n]", entry) for entry in entries
    ):
        raise ValueError(
            "only SentencePiece models that add a space and split at white space are supported"
        )
    return model


class Vocabulary:
    """A tokenizer's vocabulary, with each entry stored as the bytes it decodes to."""

    def __init__(self, entries: list[bytes], encode: Callable[[str], list[int]]):
        self.entries = pa.array(entries, pa.binary())
        self._encode = encode
        self.widths = pc.binary_length(self.entries).to_numpy()
        self.begins_with_space = np.array([entry.startswith(b" ") for entry in entries])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each segment of ``ids`` into its concatenated bytes."""
        data, token_offsets = text_bytes(self.entries.take(ids))
        return array_from_bytes(data, token_offsets[offsets], pa.binary())

    def encode_runs(self, batches: list[list[str]]) -> Tokens:
        """Return the tokens of each chunk.

        Per-call overhead exceeds the cost of encoding a word, so each batch of chunks is encoded in one call and then
        split by byte offset.
        """
        encoded = [self._encode("".join(batch)) for batch in batches]
        tokens = Tokens(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            lengths_to_offsets(list(map(len, encoded))),
        )
        decoded = self.decode(tokens.ids, tokens.bounds).to_pylist()
        needs_split = [
            len(batch) > 1 and batch_bytes != "".join(batch).encode()
            for batch, batch_bytes in zip(batches, decoded)
        ]
        if any(needs_split):
            retry_batches = (
                [[chunk] for chunk in batch] if split else [batch]
                for batch, split in zip(batches, needs_split)
            )
            return self.encode_runs(list(chain.from_iterable(retry_batches)))
        chunk_bytes = (
            map(str.encode, batch) if len(batch) > 1 else [batch_bytes]
            for batch, batch_bytes in zip(batches, decoded)
        )
        chunk_offsets = lengths_to_offsets(
            list(map(len, chain.from_iterable(chunk_bytes)))
        )
        return Tokens(
            tokens.ids,
            np.searchsorted(lengths_to_offsets(self.widths[tokens.ids]), chunk_offsets),
        )


@dataclass(frozen=True)
class Tokens:
    ids: np.ndarray
    bounds: np.ndarray
    """Offsets into ``ids``: text ``i`` has the ids from ``bounds[i]`` up to ``bounds[i + 1]``."""

    def only(self, keep_mask: np.ndarray) -> Tokens:
        """Return a copy in which texts not selected by ``keep_mask`` have no tokens."""
        lengths = np.diff(self.bounds)
        return Tokens(
            self.ids[np.repeat(keep_mask, lengths)],
            lengths_to_offsets(lengths * keep_mask),
        )


class TokenizerPair:
    """Encodes texts with both tokenizers.

    Neither has tokens that span a word and the whitespace after it, so each distinct word is encoded only once.
    """

    def __init__(self, definition: str, piece_model: bytes):
        self.a = _load_byte_level_vocabulary(definition)
        self.b = _load_sentencepiece_vocabulary(piece_model)
        self._chunks = ChunkTable(self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode each text with a leading space. A text gets no tokens if it is empty or fails either round trip."""
        texts = texts.cast(pa.string())
        prefixed_texts = pc.binary_join_element_wise(" ", texts, "")
        a, b = decode_id_pairs(*self._chunks.numbers(prefixed_texts))
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for vocabulary, tokens in ((self.a, a), (self.b, b)):
            round_trips = pc.equal(
                vocabulary.decode(tokens.ids, tokens.bounds),
                prefixed_texts.view(pa.binary()),
            )
            is_valid &= round_trips.to_numpy(zero_copy_only=False)
        return a.only(is_valid), b.only(is_valid)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        batches = list(_group_joinable_chunks(chunks))
        return encode_id_pairs(
            self.a.encode_runs(batches), self.b.encode_runs(batches)
        ).to_pylist()


def encode_id_pairs(a: Tokens, b: Tokens) -> pa.Array:
    """Pack each text's ids into one binary value: A's ids, followed by the bitwise complements of B's ids."""
    packed_ids = (
        array_from_bytes(ids, 4 * offsets, pa.binary())
        for ids, offsets in ((a.ids, a.bounds), (~b.ids, b.bounds))
    )
    return pc.binary_join_element_wise(*packed_ids, b"")


def decode_id_pairs(
    packed_ids: np.ndarray, offsets: np.ndarray
) -> tuple[Tokens, Tokens]:
    """Unpack the tokens of A and B. The inverse of ``encode_id_pairs``."""
    is_a = packed_ids >= 0
    a_offsets = lengths_to_offsets(is_a)[offsets]
    return Tokens(packed_ids[is_a], a_offsets), Tokens(
        ~packed_ids[~is_a], offsets - a_offsets
    )


def _group_joinable_chunks(chunks: list[str]) -> Iterator[list[str]]:
    """Batch chunks that can be concatenated without changing their tokens: only the last may end in whitespace."""
    whitespace_ends = (
        end
        for end, chunk in enumerate(chunks, 1)
        if chunk[-1].isspace() or chunk[-1] == _SPACE_MARK
    )
    boundaries = sorted(
        {*range(0, len(chunks), _CHUNKS_PER_CALL), *whitespace_ends, len(chunks)}
    )
    return (chunks[start:end] for start, end in pairwise(boundaries))


def _load_byte_level_vocabulary(definition: str) -> Vocabulary:
    tokenizer = load_tokenizer(definition)
    tokenizer.encode_special_tokens = True
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)), 0x100)
    )
    entries = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    entries |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return Vocabulary(
        [entries.get(token_id, b"") for token_id in range(max(entries) + 1)],
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


def _load_sentencepiece_vocabulary(model: bytes) -> Vocabulary:
    processor = SentencePieceProcessor(model_proto=model)
    # Prepend a dummy word to absorb the space that the model adds, so a chunk is encoded as it would be mid-text.
    prefix_length = len(processor.encode("a"))
    return Vocabulary(
        _piece_bytes(processor),
        lambda text: processor.encode("a" + text)[prefix_length:],
    )


def _piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    indexed_pieces = enumerate(
        map(processor.id_to_piece, range(processor.get_piece_size()))
    )
    return [
        (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in indexed_pieces
    ]
