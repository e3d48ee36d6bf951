"""Personal data (PII) detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors that may indicate PII: at signs, URL schemes, adjacent digits and keywords
that precede an identifier. Parsers run only at those anchors, to find the boundaries of each value and validate it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import product
from string import digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.llm import personal_data_parsers as parsers
from cellframe.llm.tasks import apply_text_udf

Span = tuple[str, int, int]


def _concat_combinations(*choices: Iterable[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


# Maps each kind of PII to its lowercase anchors and its parser. Entry order determines the output order of spans.
_DETECTORS: dict[str, tuple[list[str], parsers.Parser]] = {
    "email": (["@"], parsers.email),
    "ip": (_concat_combinations(digits, ".", digits), parsers.ip_address),
    "card": (_concat_combinations(digits, ("", " ", "-"), digits), parsers.card_number),
    "phone": (_concat_combinations("+", digits), parsers.international_phone),
    "credentials": (["://"], parsers.credentials),
    "local_phone": (
        ["tel", "phone", "telephone", "mobile", "fax"],
        parsers.after_keyword(parsers.local_phone),
    ),
    "iban": (["iban"], parsers.after_keyword(parsers.iban)),
    "ssn": (
        ["ssn", "social security number"],
        parsers.after_keyword(parsers.social_security_number),
    ),
    "account": (
        [
            "account",
            "account no",
            "account number",
            "acct",
            "passport",
            "passport no",
            "passport number",
        ],
        parsers.after_keyword(parsers.account_number),
    ),
    "secret": (
        [
            "token",
            "password",
            "passwd",
            "secret",
            *_concat_combinations(
                ("api", "access", "secret"), ("", " ", "_", "-"), ["key"]
            ),
        ],
        parsers.secret,
    ),
    "address": (
        ["address", "lives at", "ship to"],
        parsers.after_keyword(parsers.street_address),
    ),
}
KINDS = tuple(_DETECTORS)
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row: structs of ``kind``, ``start`` and ``end``, sorted by kind and start.

    Offsets are in code points and ``end`` is exclusive. Spans of the same kind never overlap, but spans of different
    kinds may. A null or empty text has no spans, and texts are never truncated. Duplicate rows and rows with a null id
    are processed like any other. Empty input returns an empty result.
    """

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text) for text in texts.to_numpy(zero_copy_only=False)], _SPANS
        )

    spans = apply_text_udf(
        documents.sparkSession,
        find_batch_spans,
        "array<struct<kind: string, start: long, end: long>>",
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged into one placeholder, named after the earliest span (the longest, on a tie). Null texts
    and texts without PII are returned unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text) for text in texts.to_numpy(zero_copy_only=False)],
            pa.string(),
        )

    return documents.withColumn(
        "text",
        F.coalesce(
            apply_text_udf(documents.sparkSession, redact_batch, "string"), "text"
        ),
    )


def find_spans(text: str) -> list[Span]:
    spans: list[Span] = []
    last_end_by_kind: dict[str, int] = {}
    # Lowercasing the bytes affects only A-Z, so character offsets are preserved.
    for last_idx, (kind, anchor_len, parse) in _build_anchor_automaton().iter(
        text.encode().lower().decode()
    ):
        anchor_start = last_idx + 1 - anchor_len
        min_start = last_end_by_kind.get(kind, 0)
        if anchor_start >= min_start and (
            candidate := parse(text, anchor_start, last_idx + 1, min_start)
        ):
            start, end, is_valid = candidate
            if end > start:
                last_end_by_kind[kind] = end
            if is_valid:
                spans.append((kind, start, end))
    return sorted(spans, key=lambda span: KINDS.index(span[0]))


def _redact_text(text: str) -> str | None:
    """Return the redacted text, or None if there is nothing to redact, to avoid sending it back to the JVM."""
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_spans(text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, parse) in _DETECTORS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (kind, len(anchor), parse))
    automaton.make_automaton()
    return automaton
