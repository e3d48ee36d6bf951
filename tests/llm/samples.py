"""Synthetic text samples for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def edge_case_rows(long_words: int = 450_000) -> list[tuple]:
    """Return rows covering null, empty, whitespace-only and very long texts, duplicates and a null ID."""
    long_text = " ".join(random_words(random.Random(0), long_words))
    duplicate_row = (5, "Said twice, ÄÖ 日本語 😀")
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, long_text),
        duplicate_row,
        duplicate_row,
        (None, "No id here."),
    ]


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())
