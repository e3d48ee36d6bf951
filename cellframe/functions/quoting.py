"""Putting arbitrary names and values into SQL text."""

from __future__ import annotations


def quoted(name: str) -> str:
    """An identifier that stands for exactly this name, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """A constant for exactly this text. Spelled as bytes, no quote, backslash or ``${x}`` in it is read."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
