from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cellframe.llm.tokens import DEFAULT_TOKENIZER

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score row matches found size shard slot item key count length piece ids spans rank host _row".split()


@pytest.fixture
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory for ``(doc_id, text)`` DataFrames with three partitions and extra, conflicting columns."""

    def make_documents(rows: list[tuple]) -> DataFrame:
        base_df = frame(rows, "doc_id long, text string").repartition(3)
        return base_df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
        )

    return make_documents


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
