from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellframe.llm import manifest
from cellframe.llm.manifest import (
    build_manifest,
    diff_manifest,
    verify_documents,
    verify_leaves,
)
from tests.llm.samples import edge_case_rows, collect_row_counts

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def brute_force(rows, arity=3):
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    ):
        by_source[row[1] is not None, (row[1] or "").encode()].append(row)
    sources = [by_source[source] for source in sorted(by_source)]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, source_rows)), arity)
        for source_rows in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return Counter(
        (row[0], plain_leaf(row), subroot, root, (*proof, *subroot_proof))
        for source_rows, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    )


def collect_manifest(manifest_df):
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest_df.collect()
    )


@pytest.fixture
def corpus(frame):
    conflicting_cols = (
        "leaf root row tree width position digest entry node proof".split()
    )
    return (
        lambda rows: frame(rows, SCHEMA)
        .repartition(3)
        .selectExpr("*", *(f"'x' AS {name}" for name in conflicting_cols))
    )


def test_manifest_matches_brute_force_on_edge_cases_and_skewed_source(
    corpus, either_size
):
    rng = random.Random(2)
    sources = [None, "", "-", "a", "é", "～", "\U0001f600"]
    rows = [
        (doc_id, rng.choice(sources), None, 0, text)
        for doc_id, text in edge_case_rows(long_words=50_000)
    ]
    rows += [
        (n, "hot", "en", n, f"text {n}") for n in rng.sample(range(-500, 500), 244)
    ]
    rows += [
        (size * 100 + n, f"of {size}", "", None, "")
        for size in (1, 2, 3, 4, 9, 10)
        for n in range(size)
    ]
    rows += [(7, "hot", "en", 1, "repeated")] * 20 + [
        (7, "hot", "en", 1, "same id"),
        (None,) * 5,
    ]
    assert collect_manifest(build_manifest(corpus(rows))) == brute_force(rows)


@pytest.mark.parametrize("sources", ["a", "aa", "ab"])
def test_single_leaf_or_subroot_is_not_rehashed(corpus, sources):
    rows = [(n, source, "en", 1, "x") for n, source in enumerate(sources)]
    assert collect_manifest(build_manifest(corpus(rows))) == brute_force(rows)


def test_join_count_is_logarithmic_in_tree_height(corpus, monkeypatch):
    join_keys = []
    original_join = manifest.join_unique
    monkeypatch.setattr(
        manifest,
        "join_unique",
        lambda *args: join_keys.append(args[2]) or original_join(*args),
    )
    rows = [(n, "a" if n else "b", "en", 1, "x") for n in range(100)]
    manifest_df = build_manifest(corpus(rows), arity=2, carried=["tree", "source"])
    assert collect_manifest(manifest_df) == brute_force(rows, 2)
    assert (
        join_keys.count(["ancestor"])
        == math.log2(manifest_df.agg(F.max(F.size("proof"))).first()[0])
        == 3
    )
    actual = collect_row_counts(
        verify_leaves(manifest_df, F.col("leaf")),
        "doc_id",
        "source",
        "tree",
        "verified",
    )
    assert actual == Counter((*row[:2], "x", True) for row in rows)


def test_detects_changed_missing_and_unlisted_documents(corpus):
    rows = [(doc_id, "a", "en", 1, "x") for doc_id in (1, 1, 2, 3, None)]
    # Deliberately corrupt the copy: modify doc 2 and the null-ID row, drop doc 3 and add doc 4.
    corrupted_rows = [
        rows[0],
        (2, "a", "de", 1, "x"),
        (None, "a", "en", 1, "y"),
        (4, "a", "en", 1, "x"),
    ]
    manifest_df = build_manifest(corpus(rows))
    result_df = verify_documents(manifest_df, corpus(corrupted_rows)).withColumn(
        "missing", F.isnull("folded_root")
    )
    expected = [
        (1, True, False),
        (1, True, False),
        (2, False, False),
        (3, False, True),
        (None, False, False),
    ]
    assert collect_row_counts(result_df, "doc_id", "verified", "missing") == Counter(
        expected
    )
    unlisted_df = diff_manifest(manifest_df, corpus(corrupted_rows)).filter(
        "NOT listed"
    )
    assert collect_row_counts(unlisted_df, "doc_id", "leaf") == Counter(
        (row[0], plain_leaf(row)) for row in corrupted_rows[1:]
    )


def test_handles_empty_input_and_rejects_invalid_arity(corpus):
    assert verify_documents(build_manifest(corpus([])), corpus([])).collect() == []
    with pytest.raises(ValueError):
        build_manifest(corpus([]), arity=1)
