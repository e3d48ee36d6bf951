"""Tests for the built-in jobs and the corpus pipeline. The toxic text and email address are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cellframe.llm import jobs
from cellframe.llm.bloom_cascade import BloomCascade
from cellframe.llm.decontamination import substring_edit_distance
from tests.llm import (
    test_alignment,
    test_language_model,
    test_near_duplicates,
    test_personal_data,
    test_top_k,
    test_url_filter,
)
from tests.llm.samples import edge_case_rows, random_words, collect_row_counts


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def read(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_toxicity_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read(data_dir, "labels", "doc_id", "toxic"))
    scored = jobs.toxicity_scores(spark, data_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in scored)
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 0.8 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


def test_quality_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read(data_dir, "labels", "doc_id", "quality"))
    scored = jobs.quality_scores(spark, data_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in scored)
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[0, 1] <= 0.03 * confusion[0, 0]
        and confusion[1, 0] <= 0.01 * confusion[1, 1]
    )


def test_token_alignments(spark, data_dir):
    expected = Counter(
        (*row[:5], *row[6:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in test_alignment.brute_force(
            read(data_dir, "documents", "doc_id", "text")
        )
    )
    assert collect_row_counts(jobs.token_alignments(spark, data_dir)) == expected


def test_near_duplicate_groups(spark, data_dir):
    expected = test_near_duplicates.brute_force(
        read(data_dir, "documents", "doc_id", "text"), 2
    )
    assert collect_row_counts(jobs.near_duplicates(spark, data_dir)) == expected


def test_packed_sequences(spark, data_dir, tokenizer):
    expected = Counter()
    for doc_id, text in read(data_dir, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            chunk = ids[max(end - 1024, 0) : end]
            expected[
                doc_id,
                piece,
                end - len(chunk),
                len(chunk),
                zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
            ] += 1
    packed_df = jobs.packed_sequences(spark, data_dir)
    assert (
        collect_row_counts(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )


def test_nearest_vectors(spark, data_dir):
    rows = [
        (i, [math.floor(256 * x) for x in vector])
        for i, vector in read(data_dir, "embeddings", "vec_id", "embedding")
    ]
    expected = test_top_k.brute_force(
        [row for row in rows if row[0] % 50 == 0], rows, 5
    )
    assert sorted(jobs.nearest_vectors(spark, data_dir).collect()) == expected


def test_personal_data_report(spark, data_dir):
    texts = dict(read(data_dir, "documents", "doc_id", "text"))
    for row in jobs.personal_data_report(spark, data_dir).collect():
        spans = test_personal_data.find_core_pii_spans(texts.pop(row.doc_id))
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in test_personal_data.CORE_PII_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
    assert not texts


def test_language_model_scores(spark, data_dir):
    texts = dict(read(data_dir, "documents", "doc_id", "text"))
    train_texts = [text for doc_id, text in texts.items() if assign_fold(doc_id, 10)]
    scored = jobs.language_model_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in scored} == {
        doc_id: assign_fold(doc_id, 10) == 0 for doc_id in texts
    }
    for row in scored[:10]:
        assert row[2:6] == pytest.approx(
            test_language_model.reference_baseline(train_texts, texts[row.doc_id])
        )


def test_url_verdicts(spark, data_root, monkeypatch):
    data_dir = str(data_root / "sf0.1")
    cascades = []
    original_build = BloomCascade.build
    monkeypatch.setattr(
        BloomCascade,
        "build",
        lambda *args: cascades.append(original_build(*args)) or cascades[-1],
    )
    stub_urls = [
        url
        for url, html in read(data_dir, "pages", "url", "html")
        if len(html.encode()) < 1000
    ]
    expected = test_url_filter.brute_force(
        read(data_dir, "pages", "page_id", "url"), jobs.URL_RULES, stub_urls
    )
    assert collect_row_counts(jobs.url_verdicts(spark, data_dir)) == expected
    assert {row[3:] for row in expected} >= {(None, "allow"), (None, "block")} and len(
        cascades[-1].levels
    ) > 2


def test_balanced_shards(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    shard_sizes = Counter()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read(data_dir, "documents", "doc_id", "text")
    }
    for row in jobs.balanced_shards(spark, data_dir).collect():
        text = texts.pop(row.doc_id)
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 16,
            zlib.crc32(text),
            "bytes",
            None,
        )
        shard_sizes[row.shard] += row.size
    assert (
        not texts
        and sorted(shard_sizes) == list(range(40))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 50
    )


def test_token_counts(spark, data_dir, tokenizer):
    rows = (
        (i, text, len(tokenizer.encode(text).ids))
        for i, text in read(data_dir, "documents", "doc_id", "text")
    )
    expected = Counter(
        (doc_id, len(text.encode()), num_tokens, num_tokens > 512)
        for doc_id, text, num_tokens in rows
    )
    assert (
        collect_row_counts(
            jobs.token_counts(spark, data_dir),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_benchmark_contamination(spark, data_dir):
    def read_tokenized(table, id_col):
        return [
            (i, re.findall(r"[^\W_]+", text.lower()))
            for i, text in read(data_dir, table, id_col, "text")
        ]

    items = read_tokenized("benchmark", "item_id")
    expected = {}
    for doc_id, words in read_tokenized("documents", "doc_id"):
        vocabulary = set(words)
        candidates = [
            (i, item)
            for i, item in items
            if 2 * sum(word in vocabulary for word in item) > len(item)
        ]
        scored = [
            (i, substring_edit_distance(item, words), len(item))
            for i, item in candidates
        ]
        expected[doc_id] = sorted(
            match for match in scored if match[1] <= match[2] // 4
        )
    assert (
        dict(
            jobs.benchmark_contamination(spark, data_dir)
            .select("doc_id", "matches")
            .collect()
        )
        == expected
    )
    assert any(expected.values())


@pytest.fixture
def side_tables(frame, tmp_path):
    item = " ".join(random_words(random.Random(11), 20))
    frame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    frame([(10, 1), (11, 0)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path), item


def test_each_stage_applies_and_preserves_clean_and_edge_case_rows(
    spark, documents, side_tables
):
    data_dir, item = side_tables
    original = " ".join(random_words(random.Random(12), 100))
    injected_rows = [
        (10, "You stupid, worthless idiot."),
        (11, original),
        (12, original + " too"),
        (13, f"See {item}."),
    ]
    docs_df = documents(
        [*edge_case_rows(), *injected_rows, (14, "Write to a@example.org now")]
    )
    docs_df = docs_df.selectExpr(
        "*", "IF(doc_id = 2, NULL, BIGINT(length(text))) AS n_chars"
    )
    removed_ids, columns = [], docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        ids_before, docs_df = collect_row_counts(docs_df, "doc_id"), spark.read.parquet(
            f"{data_dir}/{name}"
        )
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in ids_before - collect_row_counts(docs_df, "doc_id")
            )
        )
        assert docs_df.columns == columns
    assert removed_ids == [[10], [5, 12], [13], []]
    actual = collect_row_counts(
        docs_df.filter("doc_id IN (1, 2, 14)"), "text", "n_chars"
    )
    assert actual == Counter([(None, None), ("", None), ("Write to <EMAIL> now", 20)])
    assert set(
        collect_row_counts(corpus_pipeline.pack(spark, docs_df, data_dir), "doc_id")
    ) == set(collect_row_counts(docs_df, "doc_id"))


def test_pipeline_breaks_ties_by_id(spark, documents, side_tables, tokenizer):
    data_dir, _ = side_tables
    duplicate_text = " ".join(random_words(random.Random(13), 60))
    expected_docs = {20: duplicate_text, 30: "one two", 31: "one three", 32: "one four"}
    rows = [
        (22, duplicate_text),
        (21, duplicate_text.upper()),
        *reversed(expected_docs.items()),
    ]
    documents(rows).write.parquet(f"{data_dir}/documents.parquet")
    pieces = sorted(
        corpus_pipeline.run(spark, data_dir).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    )
    actual = [
        (piece.doc_id, list(struct.unpack(f"<{piece.length}I", piece.ids)))
        for piece in pieces
    ]
    assert sorted(actual) == [
        (doc_id, [*tokenizer.encode(text).ids, 2])
        for doc_id, text in expected_docs.items()
    ]
    assert [doc_id for doc_id, ids in actual if len(ids) == 3] == [30, 31, 32]


def test_pipeline_handles_empty_input(spark, documents, side_tables):
    data_dir, _ = side_tables
    documents([]).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
