"""Pack documents into as few training sequences as possible, without splitting documents that fit in one."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cellframe.llm.packing_search import (
    Packing,
    packing_cost,
    evolve,
    initialize_population,
)
from cellframe.llm.tasks import (
    block_slices,
    lengths_to_offsets,
    array_from_bytes,
    distribute_package,
    sanitize_text,
)
from cellframe.llm.tokens import read_tokenizer, token_ids
from cellframe.operators.ordered import OrderedGroups
from cellframe.operators.skew import join_unique
from cellframe.scratch import materialize
from cellframe.sources.local import create_report_df

_INDIVIDUAL_SCHEMA = "island int, n_bins long, spread double, genes array<struct<lengths: array<int>, bins: long>>"
_PLACEMENT_SCHEMA = "length long, runs array<struct<first: long, last: long, per_bin: long, sequence: long, offset: long>>"


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Settings for the genetic search. The search budget is independent of the number of documents."""

    islands: int = 6
    epochs: int = 3
    population: int = 8
    children: int = 40
    """Number of offspring per island per epoch."""
    seed: int = 0


def tokenize_into_pieces(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize texts, append ``end_id``, and return rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split; the first piece holds the remainder and all others are full.
    ``ids`` holds little-endian 32-bit integers. A null or empty text yields only ``end_id``. Duplicate rows and rows
    with a null id are processed like any other. Empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer_definition = read_tokenizer(tokenizer_path)
    distribute_package(documents.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in block_slices(batch["text"])
        ):
            ids, offsets = token_ids(tokenizer_definition).numbers(block["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(block)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
            )
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            encoded_ids = array_from_bytes(
                ids, lengths_to_offsets(end - start) * 4, pa.binary()
            )
            columns = [
                block["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                start,
                end - start,
                encoded_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_into_pieces``, or any projection with ``length``.

    The search uses only the histogram of piece lengths, so it optimizes over the whole corpus at once and never needs
    more sequences than best-fit decreasing. Each piece is then placed by its rank among pieces of the same length.
    Ties are broken by ``doc_id``, nulls first, so the sequences do not depend on the physical row order, except among
    rows with the same id. Full-length pieces are already complete sequences: they skip the shuffle and get arbitrary
    unused sequence ids.
    """
    spark = pieces.sparkSession
    materialized = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    pieces_df = materialized.rows
    length_error = F.raise_error(
        F.lit(f"the length of a piece must be from 1 to {capacity}")
    )
    validated_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(length_error)
    length_counts = Counter(
        dict(sorted(pieces_df.groupBy(validated_length).count().collect()))
    )
    del length_counts[capacity]
    plan = search_packing(spark, length_counts, capacity, config)

    placements = materialize(
        create_report_df(spark, _compute_placements(plan), _PLACEMENT_SCHEMA)
    )
    short_pieces = replace(
        materialized,
        rows=pieces_df.where(F.col("length") < capacity),
        count=length_counts.total(),
    )
    by_length = OrderedGroups(
        short_pieces,
        ["length"],
        [name for name in ("doc_id", "_row") if name in pieces_df.columns],
    )
    ranked_df = by_length.scan(by_length.rows, totals={"_rank": "1"})
    matching_run = F.filter(
        "runs", lambda run: F.col("_rank").between(run["first"], run["last"])
    )[0]
    packed_df = join_unique(
        ranked_df, placements.rows, ["length"], other_size=placements.size
    ).withColumn("_run", matching_run)
    packed_df = packed_df.withColumns(
        {
            "sequence_id": F.expr(
                "_run.sequence + (_rank - _run.first) DIV _run.per_bin"
            ),
            "offset": F.expr(
                "_run.offset + (_rank - _run.first) % _run.per_bin * length"
            ),
        }
    )
    full_length_df = pieces_df.where(F.col("length") == capacity).withColumns(
        {
            "sequence_id": F.col("_row") + sum(plan.values()),
            "offset": F.lit(0).cast("long"),
        }
    )
    return (
        packed_df.select(*full_length_df.columns)
        .unionByName(full_length_df)
        .drop("_row")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def search_packing(
    spark: SparkSession,
    length_counts: Counter[int],
    capacity: int,
    config: GeneticSearchConfig,
) -> Packing:
    """Search for a packing with an island-model genetic algorithm, evolving each island in a Spark task.

    After every epoch, each island's best individual is also copied to the next island.
    """
    if not length_counts:
        return {}
    distribute_package(spark)
    schema = to_arrow_schema(DataType.fromDDL(_INDIVIDUAL_SCHEMA))

    def run_epoch(individuals: DataFrame, epoch: int) -> DataFrame:
        def evolve_island(group: pa.Table) -> pa.Table:
            island = group["island"][0].as_py()
            rng = random.Random(f"{config.seed}/{epoch}/{island}")
            if epoch:
                population = sorted(
                    map(_decode_genes, group["genes"].to_pylist()),
                    key=lambda p: sorted(p.items()),
                )
            else:
                population = initialize_population(
                    length_counts, capacity, config.population, rng
                )
            best, *others = evolve(
                population, capacity, config.population, config.children, rng
            )
            assignments = [
                ((island + 1) % config.islands, best),
                *((island, packing) for packing in (best, *others)),
            ]
            return pa.Table.from_pylist(
                [_encode_individual(*assignment) for assignment in assignments], schema
            )

        return (
            individuals.repartition(config.islands, "island")
            .groupBy("island")
            .applyInArrow(evolve_island, _INDIVIDUAL_SCHEMA)
        )

    individuals = spark.range(config.islands, numPartitions=1).select(
        F.col("id").cast("int").alias("island")
    )
    for epoch in range(config.epochs):
        individuals = run_epoch(individuals, epoch)
    return _decode_genes(
        individuals.orderBy("n_bins", "spread", "island", "genes").first()["genes"]
    )


def _encode_individual(island: int, packing: Packing) -> dict:
    n_bins, spread = packing_cost(packing)
    genes = [
        {"lengths": lengths, "bins": bin_count}
        for lengths, bin_count in packing.items()
    ]
    return {"island": island, "n_bins": n_bins, "spread": float(spread), "genes": genes}


def _decode_genes(genes: list) -> Packing:
    return {tuple(gene["lengths"]): gene["bins"] for gene in genes}


def _compute_placements(plan: Packing) -> list[dict]:
    """For each piece length, map runs of ranks to consecutive sequences and to offsets within them."""
    runs: dict[int, list[dict]] = {}
    sequence_id, next_rank = 0, Counter()
    for lengths, bin_count in sorted(plan.items()):
        offset = 0
        for length, per_bin in Counter(lengths).items():
            ranks = {
                "first": next_rank[length],
                "last": next_rank[length] + per_bin * bin_count - 1,
            }
            runs.setdefault(length, []).append(
                ranks | {"per_bin": per_bin, "sequence": sequence_id, "offset": offset}
            )
            next_rank[length] += per_bin * bin_count
            offset += per_bin * length
        sequence_id += bin_count
    return [
        {"length": length, "runs": length_runs} for length, length_runs in runs.items()
    ]
