"""Near-duplicate document detection using bottom-k sketches of word shingles.

1. Sketch each document as the k smallest hashes of its shingles, and separate out exact duplicate shingle sets.
2. Build an inverted index over the sketches to find overlapping documents. Each key combines a hash with the previous
   one, because the hash of a common phrase alone would appear in most sketches. Near duplicates share many keys, so
   each document can drop its most frequent keys, which come from boilerplate.
3. Compare each document with the leaders of its posting lists, which connects a cluster of any size in linear time.
4. Exhaustively search posting lists that still span several components, in tiles of bounded size. Where many documents
   remain (e.g. pages from one template), exact prefix filtering on the rarest shingles first prunes impossible matches.

Candidate pairs are filtered by the estimate from the sketch of their union, then verified by exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.llm.bottom_k import (
    SimilarityThreshold,
    compute_shingle_sets,
    find_spanning_edges,
)
from cellframe.llm.tasks import (
    block_slices,
    to_struct_array,
    apply_text_udf,
    sanitize_text,
)
from cellframe.operators.key_graphs import flatten_graph
from cellframe.operators.skew import join_unique
from cellframe.scratch import Materialized, materialize

SHINGLES_PER_BLOCK = 400_000
# Up to this many probes, comparing them with every member is cheaper than prefix filtering.
FEW_PROBES = 64
# Comparing with multiple leaders is only an optimization: it reduces work in the exhaustive search.
_LEADERS = 2
_LINKS_PER_BATCH = 10_000
_TALLY = "bundle long, key long, component_count long, component_min long, component_max long"


def find_near_duplicates(
    documents: DataFrame, rule: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id), ``kept`` and ``n_rows`` per document.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle counts as a single
    shingle; a null or blank text has no shingles and matches nothing. The similarity threshold is inclusive, and texts
    are never truncated. The ``n_rows`` rows that share an id are treated as one document, with the matches of all their
    texts and the size of the largest shingle set. Rows with a null id are kept and get a null component. Empty input
    returns an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with ExitStack() as stack:
        enter = stack.enter_context
        sketches = enter(materialize(_compute_sketches(texts, rule)))
        valid_df = sketches.rows.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = enter(materialize(_exact_duplicate_representatives(valid_df)))
        labeled_df = join_unique(
            valid_df, representatives.rows, ["digest"], "left", representatives.size
        )
        exact_edges = labeled_df.filter("doc_id <> original").selectExpr(
            "doc_id AS member", "original AS parent"
        )

        index = _build_inverted_index(
            labeled_df.filter("original IS NULL OR doc_id = original"), rule, stack
        )
        initial = enter(
            flatten_graph(
                _find_similar_pairs(texts, _group_by_leader(index), rule, stack)
            )
        )
        edges = _find_similar_pairs(
            texts,
            _remaining_candidates(texts, index, initial, rule, stack),
            rule,
            stack,
        )
        components = enter(
            flatten_graph(
                edges.unionByName(initial.rows.select("member", "parent")).unionByName(
                    exact_edges
                )
            )
        )
        return materialize(_build_duplicate_report(sketches.rows, components)).rows


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all their columns and one row per id."""
    report_df = find_near_duplicates(documents, rule)
    flagged = materialize(
        report_df.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    keyed_df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    result = join_unique(
        keyed_df, flagged.rows.select("doc_id"), ["doc_id"], "left_anti", flagged.size
    )
    repeated_ids = materialize(flagged.rows.filter("kept").select("doc_id"))
    if repeated_ids.count:
        repeated_df = join_unique(
            keyed_df, repeated_ids.rows, ["doc_id"], "left_semi", repeated_ids.size
        )
        result = result.unionByName(
            repeated_df.groupBy("doc_id").agg(
                F.min_by("row", sanitize_text("row.text")).alias("row")
            )
        )
    return result.select("row.*")


def _compute_sketches(texts: DataFrame, rule: SimilarityThreshold) -> DataFrame:
    def sketch_block(block: pa.Array) -> pa.Array:
        shingle_sets = list(compute_shingle_sets(block, rule.shingle_words))
        return to_struct_array(
            n_shingles=[len(shingles) for shingles in shingle_sets],
            digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            sketch=pa.array(
                [shingles[: rule.sketch_size] for shingles in shingle_sets],
                pa.list_(pa.int64()),
            ),
        )

    sketch_col = apply_text_udf(
        texts.sparkSession,
        sketch_block,
        "n_shingles long, digest binary, sketch array<long>",
    )
    return texts.select("doc_id", sketch_col.alias("found")).select("doc_id", "found.*")


def _exact_duplicate_representatives(sketches: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` for each shingle set that occurs more than once."""
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    return groups.filter("copies > 1").drop("copies")


def _build_inverted_index(
    sketches: DataFrame, rule: SimilarityThreshold, stack: ExitStack
) -> Materialized:
    """Build postings of ``key``, ``doc_id`` and ``n_shingles`` in which any two near duplicates share a key.

    Two documents that share ``min_overlap`` keys still share one after each drops its ``min_overlap - 1`` most
    frequent keys. When their union is smaller than a sketch, each unshared hash breaks at most one pair of adjacent
    hashes, which gives the bound for small sets.
    """
    hashes = sketches.select("doc_id", "n_shingles", "sketch", F.posexplode("sketch"))
    postings = hashes.select(
        "doc_id", "n_shingles", F.expr("xxhash64(get(sketch, pos - 1), col) AS key")
    )
    shared_keys = stack.enter_context(
        materialize(postings.groupBy("key").count().filter("count > 1"))
    )
    keys_by_doc = (
        join_unique(postings, shared_keys.rows, ["key"], other_size=shared_keys.size)
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_set(F.struct("count", "key"))).alias("keys"))
    )
    min_overlap = f"least(ceil(n_shingles * {2 * rule.percent - 100} / 100), {rule.least_shared_neighbours})"
    rarest_keys = F.expr(
        f"slice(keys.key, 1, greatest(size(keys) - {min_overlap} + 1, 0))"
    )
    index_df = keys_by_doc.select(
        F.explode(rarest_keys).alias("key"), "doc_id", "n_shingles"
    )
    return stack.enter_context(materialize(index_df))


def _group_by_leader(index: Materialized) -> DataFrame:
    """Group each document with the leaders it shares the most keys with. A posting list's leader is its smallest id."""
    leaders = index.rows.groupBy("key").agg(F.min("doc_id").alias("leader"))
    followers = join_unique(index.rows, leaders, ["key"], other_size=index.size).filter(
        "doc_id <> leader"
    )
    overlaps = followers.groupBy("doc_id", "n_shingles", "leader").count()
    ranked = overlaps.groupBy("doc_id", "n_shingles").agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("count")).alias("overlap"), "leader"))
        ).alias("leaders")
    )
    members = ranked.select(
        "doc_id",
        "n_shingles",
        F.explode(F.slice("leaders.leader", 1, _LEADERS)).alias("anchor"),
    )
    with_leader = members.select(
        "anchor", "n_shingles", F.explode(F.array("doc_id", "anchor")).alias("doc_id")
    )
    return (
        with_leader.groupBy("anchor", "doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .selectExpr(
            "*",
            "doc_id AS component",
            "doc_id = anchor AS is_probe",
            "n_shingles AS shareable",
        )
    )


def _remaining_candidates(
    texts: DataFrame,
    index: Materialized,
    components: Materialized,
    rule: SimilarityThreshold,
    stack: ExitStack,
) -> DataFrame:
    """Return the candidates left to compare, by anchor. Anchors with many probes are reindexed by exact prefixes."""
    enter = stack.enter_context
    parents = components.rows.selectExpr("member AS doc_id", "parent")
    postings = join_unique(
        index.rows, parents, ["doc_id"], "left", components.size
    ).selectExpr(
        "key",
        "doc_id",
        "n_shingles",
        "coalesce(parent, doc_id) component",
        "n_shingles shareable",
        "true AS smaller",
    )
    members = enter(materialize(_group_by_largest_component(postings, stack)))
    hot_anchors = enter(
        materialize(
            members.rows.filter("is_probe")
            .groupBy("anchor")
            .count()
            .filter(f"count > {FEW_PROBES}")
        )
    )
    if not hot_anchors.count:
        return members.rows
    hot_df = join_unique(
        members.rows, hot_anchors.rows, ["anchor"], "left_semi", hot_anchors.size
    )
    prefixes = _build_prefix_index(
        texts,
        enter(materialize(hot_df.select("doc_id", "component").distinct())),
        rule,
        stack,
    )
    other_df = join_unique(
        members.rows, hot_anchors.rows, ["anchor"], "left_anti", hot_anchors.size
    )
    return _deduplicate_members(
        other_df.unionByName(_group_by_largest_component(prefixes.rows, stack))
    )


def _build_prefix_index(
    texts: DataFrame,
    candidates: Materialized,
    rule: SimilarityThreshold,
    stack: ExitStack,
) -> Materialized:
    """Build a prefix index covering all cross-component matches (Xiao et al., "Efficient Similarity Joins").

    A shingle is ``shareable`` only if it occurs in several components. With those shingles sorted rarest first, two
    sets that share ``m`` of them have one in common before the last ``m - 1`` of either set. The smaller set of a
    matching pair shares a larger fraction of its shingles, so a document is flagged as possibly the ``smaller`` only
    within that shorter prefix.

    Candidates are hash-partitioned into bundles of bounded size, and each bundle counts and looks up each distinct
    shingle once. This avoids joining and shuffling the shingles common to copies or templated pages once per document.
    """

    def hash_shingles(block: pa.Array) -> pa.Array:
        return pa.array(
            list(compute_shingle_sets(block, rule.shingle_words)), pa.list_(pa.int64())
        )

    enter = stack.enter_context
    docs = join_unique(texts, candidates.rows, ["doc_id"], other_size=candidates.size)
    sets_df = docs.select(
        "doc_id",
        "component",
        apply_text_udf(texts.sparkSession, hash_shingles, "array<long>").alias(
            "shingles"
        ),
    )
    shingled = enter(
        materialize(
            sets_df.withColumn("row", F.monotonically_increasing_id()),
            n=F.sum(F.size("shingles")),
        )
    )
    bundle_id = F.pmod(
        F.xxhash64("row"), F.lit(shingled.measures["n"] // SHINGLES_PER_BLOCK + 1)
    )
    bundles = shingled.rows.withColumn("bundle", bundle_id).groupBy("bundle")
    partial_counts = enter(
        materialize(bundles.applyInArrow(_count_shingles, _TALLY))
    ).rows
    spans_components = F.expr("min(component_min) < max(component_max) AS mixed")
    total_counts = partial_counts.groupBy("key").agg(
        F.sum("component_count").alias("count"), spans_components
    )
    shared = enter(materialize(total_counts.filter("mixed").drop("mixed")))
    frequencies = join_unique(
        partial_counts.select("bundle", "key"),
        shared.rows,
        ["key"],
        other_size=shared.size,
    )
    sorted_df = (
        bundles.cogroup(frequencies.groupBy("bundle"))
        .applyInArrow(
            _sort_shingles_by_frequency,
            "doc_id long, component long, n_shingles long, keys array<long>",
        )
        .withColumn("shareable", F.size("keys").cast("long"))
    )
    prefix = f"slice(keys, 1, INT(greatest(shareable - (n_shingles * {rule.percent} + 99) DIV 100 + 1, 0)))"
    may_be_smaller = F.expr(
        f"(shareable - pos) * {100 + rule.percent} >= n_shingles * {2 * rule.percent}"
    )
    postings = sorted_df.selectExpr(
        "doc_id",
        "component",
        "n_shingles",
        "shareable",
        f"posexplode({prefix}) AS (pos, key)",
    )
    return enter(
        materialize(postings.withColumn("smaller", may_be_smaller).drop("pos"))
    )


def _count_shingles(bundle: pa.Table) -> pa.Table:
    """Count the sets containing each distinct shingle in a bundle, along with their min and max component."""
    sets = bundle["shingles"].combine_chunks()
    exploded = (
        bundle.select(["bundle", "component"])
        .take(sets.value_parent_indices())
        .append_column("key", sets.flatten())
    )
    aggregations = [("component", agg_name) for agg_name in ("count", "min", "max")]
    return exploded.group_by(["bundle", "key"], use_threads=False).aggregate(
        aggregations
    )


def _sort_shingles_by_frequency(bundle: pa.Table, shareable: pa.Table) -> pa.Table:
    """Return each set in a bundle with its shareable shingles as ``keys``, sorted by frequency across all bundles."""
    keys = shareable.sort_by([("count", "ascending"), ("key", "ascending")])[
        "key"
    ].to_numpy()
    sets = bundle["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    ranks = (
        pc.index_in(sets.flatten(), pa.array(keys, pa.int64())).fill_null(-1).to_numpy()
    )
    sorted_keys = [
        keys[np.sort(set_ranks[set_ranks >= 0])]
        for set_ranks in np.split(ranks, np.cumsum(sizes)[:-1])
    ]
    with_sizes = bundle.select(["doc_id", "component"]).append_column(
        "n_shingles", pa.array(sizes)
    )
    return with_sizes.append_column("keys", pa.array(sorted_keys, pa.list_(pa.int64())))


def _group_by_largest_component(postings: DataFrame, stack: ExitStack) -> DataFrame:
    """Return the documents in posting lists that span several components, with the largest component as ``anchor``.

    Every new edge has an endpoint outside that component and an endpoint flagged ``smaller``, so whichever of those
    two groups has fewer documents is used as the probe side.
    """
    sizes = postings.groupBy("key", "component").agg(
        F.expr("count(*) AS count"), F.expr("count_if(smaller) AS small")
    )
    key_stats = sizes.groupBy("key").agg(
        F.expr("min_by(component, struct(-count, component)) AS anchor"),
        F.expr("sum(count) - max(count) AS outside"),
        F.expr("sum(small) AS small"),
    )
    unresolved_df = key_stats.filter("outside > 0 AND small > 0").selectExpr(
        "key", "anchor", "small < outside AS by_size"
    )
    unresolved_keys = stack.enter_context(materialize(unresolved_df))
    members = join_unique(
        postings, unresolved_keys.rows, ["key"], other_size=unresolved_keys.size
    )
    return _deduplicate_members(
        members.withColumn(
            "is_probe", F.expr("IF(by_size, smaller, component <> anchor)")
        )
    )


def _deduplicate_members(members: DataFrame) -> DataFrame:
    max_exprs = (
        F.max(name).alias(name) for name in ("n_shingles", "shareable", "is_probe")
    )
    return members.groupBy("anchor", "doc_id", "component").agg(*max_exprs)


def _find_similar_pairs(
    texts: DataFrame, members: DataFrame, rule: SimilarityThreshold, stack: ExitStack
) -> DataFrame:
    """Compare the probes of each ``anchor`` with all its members and return edges as ``member`` and ``parent``."""
    candidates = stack.enter_context(materialize(members))
    assignments = stack.enter_context(materialize(_tiles(candidates, rule)))
    if not assignments.count:
        return assignments.rows.selectExpr("doc_id AS member", "doc_id AS parent")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_rows() -> Iterator[tuple]:
            for block in (
                batch[row_slice]
                for batch in batches
                for row_slice in block_slices(batch["text"])
            ):
                fields = (
                    block[name].to_pylist()
                    for name in ("anchor", "tile", "component", "probes", "shareable")
                )
                yield from zip(
                    *fields, compute_shingle_sets(block["text"], rule.shingle_words)
                )

        def iter_edges() -> Iterator[tuple[int, int]]:
            for _, tile in groupby(iter_rows(), itemgetter(0, 1)):
                *_, components, probe_flags, shareable, sets = zip(*tile)
                probe_indices = [
                    i
                    for i, is_probe in enumerate(probe_flags)
                    if is_probe and len(sets[i])
                ]
                yield from find_spanning_edges(
                    sets, components, probe_indices, rule, shareable
                )

        edges = iter_edges()
        while chunk := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*chunk)],
                ["member", "parent"],
            )

    assigned_df = join_unique(
        texts, assignments.rows, ["doc_id"], other_size=assignments.size
    )
    tiles = assigned_df.select(F.inline("seats"), sanitize_text().alias("text"))
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = tiles.repartition(
        num_partitions, "anchor", "tile"
    ).sortWithinPartitions("anchor", "tile")
    return sorted_df.mapInArrow(compare_tiles, "member long, parent long")


def _tiles(members: Materialized, rule: SimilarityThreshold) -> DataFrame:
    """Return the tile assignments (``seats``) of each ``doc_id``.

    A tile pairs one block of an anchor's probes with one block of all its members.
    """
    weight = F.col("n_shingles") + 2 * rule.sketch_size
    grid_sizes = members.rows.groupBy("anchor").agg(
        F.ceil(F.sum(F.when(F.col("is_probe"), weight)) / SHINGLES_PER_BLOCK).alias(
            "n_rows"
        ),
        F.ceil(F.sum(weight) / SHINGLES_PER_BLOCK).alias("n_columns"),
    )
    positions = join_unique(
        members.rows, grid_sizes, ["anchor"], other_size=members.size
    ).withColumns(
        {
            "own_row": F.expr("IF(is_probe, pmod(xxhash64(doc_id), n_rows), -1)"),
            "own_column": F.expr("pmod(xxhash64(doc_id), n_columns)"),
        }
    )
    member_tiles = (
        "transform(sequence(0, n_rows - 1), row -> row * n_columns + own_column)"
    )
    probe_tiles = "IF(is_probe, sequence(own_row * n_columns, (own_row + 1) * n_columns - 1), array())"
    assignments = positions.selectExpr(
        "*", f"explode(array_union({member_tiles}, {probe_tiles})) AS tile"
    )
    assignment = F.expr(
        "struct(anchor, tile, component, tile DIV n_columns = own_row AS probes, shareable)"
    )
    return assignments.groupBy("doc_id").agg(F.collect_list(assignment).alias("seats"))


def _build_duplicate_report(sketches: DataFrame, components: Materialized) -> DataFrame:
    by_doc_id = sketches.filter("doc_id IS NOT NULL").groupBy("doc_id")
    doc_stats = by_doc_id.agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    )
    null_id_df = sketches.filter("doc_id IS NULL").selectExpr(
        "doc_id", "n_shingles", "1L AS n_rows"
    )
    parents = components.rows.selectExpr("member AS doc_id", "parent")
    return join_unique(
        doc_stats.unionByName(null_id_df), parents, ["doc_id"], "left", components.size
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(parent, doc_id) AS component_id",
        "parent IS NULL AS kept",
        "n_rows",
    )
