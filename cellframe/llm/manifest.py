"""Build and verify a Merkle manifest: a single root hash for the corpus and an inclusion proof for each document.

Each source has its own tree, whose root (the subroot) is a leaf of the top-level tree. Together they form one graph
in which each node points to its parent and stores the sibling hashes for that proof step. Joining nodes with their
ancestors doubles the pointer distance and concatenates the steps, so a tree of height h needs log2(h) self-joins
(pointer jumping).
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.functions.quoting import quoted
from cellframe.operators.ordered import OrderedGroups
from cellframe.operators.skew import join_unique
from cellframe.scratch import Materialized, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes are keyed by (tree, level, position). Source trees are numbered from 0; this ID denotes the top-level tree.
_TOP = "-1L"
_NODE = "struct<tree: long, level: int, position: long>"
_DIGEST_BYTES = 32
_STEP_OVERHEAD = 40
_NODE_OVERHEAD = 160


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    return F.sha2(F.concat(*map(_length_prefixed, fields)), 256)


def build_manifest(
    documents: DataFrame,
    arity: int = 3,
    fields: Sequence[str] = FIELDS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id`` with its hex-encoded ``leaf``, source ``subroot``, ``root`` and ``proof``.

    The ``carried`` columns are passed through, which avoids a later join against the wide proof rows.

    Leaves are sorted by ID within each source and subroots are sorted by source, ascending with nulls first. Until a
    single node remains, each group of ``arity`` consecutive nodes (the last may be smaller) is replaced by the SHA-256
    of its concatenated hex digests. A proof has one step per group on the path to the root, holding the concatenated
    sibling hashes ``before`` and ``after`` the node.

    Null and empty fields hash differently, and texts are never truncated. Rows with the same ID are ordered by leaf
    hash, and duplicate rows become adjacent leaves. A source's only leaf is also its subroot, and a single subroot is
    also the root. An empty input returns no rows. No single task has to sort or hash an entire source.
    """
    if arity < 2:
        raise ValueError("a run must have room for at least two nodes")
    with ExitStack() as stack:
        leaves, sources = _build_leaf_nodes(documents, fields, carried, stack)
        source_levels, subroots_df = _build_tree_levels(
            leaves.rows, sources.measures["widest"], arity, stack
        )
        subroots = materialize(subroots_df)
        top_leaves_df = subroots.rows.selectExpr(
            f"{_TOP} tree",
            f"{sources.count}L width",
            "tree position",
            "digest",
            "entry",
        )
        top_levels, root_df = _build_tree_levels(
            top_leaves_df, sources.count, arity, stack
        )
        root = root_df.agg(F.max("digest")).first()[0]
        # The root has no proof step, but must be included because it is also the leaf in a single-document corpus.
        nodes_df = reduce(
            DataFrame.unionByName,
            source_levels + top_levels,
            _select_node_rows(root_df, "NULL", "NULL", "array()"),
        )
        paths = _extend_proofs_to_root(
            nodes_df, len(source_levels) + len(top_levels), arity
        )
    hex_proof_sql = "transform(steps, step -> struct(lower(hex(step.before)) AS before, lower(hex(step.after)) AS after))"
    proofs_df = paths.rows.filter("entry IS NOT NULL").selectExpr(
        "entry.*", f"{hex_proof_sql} AS proof"
    )
    joined_df = join_unique(
        proofs_df,
        subroots.rows.selectExpr("tree", "digest subroot"),
        ["tree"],
        "left",
        subroots.size,
    )
    passthrough_cols = (F.col("carried")[name].alias(name) for name in carried)
    return joined_df.select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(root).cast("string").alias("root"),
        "proof",
        *passthrough_cols,
    )


def verify_leaves(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf`` and the row's proof, and ``verified``, true if it equals ``root``."""
    computed_root = F.aggregate(
        "proof",
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", F.expr("folded_root <=> root")
    )


def diff_manifest(
    manifest: DataFrame, documents: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the distinct (``doc_id``, ``leaf``) pairs found on only one side; ``listed`` marks the manifest side."""
    current_df = documents.select(
        F.col("doc_id").cast("long"),
        leaf_digest(fields).alias("leaf"),
        F.expr("false listed"),
    )
    grouped = current_df.unionByName(
        manifest.selectExpr("doc_id", "leaf", "true listed")
    ).groupBy("doc_id", "leaf")
    return grouped.agg(
        F.expr("IF(min(listed) = max(listed), min(listed), NULL) AS listed")
    ).filter("listed IS NOT NULL")


def verify_documents(
    manifest: DataFrame, documents: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Run ``verify_leaves`` on a stored manifest using the leaf hashes of the current documents.

    A leaf that no longer matches any document is replaced by the hash of the modified document with the same ID, or
    by the smallest hash if there are several. If there is none, the document is missing and ``folded_root`` is null.
    Use ``diff_manifest`` to find documents that are absent from the manifest.
    """
    diff = materialize(
        diff_manifest(manifest, documents, fields).withColumn(
            "id", _length_prefixed("doc_id")
        )
    )
    new_leaves_df = (
        diff.rows.filter("NOT listed")
        .groupBy("id")
        .agg(F.min("leaf").alias("successor"))
    )
    changed_df = join_unique(
        diff.rows.filter("listed"), new_leaves_df, ["id"], "left", diff.size
    )
    replacements_df = changed_df.select("leaf", F.struct("successor").alias("_now"))
    current_leaf = F.expr("IF(_now IS NULL, leaf, _now.successor)")
    return verify_leaves(
        join_unique(manifest, replacements_df, ["leaf"], "left", 2 * diff.size),
        current_leaf,
    ).drop("_now")


def _length_prefixed(name: str) -> Column:
    value = F.col(quoted(name)).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )


def _build_leaf_nodes(
    documents: DataFrame,
    fields: Sequence[str],
    carried: Sequence[str],
    stack: ExitStack,
) -> tuple[Materialized, Materialized]:
    """Return the leaf nodes and the sources. Each node has a ``tree``, its level's ``width`` and a ``position``."""
    register = stack.enter_context
    # The prefix preserves source order while giving the null source a non-null join key that sorts first.
    source_key = F.expr("coalesce('+' || source, '') AS source")
    leaf_cols = (
        F.col("doc_id").cast("long"),
        leaf_digest(fields).alias("leaf"),
        source_key,
    )
    passthrough_col = (F.struct(*map(quoted, carried)) if carried else F.lit(0)).alias(
        "carried"
    )
    hashed = register(
        materialize(
            documents.select(
                *leaf_cols,
                passthrough_col,
                F.monotonically_increasing_id().alias("row"),
            )
        )
    )
    source_counts_df = hashed.rows.groupBy("source").agg(F.count("*").alias("width"))
    sources = register(
        materialize(source_counts_df, widest=F.coalesce(F.max("width"), F.lit(0)))
    )

    by_name = OrderedGroups(sources, [], ["source"])
    by_id = OrderedGroups(hashed, ["source"], ["doc_id", "leaf", "row"])
    trees = register(
        materialize(
            by_name.scan(by_name.rows, totals={"tree": "1"}).select(
                "source", "tree", "width"
            )
        )
    )
    leaves_df = join_unique(
        by_id.scan(by_id.rows, totals={"position": "1"}),
        trees.rows,
        ["source"],
        "left",
        trees.size,
    )
    nodes_df = leaves_df.selectExpr(
        "tree",
        "width",
        "position",
        "leaf digest",
        "struct(doc_id, leaf, tree, carried) entry",
    )
    return register(materialize(nodes_df)), sources


def _build_tree_levels(
    nodes_df: DataFrame, widest: int, arity: int, stack: ExitStack
) -> tuple[list[DataFrame], DataFrame]:
    """Hash all trees bottom-up. Return each level's nodes with their first proof step, and the root of each tree."""
    levels, roots_df = [], nodes_df.filter("width = 1")
    while widest > 1:
        parent_cols = F.expr(f"(width + {arity - 1}) DIV {arity} AS width"), F.expr(
            f"position DIV {arity} AS place"
        )
        children = F.expr(
            "sort_array(collect_list(struct(position, digest, entry))) AS run"
        )
        groups_df = stack.enter_context(
            materialize(
                nodes_df.filter("width > 1").groupBy("tree", *parent_cols).agg(children)
            )
        ).rows
        levels.append(_initial_proof_steps(groups_df, len(levels)))
        digest_sql = "sha2(array_join(run.digest, ''), 256) AS digest"
        nodes_df = groups_df.selectExpr(
            "tree",
            "width",
            "place AS position",
            digest_sql,
            "IF(false, run[0].entry, NULL) AS entry",
        )
        roots_df = roots_df.unionByName(nodes_df.filter("width = 1"))
        widest = -(-widest // arity)
    return levels, roots_df


def _initial_proof_steps(runs: DataFrame, level: int) -> DataFrame:
    """Explode sibling groups into nodes with a parent pointer and their first proof step.

    The root of a source tree is keyed as a leaf of the top-level tree.
    """
    children_df = runs.selectExpr("*", "posexplode(run) AS (slot, member)").withColumn(
        "entry", F.col("member.entry")
    )
    internal_sql = _node_sql("tree", level + 1, "place")
    subroot_sql = _node_sql(_TOP, 0, "tree")
    parent_sql = f"CASE WHEN width > 1 THEN {internal_sql} WHEN tree <> {_TOP} THEN {subroot_sql} END"
    before, after = (
        f"unhex(array_join(slice(run.digest, {slice_args}), ''))"
        for slice_args in ("1, slot", "slot + 2, size(run)")
    )
    return _select_node_rows(
        children_df,
        _node_sql("tree", level, "member.position"),
        parent_sql,
        f"array(struct({before}, {after}))",
    )


def _node_sql(tree: str, level: int, position: str) -> str:
    return f"CAST(struct({tree}, {level}, {position}) AS {_NODE})"


def _select_node_rows(
    rows: DataFrame, node: str, ancestor: str, steps: str
) -> DataFrame:
    return rows.selectExpr(
        f"CAST({node} AS {_NODE}) AS node",
        f"CAST({ancestor} AS {_NODE}) AS ancestor",
        f"CAST({steps} AS array<struct<before: binary, after: binary>>) AS steps",
        "entry",
    )


def _extend_proofs_to_root(
    nodes_df: DataFrame, height: int, arity: int
) -> Materialized:
    """Extend each leaf's ``steps`` by pointer jumping until its ``ancestor`` is null, which denotes the root.

    Leaves are at level 0, so pointers of a given distance only target levels that are multiples of that distance, or
    the top-level tree. All other internal nodes are pruned. The ancestor side of the join shrinks as more leaves share
    each ancestor, until it is small enough to broadcast.
    """

    def is_target(distance: int) -> Column:
        return F.expr(
            f"node.tree = {_TOP} OR node.level > 0 AND node.level % {distance} = 0"
        )

    distance, paths = 1, materialize(nodes_df, targets=F.count_if(is_target(1)))
    while distance < height:
        with paths:
            targets_df = paths.rows.filter(is_target(distance))
            estimated_bytes = paths.measures["targets"] * (
                _NODE_OVERHEAD + distance * (_STEP_OVERHEAD + arity * _DIGEST_BYTES)
            )
            distance *= 2
            extended_df = join_unique(
                paths.rows.filter(F.col("entry").isNotNull() | is_target(distance)),
                targets_df.selectExpr(
                    "node AS ancestor", "ancestor AS further", "steps AS onward"
                ),
                ["ancestor"],
                "left",
                estimated_bytes,
            ).selectExpr(
                "node",
                "further AS ancestor",
                "concat(steps, coalesce(onward, array())) AS steps",
                "entry",
            )
            paths = materialize(extended_df, targets=F.count_if(is_target(distance)))
    return paths
