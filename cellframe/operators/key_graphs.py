"""Graph algorithms on keys: key change resolution, and connected components of records linked by shared values.

Both take a number of iterations logarithmic in the longest chain, and neither has an iteration limit.
Every iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.functions.keys import has_valid_key
from cellframe.operators.skew import fits_broadcast, join_unique
from cellframe.scratch import Materialized, materialize


def resolve_key_changes(changes: DataFrame) -> DataFrame:
    """Follow ``old_key`` to ``new_key`` chains to their final key, using the latest ``change_id`` for each old key.

    Returns ``old_key``, ``final_key``, ``hops`` and ``endless``, which flags paths that are in or lead into a cycle.
    Each iteration uses pointer jumping to extend a path by the path starting at its current key. The unresolved path
    closest to its final key always resolves, so if an iteration resolves none, all remaining paths reach a cycle.
    """
    initial_paths = (
        changes.filter(has_valid_key("old_key") & has_valid_key("new_key"))
        .groupBy("old_key")
        .agg(F.max_by("new_key", "change_id").alias("reached"))
        .selectExpr("*", "1L AS hops", "false AS ended")
    )
    unresolved_count = F.expr("count_if(NOT ended)")
    paths = materialize(initial_paths, open=unresolved_count)
    prev_unresolved = None
    while paths.measures["open"] not in (0, prev_unresolved):
        with paths:
            paths, prev_unresolved = (
                materialize(_pointer_jump(paths), open=unresolved_count),
                paths.measures["open"],
            )
    return paths.rows.selectExpr(
        "old_key",
        "IF(ended, reached, NULL) AS final_key",
        "INT(IF(ended, hops, NULL)) AS hops",
        "NOT ended AS endless",
    )


def _pointer_jump(paths: Materialized) -> DataFrame:
    successors = paths.rows.selectExpr(
        "old_key AS reached", "struct(reached, hops, ended) AS onward"
    )
    active_paths = paths.rows.filter("NOT ended")
    # With a broadcast join, extra jumps need no shuffle and reduce the number of iterations.
    for _ in range(3 if fits_broadcast(paths.size) else 1):
        active_paths = join_unique(
            active_paths, successors, ["reached"], "left", paths.size
        ).selectExpr(
            "old_key",
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
    return active_paths.unionByName(paths.rows.filter("ended"))


def find_connected_components(links: DataFrame) -> DataFrame:
    """Group ``member`` values that share a ``link``, directly or transitively. Null links create no edges.

    Returns ``member``, ``group_id`` (the group's smallest member) and ``group_size``. Members are connected to their
    link's smallest member instead of pairwise, so the edge count stays linear even for links with millions of members.
    """
    pairs = materialize(links.select("member", "link").distinct())
    linked_pairs = pairs.rows.filter("link IS NOT NULL")
    min_members = linked_pairs.groupBy("link").agg(F.min("member").alias("parent"))
    edges = flatten_graph(
        join_unique(linked_pairs, min_members, ["link"], other_size=pairs.size)
    )

    members = pairs.rows.select("member").distinct().join(edges.rows, "member", "left")
    components = members.selectExpr("member", "coalesce(parent, member) AS group_id")
    sizes = edges.rows.groupBy(F.col("parent").alias("group_id")).agg(
        F.expr("count(*) + 1 AS group_size")
    )
    with_sizes = join_unique(components, sizes, ["group_id"], "left", edges.size)
    return with_sizes.selectExpr(
        "member", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def flatten_graph(undirected_edges: DataFrame) -> Materialized:
    """Reduce undirected (``member``, ``parent``) edges to one edge from each node to its component's smallest node.

    The smallest node of a component has no row of its own. Implements the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond".
    """
    directed_edges = undirected_edges.selectExpr(
        "greatest(member, parent) AS member", "least(member, parent) AS parent"
    )
    edges = materialize(directed_edges.filter("member <> parent").distinct())
    steps = cycle((_skip_to_grandparent, _keep_smallest_parent))
    unchanged_steps = 0
    while edges.count and unchanged_steps < 2:
        with edges:
            next_edges = (
                next(steps)(edges)
                .groupBy("member", "parent")
                .agg(F.bool_or("moved").alias("moved"))
            )
            edges = materialize(next_edges, moved=F.count_if("moved"))
        unchanged_steps = 0 if edges.measures["moved"] else unchanged_steps + 1
    return edges


def _skip_to_grandparent(edges: Materialized) -> DataFrame:
    grandparents = _smallest_parents(edges).withColumnRenamed("member", "parent")
    return join_unique(
        edges.rows, grandparents, ["parent"], "left", edges.size
    ).selectExpr(
        "member",
        "coalesce(smallest, parent) AS parent",
        "smallest IS NOT NULL AS moved",
    )


def _keep_smallest_parent(edges: Materialized) -> DataFrame:
    """Keep each member's smallest parent and attach its other parents to that one (the small-star step)."""
    return join_unique(
        edges.rows, _smallest_parents(edges), ["member"], other_size=edges.size
    ).selectExpr(
        "IF(parent = smallest, member, parent) AS member",
        "smallest AS parent",
        "parent <> smallest AS moved",
    )


def _smallest_parents(edges: Materialized) -> DataFrame:
    return edges.rows.groupBy("member").agg(F.min("parent").alias("smallest"))
