"""Traverse record graphs of any depth in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, which truncates its lineage and survives executor loss.
Every join has one side that is unique on the join key, so the rows of high-degree nodes never fan out,
and hot keys are salted, so those rows are spread across tasks.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from daybook.operators.skew import HotKeys
from daybook.runtime.workspace import new_folder, stored


def resolve_roots(links: DataFrame) -> DataFrame:
    """Find the root of each unique ``node`` by following its ``parent`` links.

    A parent that does not exist as a node is treated as null. Returns ``node``, ``root`` and ``depth``;
    the last two are null if the path leads into a cycle.

    Uses pointer jumping: each iteration doubles the distance covered from an unresolved node. Depths are
    contiguous, so once an iteration resolves nothing, all remaining nodes lead into a cycle.
    """
    checkpoint_dir = new_folder(links.sparkSession, "roots")
    frontier = _init_ancestors(
        stored(links.select("node", "parent"), f"{checkpoint_dir}/links")
    )
    resolved = frontier.where(lit(False))
    for iteration in count():
        frontier = stored(frontier, f"{checkpoint_dir}/pass-{iteration}")
        resolved = resolved.unionByName(frontier.where("done"))
        pending = frontier.where(~col("done"))
        n_done, n_pending = frontier.agg(
            count_if("done"), count_if(~col("done"))
        ).first()
        if not (n_done and n_pending):
            unresolved = pending.select("node")
            return resolved.select("node", "root", "depth").unionByName(
                unresolved, allowMissingColumns=True
            )

        parents = resolved.unionByName(pending).where("is_parent")
        ancestors = parents.select(
            col("node").alias("root"), struct("root", "depth", "done").alias("ahead")
        )
        joined = HotKeys(pending, "root", n_pending).join(
            pending, ancestors, "root", spread_by="node"
        )
        depth = col("depth") + col("ahead.depth")
        frontier = joined.select(
            "node", "is_parent", "ahead.root", depth.alias("depth"), "ahead.done"
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with its ``component``, identified by a member node.

    Each iteration contracts neighbourhoods and drops their internal edges, so the graph shrinks by a
    constant factor per iteration regardless of its diameter. Nodes with only a self-loop are excluded.
    """
    checkpoint_dir = new_folder(edges.sparkSession, "components")
    bidirectional = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    edges = stored(
        edges.where(col("a") != col("b")).select(inline(bidirectional)),
        f"{checkpoint_dir}/edges",
    )
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).where(
        lit(False)
    )

    contractions = []
    while n_edges := edges.count():
        iteration = len(contractions)
        hot_keys = HotKeys(edges, "a", n_edges)
        mapping = stored(
            _merge_neighbourhoods(edges, hot_keys, seed=iteration),
            f"{checkpoint_dir}/merged-{iteration}",
        )
        relabelled = hot_keys.join(
            edges, mapping.toDF("a", "new_a"), "a", spread_by="b"
        )
        relabelled = hot_keys.join(
            relabelled, mapping.toDF("b", "new_b"), "b", spread_by="a"
        )
        contracted_edges = (
            relabelled.select("new_a", "new_b")
            .toDF("a", "b")
            .where(col("a") != col("b"))
        )
        edges = stored(
            contracted_edges.distinct(), f"{checkpoint_dir}/edges-{iteration}"
        )
        contractions.append((mapping, n_edges))

    for mapping, n_edges in reversed(contractions):
        joined = HotKeys(mapping, "into", n_edges).join(
            mapping, labels.toDF("into", "component"), "into", "node", "left"
        )
        labels = joined.select("node", coalesce("component", "into").alias("component"))
    return labels


def _init_ancestors(links: DataFrame) -> DataFrame:
    """Point each node at its parent and mark roots as ``done``. Only ``is_parent`` nodes are looked up later."""
    is_parent = lit(True).alias("is_parent")
    parent_ids = links.select(col("parent").alias("node"), is_parent).distinct()
    nodes = links.join(parent_ids, "node", "left")
    # Nodes without a parent join on their own id to avoid skew on the null key.
    join_key = coalesce("parent", "node").alias("sought")
    parents = nodes.where("is_parent").select(
        col("node").alias("sought"), lit(True).alias("found")
    )
    joined = HotKeys(links.select(join_key), "sought").join(
        nodes.select("*", join_key), parents, "sought", "node", "left"
    )
    is_root = col("parent").isNull() | col("found").isNull()
    root = when(is_root, col("node")).otherwise(col("parent"))
    return joined.select(
        "node",
        "is_parent",
        root.alias("root"),
        (~is_root).cast("long").alias("depth"),
        is_root.alias("done"),
    )


def _merge_neighbourhoods(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Map each ``node`` ``into`` its min-hash neighbour or that neighbour's own, whichever hashes lower."""

    def sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("rank"), col(node).alias("node"))

    one_hop = edges.groupBy(col("a").alias("node")).agg(
        F.min(sort_key("b")).node.alias("first")
    )
    two_hop = hot_keys.join(
        one_hop, one_hop.toDF("first", "second"), "first", spread_by="node"
    )
    return two_hop.select(
        "node", least(sort_key("first"), sort_key("second")).node.alias("into")
    )
