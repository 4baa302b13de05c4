"""Connected components of an edge list, as iterated DataFrame joins.

Each round hooks every node that still has an edge to the smallest of
itself and its neighbours, flattens those pointers by pointer jumping until
every node points at the root of its tree, and then contracts the graph:
every edge is replaced by the edge between the roots of its ends, and edges
inside one tree disappear. Every node with an edge ends the round in a tree
of at least two nodes, so the number of nodes with edges at least halves per
round, and the edge list shrinks with it. The smallest node of a component
never hooks anywhere else, so it is the component's final label.

Every step is a join or an aggregate spread by node, so no component has to
fit in one task. Intermediate tables are checkpointed to the session's
checkpoint folder, which keeps plans short and lets a lost executor
recompute only the current step.

Node ids may be any orderable type, including structs, so composite keys
need no surrogate ids (and no hash collisions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.session import checkpoint_dir


def _flatten(parent: DataFrame) -> DataFrame:
    """Follow (node, parent) pointers until every node points at a root (a node that is its own parent)."""
    while True:
        grand = parent.select(F.col("node").alias("_p"), F.col("parent").alias("_gp"))
        jumped = (
            parent.join(grand, parent["parent"] == grand["_p"], "left")
            .select("node", F.coalesce(F.col("_gp"), F.col("parent")).alias("parent"))
            .checkpoint(eager=True)
        )
        moved = jumped.join(parent.select("node", F.col("parent").alias("_old")), "node").filter(
            F.col("parent") != F.col("_old")
        )
        parent = jumped
        if moved.isEmpty():
            return parent


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, label) for every node of an edge, label = smallest node of its component."""
    checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a") != F.col("b"))
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint(eager=True)
    labels = None
    while not e.isEmpty():
        hooked = (
            e.groupBy("a")
            .agg(F.min("b").alias("_m"))
            .select(F.col("a").alias("node"), F.least(F.col("a"), F.col("_m")).alias("parent"))
        )
        roots = _flatten(hooked)
        if labels is None:
            labels = roots.select("node", F.col("parent").alias("label"))
        else:
            step = roots.select(F.col("node").alias("_r"), F.col("parent").alias("_root"))
            labels = (
                labels.join(step, labels["label"] == step["_r"], "left")
                .select("node", F.coalesce(F.col("_root"), F.col("label")).alias("label"))
                .checkpoint(eager=True)
            )
        ra = roots.select(F.col("node").alias("a"), F.col("parent").alias("_ra"))
        rb = roots.select(F.col("node").alias("b"), F.col("parent").alias("_rb"))
        e = (
            e.join(ra, "a")
            .join(rb, "b")
            .select(F.col("_ra").alias("a"), F.col("_rb").alias("b"))
            .filter(F.col("a") != F.col("b"))
            .distinct()
            .checkpoint(eager=True)
        )
    if labels is None:
        schema = edges.select(F.col(src).alias("node"), F.col(src).alias("label")).schema
        return edges.sparkSession.createDataFrame([], schema)
    return labels
