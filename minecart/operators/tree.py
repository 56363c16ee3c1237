"""Ancestor closure of a parent-pointer tree.

The closure has one row per (node, ancestor) with the number of steps
between them, the node itself included at distance 0.  It is grown one level
per iteration by joining the frontier with the parent table; the loop ends
when the frontier is empty, or after as many steps as there are nodes, which
also stops on a cycle.  Node tables such as a category tree are small and
fixed, so each step is a cheap join; roll-ups of large fact tables then become
one equi-join with the closure and one aggregation.  Each level and the
finished closure are checkpointed to ``spark.checkpoint.dir``, so the plans
built on the closure stay a few nodes deep instead of nesting every level,
and a lost executor does not replay the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minecart.session import checkpoint_dir


def ancestor_closure(nodes: DataFrame, node: str = "category_id", parent: str = "parent_id") -> DataFrame:
    """Rows (node, ancestor, distance, ancestor_parent, ancestor_known_parent).

    ``ancestor_parent`` is the ancestor's parent pointer; a chain stops at a
    root (null parent) or at a parent missing from ``nodes``.
    """
    checkpoint_dir(nodes.sparkSession)
    edges = nodes.select(F.col(node).alias("_a"), F.col(parent).alias("_p")).dropDuplicates(["_a"])
    ids = edges.select(F.col("_a").alias("_k"))
    # Parent pointers that lead to a known node.
    known = (edges.join(ids, edges["_p"] == ids["_k"], "left")
             .select("_a", "_p", F.col("_k").isNotNull().alias("_pk")))
    known = known.checkpoint(eager=True)
    level = known.select(F.col("_a").alias("node"), F.col("_a").alias("ancestor"), F.lit(0).alias("distance"))
    result = level
    max_steps = known.count()
    for step in range(1, max_steps + 1):
        level = (level.join(known, level["ancestor"] == known["_a"])
                 .filter(F.col("_pk"))
                 .select("node", F.col("_p").alias("ancestor"), F.lit(step).alias("distance")))
        level = level.checkpoint(eager=True)
        if level.isEmpty():
            break
        result = result.unionByName(level)
    return (result.join(known, result["ancestor"] == known["_a"])
            .select("node", "ancestor", "distance", F.col("_p").alias("ancestor_parent"),
                    F.col("_pk").alias("ancestor_parent_known"))
            .checkpoint(eager=True))


def roots(closure: DataFrame) -> DataFrame:
    """(node, root, depth) for nodes whose chain ends at a root (null parent)."""
    return (closure.filter(F.col("ancestor_parent").isNull())
            .select("node", F.col("ancestor").alias("root"), (F.col("distance") + 1).alias("depth")))
