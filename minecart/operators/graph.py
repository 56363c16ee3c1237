"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both loop on the driver over iterations only; every iteration is a
distributed join and aggregation.  Lineage is cut with ``checkpoint()`` in the
shared checkpoint folder every few iterations, so a lost executor recomputes
at most a few steps and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minecart.operators.ranking import with_totals
from minecart.session import checkpoint_dir, settled

CHECKPOINT_EVERY = 5


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300) -> DataFrame:
    """PageRank with weighted out-edges and dangling mass spread evenly.

    r(b) = (1 - d)/N + d * (sum over a->b of r(a) w(a,b)/W(a) + D/N), where D is
    the rank held by nodes without out-edges.  Iterates until the total
    absolute change is below ``tol``.  Returns (node, rank).
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    out_w = edges.groupBy(src).agg(F.sum(weight).alias("_W"))
    norm = (edges.join(out_w, src).select(F.col(src).alias("_a"), F.col(dst).alias("_b"),
                                          (F.col(weight) / F.col("_W")).alias("_p"))
            .checkpoint(eager=True))
    # Kept by source in as many parts as a join has, so that only ranks and flows move in each iteration.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = norm.repartition(parts, "_a").persist()
    kept.count()
    nodes = (norm.select(F.col("_a").alias("node")).union(norm.select(F.col("_b").alias("node")))
             .distinct())
    has_out = out_w.select(F.col(src).alias("node"), F.lit(True).alias("_out"))
    nodes = nodes.join(has_out, "node", "left").select("node", F.col("_out").isNotNull().alias("_out"))
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).cache()
    held = [ranks]
    for i in range(1, max_iter + 1):
        dangling = ranks.filter(~F.col("_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_D"))
        flow = (ranks.join(kept, ranks["node"] == kept["_a"])
                .groupBy(F.col("_b").alias("node")).agg(F.sum(F.col("rank") * F.col("_p")).alias("_in")))
        new = (with_totals(nodes.join(flow, "node", "left"), dangling)
               .select("node", "_out", ((1 - damping) / n + damping * (F.coalesce("_in", F.lit(0.0)) + F.col("_D") / n))
                       .alias("rank")))
        if i % CHECKPOINT_EVERY:
            # Cached, not yet computed: the next checkpoint computes the
            # intermediate iterations once each.
            ranks = new.cache()
            held.append(ranks)
            continue
        new = new.checkpoint(eager=True)
        delta = (new.join(ranks.select("node", F.col("rank").alias("_old")), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0])
        for df in held:
            df.unpersist()
        held = []
        ranks = new
        if delta < tol:
            break
    kept.unpersist()
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame, left: str = "u", right: str = "v", max_rounds: int = 100) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex id of
    its component.  Returns (vertex, component).

    Alternates two steps that keep components as they are.  The large star
    links each vertex's greater neighbours to the smallest vertex around it,
    the small star its smaller ones.  Paths shrink to a fraction in each round,
    so even a chain of a million vertices takes a few dozen rounds, not one for
    each link.  At the end every edge leads to its component's smallest vertex.
    """
    a, b = F.col(left), F.col(right)
    vertices = edges.select(a.alias("vertex")).union(edges.select(b)).distinct()
    # Edges go from the greater vertex to the smaller one.
    links = settled(edges.filter(a != b).select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y")).distinct())
    before = None
    for _ in range(max_rounds):
        both = links.union(links.select("y", "x"))
        least = both.groupBy("x").agg(F.least("x", F.min("y")).alias("m"))
        large = both.join(least, "x").filter(F.col("y") > F.col("x")).select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
        large = settled(large)
        least = large.groupBy("x").agg(F.min("y").alias("m"))
        small = large.join(least, "x").filter(F.col("y") > F.col("m")).select(F.col("y").alias("x"), F.col("m").alias("y"))
        links = settled(small.union(least).distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("x", "y"))).first()
        if state == before:
            return (vertices.join(links, F.col("vertex") == F.col("x"), "left")
                    .select("vertex", F.coalesce("y", F.col("vertex")).alias("component")))
        before = state
    raise RuntimeError(f"no stable components after {max_rounds} rounds")
