"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.workspace import checkpoint_root


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each vertex to the smallest vertex among them and itself.

    ``larger`` moves the neighbours above the vertex, otherwise the vertex and
    those below it. Alternating the two keeps components and flattens them to
    stars.
    """
    if larger:
        around = edges.select(F.col("a").alias("v"), F.col("b").alias("u")).union(edges.select("b", "a"))
    else:
        around = edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    least = around.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
    both = around.join(least, "v")
    if larger:
        moved = both.where("u > v").select(F.col("u").alias("a"), F.col("m").alias("b"))
    else:
        moved = both.select(F.col("u").alias("a"), F.col("m").alias("b")).union(least.select("v", "m"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every vertex of ``edges(a, b)``; the root is the component's smallest vertex.

    Each step is checkpointed, so the plan stays short and a lost executor
    repeats one step only. An empty table gives an empty result; loops and
    repeated edges change nothing.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.select("a", "b").where("a != b").distinct().checkpoint()
    before = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            break
        before = seen
        now = _star(_star(now, True), False).checkpoint()
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
