"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.session import ensure_checkpoint_dir


def _with_least(edges: DataFrame) -> DataFrame:
    """``(a, b, least)``: each edge with the smallest of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return edges.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the least node it is connected to.

    Each round ties all larger neighbours of a node to its least neighbour, then
    all smaller ones, until every node hangs on its root. The number of rounds
    grows with the logarithm of the longest path, and every round is written
    to the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.filter("a <> b").select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).distinct().checkpoint()
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        tied = _with_least(large)
        small = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(tied.select("a", F.col("least").alias("b")))
        edges = small.filter("a <> b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
