"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every node of `edges` (`a`, `b`).

    Each round links every node's neighbours to the smallest one, first the
    larger neighbours, then the smaller ones, until nothing changes; the rounds
    grow with the logarithm of the graph. Loops and repeated edges do no harm.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = current.select("a").union(current.select("b")).distinct()
    current = current.where("a > b")
    known = None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b").where("a > b").distinct()
        current = small.checkpoint()
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    stars = current.groupBy("a").agg(F.min("b").alias("component"))
    return nodes.join(stars, "a", "left").select(F.col("a").alias("node"), F.coalesce("component", "a").alias("component"))
