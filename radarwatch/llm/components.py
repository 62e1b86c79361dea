"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radarwatch.llm.common import keep


def components(links: DataFrame) -> DataFrame:
    """The smallest `node` reachable from each linked node, as `component`.

    `links` has two long columns `a` and `b`, in any order, repeats allowed. Nodes alternately hand
    their larger and their smaller neighbours to the smallest neighbour they know, until every node
    points to the smallest of its component. Each step is written to the shared folder.
    """
    pairs = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = keep(smaller.union(lowest).distinct(), "links")
        before, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = pairs.select(F.col("b").alias("node")).distinct()
            return pairs.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
