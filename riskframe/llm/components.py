"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node reachable.

    Each round hangs larger neighbours, then smaller ones, on the smallest neighbour of a node until
    every component is a star. Hubs cost no more than other rows: minima combine before the shuffle,
    and Spark splits the joins of a frequent node.
    """

    def hung(links: DataFrame, larger: bool) -> DataFrame:
        """Links from each node's larger (or smaller) neighbours to the least node around it."""
        if larger:
            links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("of"), F.least("a", "m").alias("m"))
        joined = links.join(least, F.col("a") == F.col("of"))
        moved = joined.where("b > a" if larger else "b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            moved = moved.unionByName(least.select(F.col("of").alias("a"), F.col("m").alias("b")))
        return moved.where("a != b").distinct()

    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    for _ in range(max_rounds):
        links = saved(hung(hung(links, True), False), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
