"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.store import stored


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours to its smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = both.join(least, "a")
    kept = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else linked.select(
        F.col("b").alias("a"), F.col("low").alias("b")
    ).unionByName(least.select("a", F.col("low").alias("b")))
    return kept.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has a link.

    `edges` has bigint columns a and b in either order; self-links and
    repeated links do no harm. Every round writes the contracted links to the
    shared folder; there are about as many rounds as the logarithm of the
    longest path.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    size = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    state = links.agg(size).first()[0]
    while state[0]:
        links = stored(_contract(_contract(links, larger=True), larger=False), "links")
        before, state = state, links.agg(size).first()[0]
        if before == state:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
