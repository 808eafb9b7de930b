"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm.scratch import join_on_common_key, written


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return join_on_common_key(both.where("v > u"), smallest, "u", "smallest").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    # A node's smallest neighbour keeps its link to the node, all others get one to that neighbour.
    both = join_on_common_key(links, smallest, "a", "smallest")
    return both.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node that has a link to another one; root is the smallest node reached.

    links has two columns of one ordered type; links of a node to itself and rows
    with nulls count for nothing. Alternates two rewrites that pull nodes towards
    their smallest neighbour until nothing changes, which takes few passes even for
    long chains. Each pass is written, so a lost executor repeats one pass at most.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = written(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    if links.isEmpty():
        return links.toDF("node", "root")
    state = None
    while True:
        links = written(_small_star(_large_star(links)).distinct(), "links")
        last, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.toDF("node", "root")
