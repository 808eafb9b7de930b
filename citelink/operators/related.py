"""Papers that are cited together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelink.operators.overlap import shared_neighbors

# Citing papers with longer reference lists than this are only paired up where it can matter.
LONG_LIST = 100
# Entries of a long list that a task pairs with the whole list.
BLOCK = 1000


def _similarity(together: Column) -> Column:
    return together / (F.col("size") + F.col("other_size") - together)


def _first(rows: DataFrame, k: int) -> DataFrame:
    """Rank each paper's rows by similarity, equal ones by smaller other paper, and keep k."""
    order = Window.partitionBy("paper_id").orderBy(F.desc("similarity"), F.asc("other_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def pairs_in_lists(listed: DataFrame) -> DataFrame:
    """Every two papers of each reference list, the one with fewer citers as paper_id.

    listed has a row per list and paper, with size and in_long of the paper. Lists are short,
    so each is held in one row. A paper is sent to its pairs once per list, along with all its
    partners there. These have at least as many citers, so a much-cited paper gets few pairs
    of its own. The result is partitioned by paper_id.
    """
    papers = listed.groupBy("citing_id").agg(F.array_sort(F.collect_list(F.struct("size", "paper_id", "in_long"))).alias("papers"))
    papers = papers.select("papers", F.posexplode("papers").alias("place", "paper")).where(F.col("place") + 1 < F.size("papers"))
    partners = F.slice("papers", F.col("place") + 2, F.size("papers"))
    packed = papers.select("paper.*", *[partners[c].alias(c + "s") for c in ("paper_id", "size", "in_long")]).repartition("paper_id")
    return packed.select(
        "paper_id", "size", "in_long", F.inline(F.arrays_zip("paper_ids", "sizes", "in_longs")).alias("other_id", "other_size", "other_in_long")
    )


def related_papers(citations: DataFrame, write: Callable[[str, DataFrame], DataFrame], k: int = 10, long_list: int = LONG_LIST) -> DataFrame:
    """(paper_id, rank, related_id, together, similarity): the k papers whose citers overlap most.

    similarity is the number of shared citers (together) divided by the number of papers that
    cite either; repeated rows count once. The result is exact.

    A reference list of n papers links n * n / 2 pairs, so lists are treated by length. Pairs
    in short lists are all counted. The k best of them give each paper a similarity that its
    related papers must reach. The long lists then only matter for pairs which could reach it
    if they shared every long list that both are in. Long lists are paired block by block.
    """
    edges = write("edges", citations.select("citing_id", "cited_id").distinct())
    lengths = write("list_lengths", edges.groupBy("citing_id").agg((F.count("*") > long_list).alias("long")))
    edges = write("marked_edges", edges.join(lengths, "citing_id"))
    sizes = write("citer_counts", edges.groupBy("cited_id").agg(F.count("*").alias("size"), F.count_if("long").alias("in_long")))
    listed = write("listed", edges.join(sizes, "cited_id").withColumnRenamed("cited_id", "paper_id"))
    pair = ["paper_id", "other_id", "size", "other_size", "in_long", "other_in_long"]

    short = write("short_pairs", pairs_in_lists(listed.where("not long")).groupBy(*pair).agg(F.count("*").alias("together")))
    turned = [F.col(b).alias(a) for a, b in zip(pair, ["other_id", "paper_id", "other_size", "size", "other_in_long", "in_long"])]
    short = short.unionByName(short.select(*turned, "together"))

    best_first = Window.partitionBy("paper_id").orderBy(F.desc("reached"))
    reached = short.select("paper_id", _similarity(F.col("together")).alias("reached"))
    reached = reached.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).where(F.col("rank") == k)
    reached = write("reached", reached.select("paper_id", "reached"))
    needed = F.coalesce("reached", F.lit(0.0))
    in_both = F.least("in_long", "other_in_long")

    open_pairs = short.join(reached, "paper_id", "left").where(_similarity(F.col("together") + in_both) >= needed).drop("reached")
    open_pairs = write("open_pairs", open_pairs)
    long_edges = edges.where("long").select(F.col("cited_id").alias("id"), F.col("citing_id").alias("nbr"), F.lit(1).alias("mult"))
    looked_up = open_pairs.where(in_both > 0).select(
        F.col("paper_id").alias("s_id"), F.col("other_id").alias("t_id"), F.col("in_long").alias("s_nd"), F.col("other_in_long").alias("t_nd")
    )
    more = shared_neighbors(looked_up, long_edges).groupBy(F.col("s_id").alias("paper_id"), F.col("t_id").alias("other_id")).agg(F.count("*").alias("together"))

    # Pairs that may meet in long lists only. One that also meets in short lists is counted
    # too low here, and its full count is among the pairs above if it can matter.
    blocks = edges.where("long").groupBy("citing_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = write("long_lists", blocks)
    seekers = listed.where("long").drop("long").join(reached, "paper_id", "left").where(F.col("in_long") / F.col("size") >= needed)
    seekers = seekers.join(blocks, "citing_id").withColumn("block", F.pmod(F.xxhash64("paper_id"), "blocks")).drop("blocks")
    others = listed.select("citing_id", "long", F.col("paper_id").alias("other_id"), F.col("size").alias("other_size"), F.col("in_long").alias("other_in_long"))
    offered = others.where("long").drop("long").join(blocks, "citing_id")
    offered = offered.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    met = seekers.join(offered, ["citing_id", "block"]).where(F.col("paper_id") != F.col("other_id")).where(_similarity(in_both) >= needed)
    met = met.groupBy(*pair).agg(F.count("*").alias("met"))

    found = open_pairs.unionByName(more, allowMissingColumns=True).unionByName(met, allowMissingColumns=True)
    found = found.groupBy("paper_id", "other_id").agg(
        F.max("size").alias("size"), F.max("other_size").alias("other_size"), F.greatest(F.sum("together"), F.max("met")).alias("together")
    )
    best = _first(found.withColumn("similarity", _similarity(F.col("together"))), k)
    return best.select("paper_id", "rank", F.col("other_id").alias("related_id"), "together", "similarity")
