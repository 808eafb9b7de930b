"""Shared neighbours of paper pairs, computed with joins instead of arrays.

Copying whole neighbour lists onto every pair would replicate the list of a
heavily cited paper onto every pair that names it. Instead each distinct pair
is expanded from its endpoint with fewer distinct neighbours, and each of
those neighbours is looked up on the other endpoint by the composite key
(id, nbr), which is unique in the adjacency table. The work per pair is
bounded by the smaller neighbourhood, and no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.operators import graph


def profiled_adjacency(edges: DataFrame, keep_uncited: bool = False, distinct: bool = False):
    """Adjacency rows, and per-vertex stats of the vertices that have a profile.

    By default only vertices cited at least once have a profile. With
    distinct=True every multiplicity is 1 (set semantics).
    """
    adj = graph.adjacency(edges)
    return restrict_profile(adj, graph.vertex_stats(adj), keep_uncited=keep_uncited, distinct=distinct)


def restrict_profile(adj: DataFrame, stats: DataFrame, keep_uncited: bool = False, distinct: bool = False):
    """Adjacency and stats for neighbor_overlap; by default only cited vertices keep a profile."""
    if not keep_uncited:
        # The adjacency stays whole: pairs are only expanded where both ends have a profile.
        stats = stats.filter(F.col("in_degree") > 0)
    if distinct:
        adj = adj.withColumn("mult", F.lit(1))
    return adj.select("id", "nbr", "mult"), stats.select("id", "in_degree", "n_distinct")


def shared_neighbors(profiled_pairs: DataFrame, adj: DataFrame) -> DataFrame:
    """(s_id, t_id, nbr, m_lo, m_hi): one row per distinct neighbour both endpoints have.

    profiled_pairs carries s_nd and t_nd (distinct neighbour counts, null
    without a profile); pairs with a missing profile give no rows. Each pair
    is expanded from its endpoint with fewer distinct neighbours and looked up
    on the other by the unique key (id, nbr).
    """
    both = profiled_pairs.filter(F.col("s_nd").isNotNull() & F.col("t_nd").isNotNull())
    s_is_low = F.col("s_nd") <= F.col("t_nd")
    seeds = both.select(
        "s_id",
        "t_id",
        F.when(s_is_low, F.col("s_id")).otherwise(F.col("t_id")).alias("lo"),
        F.when(s_is_low, F.col("t_id")).otherwise(F.col("s_id")).alias("hi"),
    )
    lo_adj = adj.select(F.col("id").alias("lo"), "nbr", F.col("mult").alias("m_lo"))
    hi_adj = adj.select(F.col("id").alias("hi"), "nbr", F.col("mult").alias("m_hi"))
    return seeds.join(lo_adj, "lo").join(hi_adj, ["hi", "nbr"]).select("s_id", "t_id", "nbr", "m_lo", "m_hi")


def neighbor_overlap(pairs: DataFrame, adj: DataFrame, stats: DataFrame) -> DataFrame:
    """common_neighbors and jaccard for each distinct (s_id, t_id) of pairs.

    common_neighbors is the bag overlap (sum of the smaller multiplicity over
    shared neighbours); jaccard divides it by the number of distinct ids in
    either list, so it can exceed 1 for bags. Both are 0 when either endpoint
    has no profile. Also returns each endpoint's in_degree (0 without profile).
    """
    p = pairs.select("s_id", "t_id").distinct()
    s_stats = stats.select(F.col("id").alias("s_id"), F.col("in_degree").alias("s_in_degree"), F.col("n_distinct").alias("s_nd"))
    t_stats = stats.select(F.col("id").alias("t_id"), F.col("in_degree").alias("t_in_degree"), F.col("n_distinct").alias("t_nd"))
    p = p.join(s_stats, "s_id", "left").join(t_stats, "t_id", "left")

    shared = (
        shared_neighbors(p, adj)
        .groupBy("s_id", "t_id")
        .agg(
            F.sum(F.least("m_lo", "m_hi")).cast("int").alias("common"),
            F.count(F.lit(1)).cast("int").alias("shared_distinct"),
        )
    )
    profiled = F.col("s_nd").isNotNull() & F.col("t_nd").isNotNull()
    common = F.coalesce(F.col("common"), F.lit(0))
    union_size = F.col("s_nd") + F.col("t_nd") - F.coalesce(F.col("shared_distinct"), F.lit(0))
    return p.join(shared, ["s_id", "t_id"], "left").select(
        "s_id",
        "t_id",
        F.coalesce(F.col("s_in_degree"), F.lit(0)).cast("int").alias("s_in_degree"),
        F.coalesce(F.col("t_in_degree"), F.lit(0)).cast("int").alias("t_in_degree"),
        F.when(profiled, common).otherwise(F.lit(0)).cast("int").alias("common_neighbors"),
        F.when(profiled, common / union_size).otherwise(F.lit(0.0)).cast("double").alias("jaccard"),
    )


def pair_overlap(
    pairs: DataFrame,
    edges: DataFrame,
    keep_uncited: bool = False,
    distinct: bool = False,
    adjacency: DataFrame | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Overlap features of each distinct pair against the graph of edges.

    adjacency and stats, when given, are precomputed graph.adjacency and
    graph.vertex_stats tables of the same edges (for example written once).
    """
    if adjacency is None:
        adj, prof = profiled_adjacency(edges, keep_uncited=keep_uncited, distinct=distinct)
    else:
        stats = graph.vertex_stats(adjacency) if stats is None else stats
        adj, prof = restrict_profile(adjacency, stats, keep_uncited=keep_uncited, distinct=distinct)
    return neighbor_overlap(pairs, adj, prof)


def adamic_adar(pairs: DataFrame, adjacency: DataFrame, stats: DataFrame) -> DataFrame:
    """(s_id, t_id, adamic_adar) for each distinct pair, against a full adjacency table.

    Sum over the distinct neighbours z both endpoints share of 1 / ln(d(z)),
    where d(z) is the number of distinct neighbours of z in the whole graph;
    a shared neighbour with d(z) < 2 adds 0. Endpoints never cited have no
    profile and score 0, as for the set form of common_neighbors. The degree
    of z is attached by a join on z, so a hub shared by many pairs is one row
    on the small side of that join.
    """
    adj, prof = restrict_profile(adjacency, stats)
    p = pairs.select("s_id", "t_id").distinct()
    p = p.join(prof.select(F.col("id").alias("s_id"), F.col("n_distinct").alias("s_nd")), "s_id", "left").join(
        prof.select(F.col("id").alias("t_id"), F.col("n_distinct").alias("t_nd")), "t_id", "left"
    )
    degree = stats.select(F.col("id").alias("nbr"), F.col("n_distinct").alias("d"))
    weight = F.when(F.col("d") >= 2, F.lit(1.0) / F.log(F.col("d").cast("double"))).otherwise(F.lit(0.0))
    scores = (
        shared_neighbors(p, adj)
        .join(degree, "nbr")
        .groupBy("s_id", "t_id")
        .agg(F.sum(weight).alias("score"))
    )
    return p.join(scores, ["s_id", "t_id"], "left").select(
        "s_id", "t_id", F.coalesce(F.col("score"), F.lit(0.0)).cast("double").alias("adamic_adar")
    )
