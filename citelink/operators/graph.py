"""The citation graph as an edge table: vertices, in-degrees, neighbour bags.

Edges are rows (s_id, t_id): s_id cites t_id. Repeated edges and loops are
kept, so neighbour lists are bags. The per-vertex work is done on an
adjacency table with one row per (vertex, neighbour) and the multiplicity of
that link; it is aggregated on the composite key with a partial map-side step,
so even a vertex holding a large share of all edges is spread over many tasks.
Arrays are only built where a caller asks for the lists themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Length of a neighbour list per copy of it that pairs are joined with.
BLOCK = 1000


def positive_edges(pairs: DataFrame) -> DataFrame:
    """Edges of the training graph: pairs labelled 1, repeats included."""
    return pairs.filter(F.col("label") == 1).select("s_id", "t_id")


def feed_edges(citations: DataFrame) -> DataFrame:
    """Edges of the delivered citation feed, every row counted."""
    return citations.select(F.col("citing_id").alias("s_id"), F.col("cited_id").alias("t_id"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids that are an endpoint of at least one edge."""
    return (
        edges.select(F.col("s_id").alias("id"))
        .unionByName(edges.select(F.col("t_id").alias("id")))
        .distinct()
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per cited id; a repeated edge counts each time, a loop once."""
    return edges.groupBy(F.col("t_id").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("in_degree"))


def adjacency(edges: DataFrame) -> DataFrame:
    """One row per (id, nbr) linked in either direction.

    mult is how often nbr occurs in the bag of id (a loop adds its own id
    twice), in_mult how many of those links are edges into id.
    """
    forward = edges.select(F.col("s_id").alias("id"), F.col("t_id").alias("nbr"), F.lit(0).alias("incoming"))
    backward = edges.select(F.col("t_id").alias("id"), F.col("s_id").alias("nbr"), F.lit(1).alias("incoming"))
    return (
        forward.unionByName(backward)
        .groupBy("id", "nbr")
        .agg(F.count(F.lit(1)).cast("int").alias("mult"), F.sum("incoming").cast("int").alias("in_mult"))
    )


def vertex_stats(adj: DataFrame) -> DataFrame:
    """Per vertex: in_degree, distinct neighbour count and bag size."""
    return adj.groupBy("id").agg(
        F.sum("in_mult").cast("int").alias("in_degree"),
        F.count(F.lit(1)).cast("int").alias("n_distinct"),
        F.sum("mult").cast("int").alias("n_bag"),
    )


def _bag_from_counts(entries) -> F.Column:
    """Ascending bag from an array of (nbr, mult) structs."""
    return F.flatten(F.transform(F.array_sort(entries), lambda e: F.array_repeat(e["nbr"], e["mult"])))


def neighbor_lists(edges: DataFrame, distinct: bool = False) -> DataFrame:
    """Per vertex, the ascending bag (or with distinct=True, set) of linked ids."""
    grouped = adjacency(edges).groupBy("id").agg(F.collect_list(F.struct("nbr", "mult")).alias("entries"))
    if distinct:
        neighbors = F.array_sort(F.transform("entries", lambda e: e["nbr"]))
    else:
        neighbors = _bag_from_counts(F.col("entries"))
    return grouped.select("id", neighbors.alias("neighbors"))


def vertex_profile(
    edges: DataFrame | None, keep_uncited: bool = False, degree_type: str = "int", adj: DataFrame | None = None
) -> DataFrame:
    """In-degree and ascending neighbour bag per vertex, in one aggregation.

    By default only vertices cited at least once have a profile, so a vertex
    that cites but is never cited loses its list. keep_uncited=True keeps it
    with in_degree 0. adj is an optional precomputed adjacency table of edges.
    """
    grouped = (adjacency(edges) if adj is None else adj).groupBy("id").agg(
        F.sum("in_mult").alias("in_degree"),
        F.collect_list(F.struct("nbr", "mult")).alias("entries"),
    )
    if not keep_uncited:
        grouped = grouped.filter(F.col("in_degree") > 0)
    return grouped.select(
        "id",
        F.col("in_degree").cast(degree_type).alias("in_degree"),
        _bag_from_counts(F.col("entries")).alias("neighbors"),
    )


def attach_profiles(pairs: DataFrame, adj: DataFrame, stats: DataFrame) -> DataFrame:
    """Add both endpoints' in-degree (0 without profile) and neighbour bag (null without) to each pair row.

    The more pairs name a paper, the longer is its list, so the lists in the result grow much
    faster than the pairs. Rows are therefore never moved with a long list: each pair gets its
    shorter list first and its longer one last. Pairs that name a paper with a long list are cut
    into blocks, each with a copy of the list, so that the paper is spread over many tasks.
    """
    cited = stats.filter(F.col("in_degree") > 0)
    for end in ("s", "t"):
        at_end = cited.select(F.col("id").alias(f"{end}_id"), F.col("in_degree").alias(f"{end}_in_degree"), F.col("n_bag").alias(f"{end}_length"))
        pairs = pairs.join(at_end, f"{end}_id", "left")
    s_length, t_length = F.coalesce("s_length", F.lit(0)), F.coalesce("t_length", F.lit(0))
    rows = pairs.withColumn("t_longer", t_length >= s_length)
    rows = rows.withColumn("shorter", F.when(F.col("t_longer"), F.col("s_id")).otherwise(F.col("t_id")))
    rows = rows.withColumn("longer", F.when(F.col("t_longer"), F.col("t_id")).otherwise(F.col("s_id")))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("shorter"), F.floor(F.greatest(s_length, t_length) / BLOCK) + 1))

    lists = vertex_profile(None, adj=adj).select("id", "neighbors")
    copies = lists.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.size("neighbors") / BLOCK))))
    rows = rows.join(lists.select(F.col("id").alias("shorter"), F.col("neighbors").alias("shorter_list")), "shorter", "left")
    rows = rows.join(copies.select(F.col("id").alias("longer"), "block", F.col("neighbors").alias("longer_list")), ["longer", "block"], "left")
    return rows.select(
        *[c for c in pairs.columns if c not in ("s_in_degree", "t_in_degree", "s_length", "t_length")],
        F.coalesce("s_in_degree", F.lit(0)).alias("s_in_degree"),
        F.coalesce("t_in_degree", F.lit(0)).alias("t_in_degree"),
        F.when(F.col("t_longer"), F.col("shorter_list")).otherwise(F.col("longer_list")).alias("s_neighbors"),
        F.when(F.col("t_longer"), F.col("longer_list")).otherwise(F.col("shorter_list")).alias("t_neighbors"),
    )
