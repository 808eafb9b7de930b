"""Pairs that the graph suggests, and graph features against other graphs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.operators import overlap

# Citing papers of one middle paper that a task pairs with all papers it cites.
BLOCK = 1000
GRAPH_FEATURES = ("t_in_degree", "in_degree_diff", "common_neighbors", "jaccard")


def second_step_pairs(edges: DataFrame, years: DataFrame, write: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """(s_id, t_id, via): t is cited by `via` papers that s cites, and s is strictly newer than t.

    edges (s_id, t_id) may repeat; s and t need a year in years (paper_id, year), the middle
    paper does not. The citing papers of a middle paper are cut into blocks, and each block
    meets the cited ones in a task of its own, so that a much-cited paper fills no task.
    """
    edges = edges.distinct()
    citing = edges.join(years.select(F.col("paper_id").alias("s_id"), F.col("year").alias("s_year")), "s_id").where("s_year is not null")
    citing = write("citing_papers", citing.select("s_id", F.col("t_id").alias("middle"), "s_year"))
    cited = edges.join(years.select(F.col("paper_id").alias("t_id"), F.col("year").alias("t_year")), "t_id").where("t_year is not null")
    blocks = citing.groupBy("middle").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.max("s_year").alias("newest"))
    # Papers as new as the newest citing one can't be targets.
    cited = cited.withColumnRenamed("s_id", "middle").join(blocks, "middle").where("t_year < newest")
    cited = write("cited_papers", cited.select("middle", "t_id", "t_year", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    citing = citing.join(blocks, "middle").withColumn("block", F.pmod(F.xxhash64("s_id"), "blocks"))
    pairs = citing.join(cited, ["middle", "block"]).where("s_year > t_year")
    return pairs.groupBy("s_id", "t_id").agg(F.count("*").alias("via"))


def fold_of(one: str, other: str, folds: int) -> Column:
    """The fold of two linked papers, whichever of them cites the other."""
    return F.pmod(F.col(one) + F.col(other), F.lit(folds))


def graph_features_by_fold(features: DataFrame, adjacency: DataFrame, folds: int) -> DataFrame:
    """Replace each graph feature by an array, whose entry k holds for the graph without fold k.

    adjacency is graph.adjacency of the whole graph. All its links between two papers are in
    one fold, so the neighbours that a pair shares are looked up once and counted for every
    fold, instead of once in each of the smaller graphs.
    """
    linked = adjacency.withColumn("fold", fold_of("id", "nbr", folds)).where("fold is not null")
    left_in = [F.col("fold") != k for k in range(folds)]
    stats = linked.groupBy("id").agg(
        F.sum("in_mult").alias("in_degree"),
        F.count("*").alias("n_distinct"),
        F.array(*[F.sum(F.when(kept, F.col("in_mult")).otherwise(0)).cast("int") for kept in left_in]).alias("in_degrees"),
        F.array(*[F.count_if(kept).cast("int") for kept in left_in]).alias("sizes"),
    )
    links, profiles = overlap.restrict_profile(linked, stats)
    pairs, rows = features.select("s_id", "t_id").distinct(), features.drop(*GRAPH_FEATURES)
    for end in ("s", "t"):
        pairs = pairs.join(profiles.select(F.col("id").alias(f"{end}_id"), F.col("n_distinct").alias(f"{end}_nd")), f"{end}_id")
        at_end = stats.select(F.col("id").alias(f"{end}_id"), F.col("in_degrees").alias(f"{end}_in_degrees"), F.col("sizes").alias(f"{end}_sizes"))
        rows = rows.join(at_end, f"{end}_id", "left")
    both_in = [(fold_of("s_id", "nbr", folds) != k) & (fold_of("t_id", "nbr", folds) != k) for k in range(folds)]
    shared = overlap.shared_neighbors(pairs, links).groupBy("s_id", "t_id").agg(
        F.array(*[F.sum(F.when(kept, F.least("m_lo", "m_hi")).otherwise(0)).cast("int") for kept in both_in]).alias("common"),
        F.array(*[F.count_if(kept).cast("int") for kept in both_in]).alias("shared"),
    )

    found = {name: [] for name in GRAPH_FEATURES}
    for k in range(folds):
        s_in, t_in, s_size, t_size, common, both = (
            F.coalesce(F.get(c, F.lit(k)), F.lit(0)) for c in ("s_in_degrees", "t_in_degrees", "s_sizes", "t_sizes", "common", "shared")
        )
        # As in the whole graph, papers that nobody cites share no neighbours.
        cited = (s_in > 0) & (t_in > 0)
        found["t_in_degree"].append(t_in)
        found["in_degree_diff"].append(t_in - s_in)
        found["common_neighbors"].append(F.when(cited, common).otherwise(0))
        found["jaccard"].append(F.when(cited, common / (s_size + t_size - both)).otherwise(0.0))
    rows = rows.join(shared, ["s_id", "t_id"], "left")
    return rows.withColumns({name: F.array(*values) for name, values in found.items()}).select(*features.columns)


def without_fold(by_fold: DataFrame, fold: int) -> DataFrame:
    """The feature table against the graph without one fold, from graph_features_by_fold."""
    return by_fold.withColumns({name: F.get(name, F.lit(fold)) for name in GRAPH_FEATURES})
