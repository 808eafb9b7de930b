"""Pair tables: labels, endpoint attributes, filters and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def double_labels(pairs: DataFrame) -> DataFrame:
    """Training pairs with the integer label as a double."""
    return pairs.select("s_id", "t_id", F.col("label").cast("double").alias("label"))


def truth_edges(citations: DataFrame) -> DataFrame:
    """The citation feed as labelled true edges, one per feed row."""
    return citations.select(
        F.col("citing_id").alias("s_id"), F.col("cited_id").alias("t_id"), F.lit(1.0).alias("label")
    )


def label_candidates(candidates: DataFrame, truth: DataFrame) -> DataFrame:
    """Label each candidate 1.0 per matching directed truth edge, else 0.0.

    An ordinary left join: k matching truth rows give k rows labelled 1.0, and
    repeated candidates stay repeated.
    """
    marks = truth.select("s_id", "t_id", F.lit(1.0).alias("hit"))
    return candidates.select("s_id", "t_id").join(marks, ["s_id", "t_id"], "left").select(
        "s_id", "t_id", F.coalesce(F.col("hit"), F.lit(0.0)).alias("label")
    )


def attach_node_attributes(pairs: DataFrame, nodes: DataFrame, columns=("year", "authors", "journal")) -> DataFrame:
    """Add s_* and t_* node columns; pairs with an endpoint missing from nodes are dropped."""
    s_nodes = nodes.select(F.col("paper_id").alias("s_id"), *[F.col(c).alias(f"s_{c}") for c in columns])
    t_nodes = nodes.select(F.col("paper_id").alias("t_id"), *[F.col(c).alias(f"t_{c}") for c in columns])
    return pairs.join(s_nodes, "s_id").join(t_nodes, "t_id")


def temporal_filter(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose source is strictly newer than the target; null years drop."""
    return pairs.filter(F.col("s_year") > F.col("t_year"))


def unknown_endpoint_pairs(pair_sets: dict, papers: DataFrame) -> DataFrame:
    """Rows of each named pair table whose s_id or t_id is not a paper id.

    missing names the absent endpoints: 's', 't' or 'both'.
    """
    ids = papers.select("paper_id").distinct()
    out = None
    for name, pairs in pair_sets.items():
        flagged = (
            pairs.select("s_id", "t_id")
            .join(ids.select(F.col("paper_id").alias("s_id"), F.lit(True).alias("s_known")), "s_id", "left")
            .join(ids.select(F.col("paper_id").alias("t_id"), F.lit(True).alias("t_known")), "t_id", "left")
        )
        s_missing = F.col("s_known").isNull()
        t_missing = F.col("t_known").isNull()
        part = flagged.filter(s_missing | t_missing).select(
            F.lit(name).alias("pair_set"),
            "s_id",
            "t_id",
            F.when(s_missing & t_missing, "both").when(s_missing, "s").otherwise("t").alias("missing"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def label_conflicts(pairs: DataFrame) -> DataFrame:
    """Directed pairs delivered more than once, with how often each label was given."""
    return (
        pairs.groupBy("s_id", "t_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") == 1).alias("positive"),
            F.count_if(F.col("label") == 0).alias("negative"),
        )
        .filter(F.col("rows") > 1)
        .select(
            "s_id",
            "t_id",
            "positive",
            "negative",
            ((F.col("positive") >= 1) & (F.col("negative") >= 1)).alias("conflicting"),
        )
    )


DROP_REASONS = ["unknown_endpoint", "null_year", "not_older_target", "kept"]


def drop_reasons(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each pair row with the first reason it is lost before modelling, or 'kept'."""
    s_nodes = nodes.select(F.col("paper_id").alias("s_id"), F.col("year").alias("s_year"), F.lit(True).alias("s_known"))
    t_nodes = nodes.select(F.col("paper_id").alias("t_id"), F.col("year").alias("t_year"), F.lit(True).alias("t_known"))
    joined = pairs.join(s_nodes, "s_id", "left").join(t_nodes, "t_id", "left")
    reason = (
        F.when(F.col("s_known").isNull() | F.col("t_known").isNull(), "unknown_endpoint")
        .when(F.col("s_year").isNull() | F.col("t_year").isNull(), "null_year")
        .when(F.col("s_year") <= F.col("t_year"), "not_older_target")
        .otherwise("kept")
    )
    return joined.withColumn("reason", reason).drop("s_known", "t_known")
