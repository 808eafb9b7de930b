"""The pair feature table: nine link-prediction features per usable pair.

Work is done once per distinct (s_id, t_id) and joined back to the pair rows,
so repeated pairs and conflicting labels cost nothing extra and stay
repeated in the output. The year filter is applied right after the node
attributes are attached, before the text and graph joins, so dropped pairs
never reach the expensive steps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.functions.text import DEFAULT_NUM_FEATURES
from citelink.operators import graph, overlap, pairs, papers, text
from citelink.operators.features import feature_array, in_degree_diff, metadata_features
from citelink.schemas import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS


@dataclass(frozen=True)
class FeatureContext:
    """What pair features are computed against.

    nodes: one row per paper (paper_id, year, authors, journal, abstract).
    counts, idf: text.text_counts and text.idf_table of the whole node table.
    edges: the graph (s_id, t_id) for degrees and neighbour overlap.
    adjacency, stats: optional precomputed graph.adjacency / graph.vertex_stats
      of edges, so several feature tables share one copy.
    stage: optional function (name, build) -> DataFrame that writes an
      intermediate table used by several branches of the plan and returns it
      read back; without it the intermediate stays part of the plan.
    """

    nodes: DataFrame
    counts: DataFrame
    idf: DataFrame
    edges: DataFrame
    adjacency: DataFrame | None = None
    stats: DataFrame | None = None
    stage: Callable[[str, Callable[[], DataFrame]], DataFrame] | None = None

    @classmethod
    def build(cls, papers_df: DataFrame, edges: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> "FeatureContext":
        nodes = papers.node_table(papers_df)
        counts = text.text_counts(nodes, num_features)
        return cls(nodes=nodes, counts=counts, idf=text.idf_table(text.count_rows(counts), nodes), edges=edges)

    def with_edges(self, edges: DataFrame, adjacency: DataFrame | None = None, stats: DataFrame | None = None) -> "FeatureContext":
        return replace(self, edges=edges, adjacency=adjacency, stats=stats)

    def staged(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return build() if self.stage is None else self.stage(name, build)


def usable_pairs(pair_rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct pairs with both endpoints known and a strictly older target, with node attributes."""
    distinct_pairs = pair_rows.select("s_id", "t_id").distinct()
    attached = pairs.attach_node_attributes(distinct_pairs, nodes)
    return pairs.temporal_filter(attached)


def distinct_pair_features(
    pair_rows: DataFrame,
    ctx: FeatureContext,
    keep_uncited: bool = False,
    distinct_neighbors: bool = False,
    normalize_text: bool = False,
    name: str = "pairs",
) -> DataFrame:
    """Feature columns for each distinct usable (s_id, t_id), with endpoint attributes.

    The usable pairs feed three branches (text, graph, attributes), so they are
    staged once instead of being recomputed by each.
    """
    usable = ctx.staged(f"{name}_usable_pairs", lambda: metadata_features(usable_pairs(pair_rows, ctx.nodes)))
    keys = usable.select("s_id", "t_id")
    sims = text.pair_text_similarity(keys, normalize=normalize_text, counts=ctx.counts, idf=ctx.idf)
    graph_feats = overlap.pair_overlap(
        keys, ctx.edges, keep_uncited=keep_uncited, distinct=distinct_neighbors, adjacency=ctx.adjacency, stats=ctx.stats
    )
    return (
        usable.join(sims, ["s_id", "t_id"], "left")
        .join(graph_feats, ["s_id", "t_id"], "left")
        .transform(in_degree_diff)
    )


def pair_features(pair_rows: DataFrame, ctx: FeatureContext, **options) -> DataFrame:
    """One feature row per usable row of pair_rows (s_id, t_id, label), repeats kept."""
    per_pair = distinct_pair_features(pair_rows, ctx, **options)
    rows = pair_rows.select("s_id", "t_id", F.col("label").cast("double").alias("label"))
    return rows.join(per_pair, ["s_id", "t_id"]).select(*FEATURE_TABLE_COLUMNS)


def typed_pair_records(pair_rows: DataFrame, ctx: FeatureContext, name: str = "pairs") -> DataFrame:
    """The 21-field pair record: features plus endpoint attributes and profile lists."""
    per_pair = distinct_pair_features(pair_rows, ctx, name=name).drop("s_in_degree", "t_in_degree")
    rows = pair_rows.select("s_id", "t_id", F.col("label").cast("double").alias("label")).join(per_pair, ["s_id", "t_id"])
    adjacency = graph.adjacency(ctx.edges) if ctx.adjacency is None else ctx.adjacency
    stats = graph.vertex_stats(adjacency) if ctx.stats is None else ctx.stats
    return graph.attach_profiles(rows, adjacency, stats).select(
        "s_id", "t_id", "label",
        "s_authors", "t_authors", "s_year", "t_year", "s_journal", "t_journal",
        "s_neighbors", "t_neighbors", "s_in_degree",
        *FEATURE_COLUMNS,
    )


def with_feature_vector(features: DataFrame, columns=tuple(FEATURE_COLUMNS)) -> DataFrame:
    """(s_id, t_id, label, features) with features an array of doubles in the given order."""
    return features.select("s_id", "t_id", "label", feature_array(list(columns)).alias("features"))


def training_rows(labeled_pairs: DataFrame) -> DataFrame:
    return labeled_pairs.select("s_id", "t_id", "label")


def candidate_rows(candidate_pairs: DataFrame, citations: DataFrame) -> DataFrame:
    """Candidates labelled from the citation feed."""
    return pairs.label_candidates(candidate_pairs, pairs.truth_edges(citations))
