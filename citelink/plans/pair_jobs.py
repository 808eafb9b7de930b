"""Jobs over training and candidate pairs: attributes, single features, text.

Each job takes (spark, folder) and returns a DataFrame. Per-pair work runs on
distinct (s_id, t_id) and is joined back to the pair rows, so repeats stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.operators import features as feat
from citelink.operators import graph, overlap, pairs, text
from citelink.plans.workspace import Workspace
from citelink.sources.tables import Tables

KEYS = ["s_id", "t_id"]


def _labelled_rows(ws: Workspace) -> DataFrame:
    return pairs.double_labels(ws.tables.labeled_pairs)


def _with_node_attributes(ws: Workspace) -> DataFrame:
    return pairs.attach_node_attributes(_labelled_rows(ws), ws.nodes)


def _join_back(rows: DataFrame, per_pair: DataFrame, columns) -> DataFrame:
    return rows.join(per_pair, KEYS).select(*rows.columns, *columns)


def double_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Training pairs with the label as a double."""
    return pairs.double_labels(Tables.load(spark, folder).labeled_pairs)


def labeled_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates labelled 1.0 per matching feed row, else 0.0."""
    return Workspace(spark, folder).candidate_rows


def pair_node_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Training pairs with both endpoints' year, authors and journal."""
    ws = Workspace(spark, folder)
    return _with_node_attributes(ws).select(
        "s_id", "t_id", "label", "s_year", "t_year", "s_authors", "t_authors", "s_journal", "t_journal"
    )


def pair_year_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Target year minus source year per training pair with known endpoints."""
    ws = Workspace(spark, folder)
    return _with_node_attributes(ws).transform(feat.year_diff).select("s_id", "t_id", "label", "year_diff")


def pair_common_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Multiset overlap of the two author lists, names compared exactly."""
    ws = Workspace(spark, folder)
    return _with_node_attributes(ws).transform(feat.common_authors).select("s_id", "t_id", "label", "common_authors")


def common_authors_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-author count after trimming names and dropping empty ones."""
    ws = Workspace(spark, folder)
    return (
        _with_node_attributes(ws)
        .transform(lambda df: feat.common_authors(df, trim=True))
        .select("s_id", "t_id", "label", "common_authors")
    )


def pair_self_citation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the two papers share at least one author name."""
    ws = Workspace(spark, folder)
    return (
        _with_node_attributes(ws)
        .transform(feat.common_authors)
        .transform(feat.is_self_citation)
        .select("s_id", "t_id", "label", "is_self_citation")
    )


def pair_same_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Whether both papers appeared in exactly the same, non-null journal."""
    ws = Workspace(spark, folder)
    return _with_node_attributes(ws).transform(feat.is_same_journal).select("s_id", "t_id", "label", "is_same_journal")


def temporal_training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Training pairs whose citing paper is strictly newer than the cited one."""
    ws = Workspace(spark, folder)
    return pairs.temporal_filter(_with_node_attributes(ws)).select("s_id", "t_id", "label", "s_year", "t_year")


def pair_graph_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each endpoint's in-degree (0 without profile) and neighbour bag (null without profile)."""
    ws = Workspace(spark, folder)
    rows = pairs.double_labels(ws.tables.labeled_pairs)
    return graph.attach_profiles(rows, ws.training_adjacency, ws.training_stats).select(
        "s_id", "t_id", "label", "s_in_degree", "t_in_degree", "s_neighbors", "t_neighbors"
    )


def pair_in_degree_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Target minus source in-degree in the training graph, per training pair."""
    t = Tables.load(spark, folder)
    rows = pairs.double_labels(t.labeled_pairs)
    deg = graph.in_degrees(graph.positive_edges(t.labeled_pairs))
    joined = rows.join(deg.select(F.col("id").alias("s_id"), F.col("in_degree").alias("s_in_degree")), "s_id", "left").join(
        deg.select(F.col("id").alias("t_id"), F.col("in_degree").alias("t_in_degree")), "t_id", "left"
    )
    s_deg = F.coalesce("s_in_degree", F.lit(0))
    t_deg = F.coalesce("t_in_degree", F.lit(0))
    return joined.select("s_id", "t_id", "label", t_deg.alias("t_in_degree"), (t_deg - s_deg).cast("int").alias("in_degree_diff"))


def pair_preferential_attachment(spark: SparkSession, folder: str) -> DataFrame:
    """Product of the two endpoints' training-graph in-degrees, per training pair.

    A link-prediction score of its own: well-cited papers attract more
    citations. Rows and degrees are as in pair_in_degree_diff; an id never
    cited has degree 0, so its pairs score 0.
    """
    t = Tables.load(spark, folder)
    rows = pairs.double_labels(t.labeled_pairs)
    deg = graph.in_degrees(graph.positive_edges(t.labeled_pairs))
    joined = rows.join(deg.select(F.col("id").alias("s_id"), F.col("in_degree").alias("s_in_degree")), "s_id", "left").join(
        deg.select(F.col("id").alias("t_id"), F.col("in_degree").alias("t_in_degree")), "t_id", "left"
    )
    s_deg = F.coalesce("s_in_degree", F.lit(0)).cast("int")
    t_deg = F.coalesce("t_in_degree", F.lit(0)).cast("int")
    return joined.select(
        "s_id", "t_id", "label",
        s_deg.alias("s_in_degree"),
        t_deg.alias("t_in_degree"),
        (s_deg.cast("long") * t_deg.cast("long")).alias("preferential_attachment"),
    )


def _overlap_job(spark: SparkSession, folder: str, columns, **options) -> DataFrame:
    ws = Workspace(spark, folder)
    rows = pairs.double_labels(ws.tables.labeled_pairs)
    per_pair = overlap.pair_overlap(
        rows, ws.training_edges, adjacency=ws.training_adjacency, stats=ws.training_stats, **options
    )
    return _join_back(rows, per_pair, columns)


def pair_common_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Bag overlap of the two neighbour lists in the training graph, per training pair."""
    return _overlap_job(spark, folder, ["common_neighbors"])


def pair_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Bag overlap over the distinct union size, per training pair."""
    return _overlap_job(spark, folder, ["common_neighbors", "jaccard"])


def pair_adamic_adar(spark: SparkSession, folder: str) -> DataFrame:
    """Shared neighbours weighted by 1 / ln(degree) in the training graph, per training pair.

    A rarely linked shared neighbour says more about a pair than a hub does.
    Sets of neighbours as in pair_set_jaccard; one row per training row.
    """
    ws = Workspace(spark, folder)
    rows = pairs.double_labels(ws.tables.labeled_pairs)
    per_pair = overlap.adamic_adar(rows, ws.training_adjacency, ws.training_stats)
    return _join_back(rows, per_pair, ["adamic_adar"])


def pair_set_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Set overlap and set Jaccard of the neighbour lists of cited vertices."""
    return _overlap_job(spark, folder, ["common_neighbors", "jaccard"], distinct=True)


def pair_overlap_keep_uncited(spark: SparkSession, folder: str) -> DataFrame:
    """Bag overlap and Jaccard when never-cited vertices keep their lists."""
    return _overlap_job(spark, folder, ["common_neighbors", "jaccard"], keep_uncited=True)


def candidate_neighbor_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared training-graph neighbours of each usable labelled candidate pair.

    Only the graph and the papers' years are read.
    """
    ws = Workspace(spark, folder)
    rows = pairs.temporal_filter(pairs.attach_node_attributes(ws.candidate_rows, ws.nodes)).select("s_id", "t_id", "label")
    per_pair = overlap.pair_overlap(rows, ws.training_edges, adjacency=ws.training_adjacency, stats=ws.training_stats)
    return _join_back(rows, per_pair, ["common_neighbors", "jaccard"])


def unknown_endpoint_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Training and candidate rows naming a paper missing from the paper table."""
    t = Tables.load(spark, folder)
    return pairs.unknown_endpoint_pairs({"training": t.labeled_pairs, "candidate": t.candidate_pairs}, t.papers)


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Training pairs delivered more than once, with label counts."""
    return pairs.label_conflicts(Tables.load(spark, folder).labeled_pairs)


def abstract_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case tokens of every current paper's abstract."""
    return text.abstract_tokens(Workspace(spark, folder).nodes)


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per paper and hash bucket."""
    return text.term_frequencies(Workspace(spark, folder).nodes)


def idf_table(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and IDF per bucket over the whole node table."""
    nodes = Workspace(spark, folder).nodes
    return text.idf_table(text.term_frequencies(nodes), nodes)


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Unnormalised TF-IDF weight per paper and bucket."""
    return Workspace(spark, folder).weights


def _text_job(spark: SparkSession, folder: str, normalize: bool) -> DataFrame:
    ws = Workspace(spark, folder)
    rows = _with_node_attributes(ws).select("s_id", "t_id", "label")
    sims = text.pair_text_similarity(rows.select(*KEYS), normalize=normalize, counts=ws.counts, idf=ws.idf)
    return _join_back(rows, sims, ["text_similarity"])


def pair_text_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Dot product of the two TF-IDF vectors per training pair with known endpoints."""
    return _text_job(spark, folder, normalize=False)


def pair_text_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of the two TF-IDF vectors per training pair with known endpoints."""
    return _text_job(spark, folder, normalize=True)
