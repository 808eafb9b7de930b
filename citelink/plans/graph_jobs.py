"""Jobs over the training graph, the citation feed and the paper table.

Each job takes (spark, folder), where folder holds the four input tables as
Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelink.operators import citations as cite
from citelink.operators import graph, pairs, papers
from citelink.plans.merged import merge_new_files
from citelink.plans.store import file_versions
from citelink.plans.workspace import Workspace
from citelink.sources.tables import Tables, read_citations


def _training_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.positive_edges(Tables.load(spark, folder).labeled_pairs)


def positive_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edge list of the training graph: label-1 training pairs, repeats included."""
    return _training_edges(spark, folder)


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every id that is an endpoint of a training-graph edge."""
    return graph.graph_vertices(_training_edges(spark, folder))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming training-graph edges per cited id."""
    return graph.in_degrees(_training_edges(spark, folder))


def neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ascending neighbour bag of every training-graph vertex."""
    return graph.neighbor_lists(_training_edges(spark, folder))


def distinct_neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ascending neighbour set of every training-graph vertex."""
    return graph.neighbor_lists(_training_edges(spark, folder), distinct=True)


def vertex_profile(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree and neighbour bag of every training-graph vertex cited at least once."""
    return graph.vertex_profile(_training_edges(spark, folder))


def vertex_profile_keep_uncited(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every training-graph vertex, never-cited ones with in-degree 0."""
    return graph.vertex_profile(_training_edges(spark, folder), keep_uncited=True)


def citation_vertex_profile(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree and neighbour bag per cited paper of the delivered citation feed."""
    edges = graph.feed_edges(Tables.load(spark, folder).citations)
    return graph.vertex_profile(edges, degree_type="bigint")


def truth_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The citation feed as labelled true edges."""
    return pairs.truth_edges(Tables.load(spark, folder).citations)


def distinct_citations(spark: SparkSession, folder: str) -> DataFrame:
    """The citation feed merged into one row per directed edge.

    The edge table of a feed is upserted with the feed files not merged
    before; merging files that are already in the table leaves it unchanged.
    """
    return merge_feed_files(spark, f"{folder.rstrip('/')}/citations.parquet")


def merge_feed_files(spark: SparkSession, feed_path: str) -> DataFrame:
    """Upsert the not yet merged files of the feed at feed_path into its edge table."""
    return merge_new_files(
        spark,
        "distinct_citations",
        feed_path,
        file_versions(read_citations(spark, feed_path)),
        read=read_citations,
        reduce=cite.distinct_citations,
        merge=cite.merge_edge_rows,
        keys=["citing_id", "cited_id"],
    )


def reciprocal_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different papers that cite each other in the feed."""
    return cite.reciprocal_citations(Tables.load(spark, folder).citations)


def feed_late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows by delay band behind the first recording of their edge."""
    return cite.feed_delay_report(Tables.load(spark, folder).citations)


def citations_to_newer_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Feed edges whose cited paper is not strictly older, or whose years are unknown."""
    ws = Workspace(spark, folder)
    return cite.citations_to_newer_papers(ws.tables.citations, ws.nodes)


def top_cited_papers(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k papers with the most distinct citers in the feed, with their titles."""
    ws = Workspace(spark, folder)
    return cite.top_cited_papers(ws.tables.citations, ws.current_papers, k=k)


def current_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The current paper table: the latest version of each paper, upserted with newly delivered files."""
    return Workspace(spark, folder).current_papers


def paper_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """How the versions of each paper delivered more than once differ."""
    return papers.paper_revision_history(Tables.load(spark, folder).papers)
