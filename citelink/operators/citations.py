"""Reports on the delivered citation feed.

Every aggregation here is keyed on the edge (citing_id, cited_id) first, with a
map-side partial step, so a paper that receives a large share of all rows is
spread over many tasks before any per-paper total is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_citations(citations: DataFrame) -> DataFrame:
    """One row per directed edge: first and last recording time and number of deliveries."""
    return citations.groupBy("citing_id", "cited_id").agg(
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def merge_edge_rows(edges: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two edge tables of the distinct_citations shape by upsert on the edge."""
    return edges.unionByName(more).groupBy("citing_id", "cited_id").agg(
        F.min("first_recorded_at").alias("first_recorded_at"),
        F.max("last_recorded_at").alias("last_recorded_at"),
        F.sum("deliveries").alias("deliveries"),
    )


def reciprocal_citations(citations: DataFrame) -> DataFrame:
    """Unordered pairs a < b of different papers citing each other.

    One aggregation on the unordered pair notes which directions occur; no
    self-join of the feed is needed.
    """
    lo = F.least("citing_id", "cited_id")
    hi = F.greatest("citing_id", "cited_id")
    return (
        citations.filter(F.col("citing_id") != F.col("cited_id"))
        .groupBy(lo.alias("paper_a"), hi.alias("paper_b"))
        .agg(
            F.bool_or(F.col("citing_id") < F.col("cited_id")).alias("up"),
            F.bool_or(F.col("citing_id") > F.col("cited_id")).alias("down"),
        )
        .filter(F.col("up") & F.col("down"))
        .select("paper_a", "paper_b")
    )


def citations_to_newer_papers(citations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct feed edges that are not strictly backward in time, with the reason."""
    edges = citations.select("citing_id", "cited_id").distinct()
    citing = nodes.select(F.col("paper_id").alias("citing_id"), F.col("year").alias("citing_year"), F.lit(True).alias("citing_known"))
    cited = nodes.select(F.col("paper_id").alias("cited_id"), F.col("year").alias("cited_year"), F.lit(True).alias("cited_known"))
    joined = edges.join(citing, "citing_id", "left").join(cited, "cited_id", "left")
    issue = (
        F.when(F.col("citing_known").isNull() | F.col("cited_known").isNull(), "unknown_paper")
        .when(F.col("citing_year").isNull() | F.col("cited_year").isNull(), "null_year")
        .when(F.col("citing_year") == F.col("cited_year"), "same_year")
        .when(F.col("cited_year") > F.col("citing_year"), "newer_target")
    )
    return joined.select("citing_id", "cited_id", "citing_year", "cited_year", issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )


def citer_counts(citations: DataFrame) -> DataFrame:
    """(cited_id, citers): distinct citing papers per cited paper; a loop counts itself."""
    return citations.groupBy("cited_id").agg(F.count_distinct("citing_id").alias("citers"))


def top_cited_papers(citations: DataFrame, nodes: DataFrame, k: int = 100) -> DataFrame:
    """The k papers with the most distinct citers, ties to the smaller id, with titles.

    The top k is taken per partition and merged, so only k rows per task move.
    Titles are fetched by streaming the node table past the k ids (a broadcast
    of exactly k rows); the rank window then acts on k rows.
    """
    top = citer_counts(citations).orderBy(F.col("citers").desc(), F.col("cited_id").asc()).limit(k)
    titles = nodes.select(F.col("paper_id").alias("cited_id"), "title").join(
        F.broadcast(top.select("cited_id")), "cited_id"
    )
    ranked = top.join(titles, "cited_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("citers").desc(), F.col("cited_id").asc())).cast("int")
    )
    return ranked.select("rank", "cited_id", "citers", "title")


# Delay bands of a feed row behind the first recording of its edge, in order:
# band name and exclusive upper bound of the delay in days. "first" holds the
# rows recorded at the first recording time itself, "later" everything from a
# year on, and "unknown" rows without a recording time.
DELAY_BANDS = [
    ("first", 0),
    ("within_day", 1),
    ("within_week", 7),
    ("within_month", 30),
    ("within_year", 365),
    ("later", None),
    ("unknown", None),
]

_MICROS_PER_DAY = 86_400_000_000


def feed_delay_report(citations: DataFrame) -> DataFrame:
    """Feed rows by how long after the first recording of their edge they arrived.

    Columns: band_order, delay_band, rows, edges (distinct edges with a row in
    the band) and max_delay_days; every band is listed, empty ones with zero
    counts. The first recording of each edge is one partially aggregated row,
    joined back to the rows on the edge key, so an edge delivered very often is
    split by adaptive skew handling instead of sorted whole in one window.
    """
    first = citations.groupBy("citing_id", "cited_id").agg(F.min("recorded_at").alias("first_recorded_at"))
    timed = citations.join(first, ["citing_id", "cited_id"])
    delay = F.unix_micros("recorded_at") - F.unix_micros("first_recorded_at")
    band = F.when(delay.isNull(), F.lit(len(DELAY_BANDS) - 1)).when(delay == 0, F.lit(0))
    for order, (_, days) in enumerate(DELAY_BANDS[1:-2], start=1):
        band = band.when(delay < F.lit(days * _MICROS_PER_DAY), F.lit(order))
    band = band.otherwise(F.lit(len(DELAY_BANDS) - 2))
    counts = (
        timed.select(band.alias("band_order"), "citing_id", "cited_id", (delay / _MICROS_PER_DAY).alias("delay_days"))
        .groupBy("band_order")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("citing_id", "cited_id").alias("edges"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )
    bands = citations.sparkSession.createDataFrame(
        [(order, name) for order, (name, _) in enumerate(DELAY_BANDS)], "band_order int, delay_band string"
    )
    return bands.join(F.broadcast(counts), "band_order", "left").select(
        "band_order",
        "delay_band",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
        F.col("max_delay_days").cast("double").alias("max_delay_days"),
    )
