"""Measures of influence in the citation feed: papers, authors and journals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelink.functions.authors import trimmed_author_items
from citelink.operators.citations import citer_counts

DAMPING = 0.85
# No score is further than this share from the exact one.
TOLERANCE = 0.0008
# Steps along the edges between two written states.
STEPS = 8


def pagerank(citations: DataFrame, write: Callable[[str, DataFrame], DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """(paper_id, score) of every paper in the feed: PageRank with scores that average 1.

    A paper passes 85 % of its score on in equal parts to the papers it cites; papers that
    cite none pass it on to all. Repeated rows and loops add nothing.

    Spreading the scores of papers without citations evenly only scales all scores, so it
    is left out until the end. What remains is a sum over paths: 1 for each paper, and in
    each step 85 % of what the step before brought in, along the edges. If every paper's gain
    has shrunk to a share q within some steps, it will shrink as much in as many further
    ones, so all that is still to come is at most q / (1 - q) times what these steps brought.
    That bounds the error of every score, however large the graph is. Each state is written,
    so a lost executor repeats a few steps at most.
    """
    edges = citations.select("citing_id", "cited_id").where("citing_id != cited_id").distinct()
    out = edges.groupBy("citing_id").agg(F.count("*").alias("out"))
    ids = citations.select(F.col("citing_id").alias("paper_id")).union(citations.select("cited_id")).distinct()
    parts = edges.join(out, "citing_id").select(F.col("citing_id").alias("paper_id"), F.col("cited_id").alias("to"), (DAMPING / F.col("out")).alias("part"))
    # A row without a part takes each paper's own total along.
    parts = write("weighted_edges", parts.union(ids.select("paper_id", "paper_id", F.lit(None).cast("double"))))
    state = write("pagerank_0", ids.select("paper_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("last")))
    own = lambda name: F.max(F.when(F.col("part").isNull(), F.col(name))).alias(name)
    turn = 0
    while True:
        state = state.withColumns({"total_before": F.col("total"), "last_before": F.col("last")})
        for _ in range(STEPS):
            gain = F.coalesce(F.sum(F.col("part") * F.col("last")), F.lit(0.0)).alias("gain")
            moved = state.join(parts, "paper_id").groupBy(F.col("to").alias("paper_id")).agg(gain, own("total"), own("total_before"), own("last_before"))
            state = moved.select("paper_id", (F.col("total") + F.col("gain")).alias("total"), F.col("gain").alias("last"), "total_before", "last_before")
        turn += 1
        state = write(f"pagerank_{turn}", state)
        shrunk, brought = F.max(F.try_divide("last", "last_before")), F.max(1 - F.col("total_before") / F.col("total"))
        papers, total, last, shrunk, brought = state.agg(F.count("*"), F.sum("total"), F.sum("last"), shrunk, brought).first()
        state = state.select("paper_id", "total", "last")
        # In any graph, all later steps bring in no more than this, and every total is 1 at least.
        rest = (last or 0) * DAMPING / (1 - DAMPING)
        if shrunk and shrunk < 1:
            rest = min(rest, brought * shrunk / (1 - shrunk))
        # The scale is off by no more than the totals are.
        if rest <= tolerance / 2:
            return state.select("paper_id", (F.col("total") * F.lit(float(papers or 0)) / F.lit(float(total or 1))).alias("score"))


def author_metrics(citations: DataFrame, nodes: DataFrame) -> DataFrame:
    """(author, papers, citations, h_index) of every author name, cleaned of outer white space.

    A paper's citers are distinct citing papers. The h-index comes from the number of an
    author's papers for each number of citers, which are few however many papers there are.
    """
    names = nodes.select(F.col("paper_id").alias("cited_id"), F.explode(F.array_distinct(trimmed_author_items(F.col("authors")))).alias("author"))
    counts = names.join(citer_counts(citations), "cited_id", "left").groupBy("author", F.coalesce("citers", F.lit(0)).alias("citers"))
    counts = counts.agg(F.count("*").alias("papers"))
    most_cited_first = Window.partitionBy("author").orderBy(F.desc("citers")).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("reached", F.least("citers", F.sum("papers").over(most_cited_first)))
    return reached.groupBy("author").agg(
        F.sum("papers").alias("papers"), F.sum(F.col("papers") * F.col("citers")).alias("citations"), F.max("reached").cast("int").alias("h_index")
    )


def journal_impact(citations: DataFrame, nodes: DataFrame) -> DataFrame:
    """(journal, year, papers, citations, impact): citations of a year to the journal's papers of the two years before.

    Years are those of any paper; without citations the impact is 0. Papers without a year
    and journals without a name are left out, and repeated citations count once.
    """
    dated = nodes.where("year is not null").select("paper_id", "year", "journal")
    issued = dated.where("journal is not null")
    later = F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("later")
    papers = issued.select("journal", later).groupBy("journal", F.col("later").alias("year")).agg(F.count("*").alias("papers"))
    papers = papers.join(dated.select("year").distinct(), "year", "left_semi")
    cited = issued.select(F.col("paper_id").alias("cited_id"), "journal", F.col("year").alias("issued"))
    citing = dated.select(F.col("paper_id").alias("citing_id"), "year")
    edges = citations.select("citing_id", "cited_id").distinct().join(cited, "cited_id").join(citing, "citing_id")
    edges = edges.where((F.col("year") - F.col("issued")).isin(1, 2)).groupBy("journal", "year").agg(F.count("*").alias("citations"))
    found = F.coalesce("citations", F.lit(0))
    return papers.join(edges, ["journal", "year"], "left").select("journal", "year", "papers", found.alias("citations"), (found / F.col("papers")).alias("impact"))
