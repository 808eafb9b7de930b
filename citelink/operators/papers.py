"""The node table: current paper versions and how versions differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAPER_COLUMNS = ["paper_id", "year", "title", "authors", "journal", "abstract", "revised_at"]


def latest_versions(papers: DataFrame) -> DataFrame:
    """One row per paper_id: the version with the greatest revised_at.

    A later version replaces every column, nulls included. Rows sharing
    paper_id and revised_at are identical, so exact copies collapse. This is a
    hash aggregation with a map-side partial step, so a paper delivered very
    often never lands whole in one task. Applying it to its own output, or to
    an old result unioned with new rows, gives the same table (an upsert).
    """
    payload = [c for c in PAPER_COLUMNS if c != "paper_id"]
    latest = papers.groupBy("paper_id").agg(
        F.max_by(F.struct(*payload), F.col("revised_at")).alias("v")
    )
    return latest.select("paper_id", *[F.col("v")[c].alias(c) for c in payload])


def upsert_papers(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge newly delivered versions into a current paper table."""
    return latest_versions(current.select(*PAPER_COLUMNS).unionByName(arrivals.select(*PAPER_COLUMNS)))


def node_table(papers: DataFrame) -> DataFrame:
    """The columns the features use, from the latest version of each paper."""
    return latest_versions(papers).select("paper_id", "year", "authors", "journal", "abstract")


def paper_revision_history(papers: DataFrame) -> DataFrame:
    """For each paper delivered more than once, how its earliest and latest versions differ.

    versions counts distinct revised_at, copies the remaining exact repeats.
    A field changed when the latest value differs from the earliest, null
    against a value counting as a change and two nulls as equal.
    """
    fields = F.struct("abstract", "journal", "authors")
    per_paper = (
        papers.groupBy("paper_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("revised_at").alias("versions"),
            F.min("revised_at").alias("first_revised_at"),
            F.max("revised_at").alias("last_revised_at"),
            F.min_by(fields, F.col("revised_at")).alias("first"),
            F.max_by(fields, F.col("revised_at")).alias("last"),
        )
        .filter(F.col("rows") > 1)
    )
    return per_paper.select(
        "paper_id",
        "versions",
        (F.col("rows") - F.col("versions")).alias("copies"),
        "first_revised_at",
        "last_revised_at",
        *[
            (~F.col("last")[c].eqNullSafe(F.col("first")[c])).alias(f"{c}_changed")
            for c in ["abstract", "journal", "authors"]
        ],
    )
