"""Per-pair metadata features, as column expressions on a pair table.

Each takes a table carrying s_* and t_* node attributes and adds one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.functions.arrays import bag_overlap
from citelink.functions.authors import author_items, trimmed_author_items


def year_diff(pairs: DataFrame) -> DataFrame:
    """Target year minus source year; null when either is null."""
    return pairs.withColumn("year_diff", (F.col("t_year") - F.col("s_year")).cast("int"))


def common_authors(pairs: DataFrame, trim: bool = False) -> DataFrame:
    """Multiset overlap of the two author lists; 0 when either is null.

    Names are compared exactly by default. trim=True strips white space around
    names and drops empty ones first.
    """
    items = trimmed_author_items if trim else author_items
    overlap = bag_overlap(items(F.col("s_authors")), items(F.col("t_authors")))
    return pairs.withColumn("common_authors", F.coalesce(overlap, F.lit(0)).cast("int"))


def is_self_citation(pairs: DataFrame) -> DataFrame:
    """True when the papers share at least one author name (not when s_id = t_id)."""
    return pairs.withColumn("is_self_citation", F.col("common_authors") >= 1)


def is_same_journal(pairs: DataFrame) -> DataFrame:
    """Exact journal match; false when either or both are null."""
    return pairs.withColumn("is_same_journal", F.coalesce(F.col("s_journal") == F.col("t_journal"), F.lit(False)))


def in_degree_diff(pairs: DataFrame) -> DataFrame:
    """Target in-degree minus source in-degree."""
    return pairs.withColumn("in_degree_diff", (F.col("t_in_degree") - F.col("s_in_degree")).cast("int"))


def metadata_features(pairs: DataFrame) -> DataFrame:
    """year_diff, common_authors, is_self_citation and is_same_journal."""
    return pairs.transform(year_diff).transform(common_authors).transform(is_self_citation).transform(is_same_journal)


def feature_array(columns) -> F.Column:
    """The named features as an array of doubles, booleans as 1.0 / 0.0."""
    return F.array(*[F.col(c).cast("double") for c in columns])
