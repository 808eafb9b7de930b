"""Declared schemas of the input tables, so no scan is spent on inference."""

from __future__ import annotations

from pyspark.sql import types as T

PAPERS = T.StructType([
    T.StructField("paper_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("journal", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("revised_at", T.TimestampType()),
])

CITATIONS = T.StructType([
    T.StructField("citing_id", T.LongType()),
    T.StructField("cited_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])

LABELED_PAIRS = T.StructType([
    T.StructField("s_id", T.LongType()),
    T.StructField("t_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

CANDIDATE_PAIRS = T.StructType([
    T.StructField("s_id", T.LongType()),
    T.StructField("t_id", T.LongType()),
])

# Paper metadata as delivered in headerless comma-separated text: the papers
# columns without revised_at.
PAPERS_TEXT = T.StructType([f for f in PAPERS.fields if f.name != "revised_at"])

# The nine link-prediction features, in the order they are packed into vectors.
FEATURE_COLUMNS = [
    "year_diff",
    "common_authors",
    "is_self_citation",
    "is_same_journal",
    "text_similarity",
    "t_in_degree",
    "in_degree_diff",
    "common_neighbors",
    "jaccard",
]

# The reduced three-feature variant.
THREE_FEATURE_COLUMNS = ["year_diff", "is_same_journal", "text_similarity"]

# Columns of a feature table: ids, the double label, then the nine features.
FEATURE_TABLE_COLUMNS = ["s_id", "t_id", "label"] + FEATURE_COLUMNS
