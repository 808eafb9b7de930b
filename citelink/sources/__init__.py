"""Readers for the input tables: Parquet tables and headerless delimited text."""

from citelink.sources.tables import (
    read_candidate_pairs,
    read_citations,
    read_labeled_pairs,
    read_papers,
    Tables,
)

__all__ = [
    "read_candidate_pairs",
    "read_citations",
    "read_labeled_pairs",
    "read_papers",
    "Tables",
]
