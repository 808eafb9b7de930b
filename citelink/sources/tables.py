"""Parquet readers with declared schemas for the four input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citelink import schemas
from citelink.sources.paths import literal


def _read(spark: SparkSession, path, schema) -> DataFrame:
    """Read one path, or a list of paths, with a declared schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).parquet(*[literal(p) for p in paths])


def read_papers(spark: SparkSession, path) -> DataFrame:
    """Paper metadata, one row per delivered version."""
    return _read(spark, path, schemas.PAPERS)


def read_citations(spark: SparkSession, path) -> DataFrame:
    """The citation feed: citing_id cites cited_id, recorded at recorded_at."""
    return _read(spark, path, schemas.CITATIONS)


def read_labeled_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Training pairs with an integer label, 1 when s_id cites t_id."""
    return _read(spark, path, schemas.LABELED_PAIRS)


def read_candidate_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Unlabelled pairs to score."""
    return _read(spark, path, schemas.CANDIDATE_PAIRS)


@dataclass(frozen=True)
class Tables:
    """The four input tables of one dataset folder, read lazily."""

    papers: DataFrame
    citations: DataFrame
    labeled_pairs: DataFrame
    candidate_pairs: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tables":
        folder = folder.rstrip("/")
        return cls(
            papers=read_papers(spark, f"{folder}/papers.parquet"),
            citations=read_citations(spark, f"{folder}/citations.parquet"),
            labeled_pairs=read_labeled_pairs(spark, f"{folder}/labeled_pairs.parquet"),
            candidate_pairs=read_candidate_pairs(spark, f"{folder}/candidate_pairs.parquet"),
        )
