"""Jobs on the graph of the delivered citation feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelink.operators import history, related
from citelink.plans.workspace import Workspace


def related_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten papers most often cited together with each cited paper, as related reading."""
    ws = Workspace(spark, folder)
    return related.related_papers(ws.tables.citations, ws.writer("related_papers", ws.tables.citations))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Graph features of every citation from what had been recorded before it."""
    ws = Workspace(spark, folder)
    return history.point_in_time_features(ws.tables.citations, ws.writer("point_in_time", ws.tables.citations))
