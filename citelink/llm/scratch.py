"""Intermediate tables written under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelink.config import storage_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    The result starts from files that every executor can read, so neither a lost
    executor nor a second use recomputes what led to it.
    """
    spark = df.sparkSession
    folder = f"{storage_root(spark)}/citelink/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def broadcast_below(table: DataFrame, cells: int | None = None, limit: int = 4_000_000) -> DataFrame:
    """Hint a broadcast of a written table that holds at most `limit` numbers or short keys.

    Larger tables come back as they are, for a shuffled join. cells is their number
    where it is not rows times columns.
    """
    cells = table.count() * len(table.columns) if cells is None else cells
    return F.broadcast(table) if cells <= limit else table


def join_on_common_key(rows: DataFrame, summary: DataFrame, key: str, name: str) -> DataFrame:
    """Inner join of rows with a summary that has one row per key, where one key may hold most rows.

    A summary computed in the same stage as the join would bind all rows of a key to one
    task. It is written first, so that it can be broadcast if it is small, and otherwise
    adaptive execution can split the rows of a common key over tasks.
    """
    return rows.join(broadcast_below(written(summary, name)), key)


def sample_per_class(rows: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """Distinct (key, label) of at most `most` keys of each label, the same ones in every run.

    Rows without a label or key are left out. Keys are taken in the order of their
    hashes. A class's share of low hashes, wide enough for four times as many keys as
    needed, is cut out before the ranking, so that a large class is not sorted in one task.
    """
    known = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label).distinct()
    sizes = known.groupBy(label).agg((4 * most / F.count("*")).alias("__share"))
    low = known.join(F.broadcast(sizes), label).where(F.xxhash64(key) / 2.0**64 + 0.5 <= F.col("__share"))
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    return low.withColumn("__place", F.row_number().over(order)).where(F.col("__place") <= most).select(key, label)
