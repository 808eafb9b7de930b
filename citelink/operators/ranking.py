"""Ranks, running totals and ranking quality within groups of any size.

Rows are dealt out by ranges of (group, order), so that a group holding most of the rows is
spread over many tasks. Each row's total is that of the earlier ranges, which are few, plus
its place within its own range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Write = Callable[[str, DataFrame], DataFrame]


def running_total(rows: DataFrame, group: str, order: list[Column], amount: Column, name: str, write: Write) -> DataFrame:
    """Add the sum of `amount` over all earlier rows of the same group, 0 for the first.

    order must leave no ties. write(name, df) writes a table and returns it read back, so
    that the ranges stay as they were dealt.
    """
    dealt = rows.withColumn("__amount", amount).repartitionByRange(F.col(group), *order).withColumn("__range", F.spark_partition_id())
    dealt = write(name, dealt)
    sums = dealt.groupBy(group, "__range").agg(F.sum("__amount").alias("__sum"))
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "__range", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(group, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("__start") + F.coalesce(F.sum("__amount").over(inside), F.lit(0))
    return dealt.join(starts, [group, "__range"]).withColumn(name, total).drop("__amount", "__range", "__start")


def ranked_targets(scores: DataFrame, write: Write) -> DataFrame:
    """Rank each source's distinct targets by probability, equal ones by smaller target id.

    scores has s_id, t_id, label and probability; repeated pairs count once.
    """
    pairs = scores.groupBy("s_id", "t_id").agg(F.max("label").alias("label"), F.max("probability").alias("probability"))
    ranked = running_total(pairs, "s_id", [F.desc("probability"), F.asc("t_id")], F.lit(1), "ranked_targets", write)
    return ranked.select("s_id", (F.col("ranked_targets") + 1).cast("int").alias("rank"), "t_id", "label", "probability")


def ranking_quality(values: DataFrame, write: Write) -> DataFrame:
    """(score, auc) for each score name of values (score, value, label).

    auc is the share of pairs of one row labelled 1 and one labelled 0 in which the first has
    the greater value, equal values counting half; null if either label is absent. Rows are
    first counted per distinct value, so repeated values cost nothing more.
    """
    counts = values.groupBy("score", "value").agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") != 1).alias("zeros"))
    below = running_total(counts, "score", [F.asc("value")], F.col("zeros"), "zeros_below", write)
    wins = F.col("ones").cast("decimal(18,0)") * (2 * F.col("zeros_below") + F.col("zeros")).cast("decimal(19,0)")
    sums = below.groupBy("score").agg(F.sum(wins).alias("wins"), F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    pairs = F.col("ones").cast("double") * F.col("zeros")
    return sums.select("score", F.when(pairs > 0, F.col("wins").cast("double") / (2 * pairs)).alias("auc"))
