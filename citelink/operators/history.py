"""Graph features of citations as the graph was when they were recorded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.operators.ranking import running_total


def _links_before(first: str, second: str) -> Column:
    """How many of the two possible citations between two papers are older than this one."""
    return F.when(F.col(first) < F.col("at"), 1).otherwise(0) + F.when(F.col(second) < F.col("at"), 1).otherwise(0)


def point_in_time_features(citations: DataFrame, write: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """In-degrees and shared neighbours of every distinct citation, from strictly earlier ones only.

    A citation's time is its first recording. Rows recorded later never change a row, so a model
    trained on them sees nothing that was unknown at the time. common_neighbors and jaccard
    compare bags of neighbours, as for labelled pairs; never-cited papers keep theirs. A
    citation without any time has no earlier ones and is earlier than none.

    Counts up to a time are running totals over ranges of (paper, time), so a paper that
    receives a large share of all citations is spread over many tasks. Shared neighbours are
    listed from the paper with fewer of them.
    """
    edges = citations.groupBy(F.col("citing_id").alias("s_id"), F.col("cited_id").alias("t_id")).agg(F.min("recorded_at").alias("at"))
    edges = write("first_recordings", edges)
    ends = edges.select(F.col("s_id").alias("id"), F.col("t_id").alias("nbr"), "at", F.lit(0).alias("incoming")).union(
        edges.select("t_id", "s_id", "at", F.lit(1))
    )
    # A second link is the citation in the other direction; a loop links a paper to itself twice.
    links = ends.where("at is not null").groupBy("id", "nbr").agg(F.min("at").alias("first"), F.when(F.count("*") > 1, F.max("at")).alias("second"))
    links = write("links", links)
    degrees = write("degrees", links.groupBy("id").agg(F.count("*").alias("degree")))

    events = ends.select("id", "at", F.when(F.col("at").isNull(), 0).otherwise(F.col("incoming")).alias("cited"), F.lit(0).alias("met"))
    events = events.union(links.select("id", "first", F.lit(0), F.lit(1))).groupBy("id", "at").agg(F.sum("cited").alias("cited"), F.sum("met").alias("met"))
    order = [F.asc("at")]
    known = running_total(events, "id", order, F.col("cited"), "in_degree", write)
    known = write("known", running_total(known, "id", order, F.col("met"), "neighbors", write).select("id", "at", "in_degree", "neighbors"))

    rows = edges
    for end in ("s", "t"):
        at_end = known.select(F.col("id").alias(f"{end}_id"), F.col("at").alias("known_at"), F.col("in_degree").alias(f"{end}_in_degree"), F.col("neighbors").alias(f"{end}_neighbors"))
        same_time = F.col("at").eqNullSafe(F.col("known_at"))
        rows = rows.join(at_end.withColumnRenamed(f"{end}_id", "end_id"), (F.col(f"{end}_id") == F.col("end_id")) & same_time).drop("end_id", "known_at")
    rows = write("degrees_before", rows)

    both = rows.where("s_neighbors > 0 and t_neighbors > 0").select("s_id", "t_id", "at")
    for end in ("s", "t"):
        both = both.join(degrees.select(F.col("id").alias(f"{end}_id"), F.col("degree").alias(f"{end}_degree")), f"{end}_id")
    from_s = F.col("s_degree") <= F.col("t_degree")
    seeds = both.select("at", from_s.alias("from_s"), F.when(from_s, F.col("s_id")).otherwise(F.col("t_id")).alias("few"), F.when(from_s, F.col("t_id")).otherwise(F.col("s_id")).alias("many"))
    few = links.select(F.col("id").alias("few"), "nbr", F.col("first").alias("few_first"), F.col("second").alias("few_second"))
    many = links.select(F.col("id").alias("many"), "nbr", F.col("first").alias("many_first"), F.col("second").alias("many_second"))
    # There is a row for each neighbour of each citation here, so it only holds what is still needed.
    listed = seeds.join(few, "few").where("few_first < at").select("few", "many", "from_s", "at", "nbr", _links_before("few_first", "few_second").alias("few_times"))
    shared = listed.join(many, ["many", "nbr"]).where("many_first < at")
    times = F.least("few_times", _links_before("many_first", "many_second"))
    shared = shared.groupBy("few", "many", "from_s").agg(F.sum(times).alias("common"), F.count("*").alias("shared"))
    s_id, t_id = F.when(F.col("from_s"), F.col("few")).otherwise(F.col("many")), F.when(F.col("from_s"), F.col("many")).otherwise(F.col("few"))
    shared = shared.select(s_id.alias("s_id"), t_id.alias("t_id"), "common", "shared")

    common = F.coalesce("common", F.lit(0))
    either = F.col("s_neighbors") + F.col("t_neighbors") - F.coalesce("shared", F.lit(0))
    return rows.join(shared, ["s_id", "t_id"], "left").select(
        "s_id",
        "t_id",
        F.col("at").alias("first_recorded_at"),
        F.col("t_in_degree").cast("int").alias("t_in_degree"),
        (F.col("t_in_degree") - F.col("s_in_degree")).cast("int").alias("in_degree_diff"),
        common.cast("int").alias("common_neighbors"),
        F.when(common > 0, common / either).otherwise(0.0).alias("jaccard"),
    )
