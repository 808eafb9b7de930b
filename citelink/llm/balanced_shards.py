"""Even shards that keep linked documents together, by balanced label propagation.

Rows of one group are linked. They start in shards dealt by a hash; in each round a
group's rows ask to move to the shard that holds most of the group, and a shard lets in
as many as its quota has room for. In the end every shard gets its exact number of
rows: what exceeds it, and rows without links, fill up the shards that have room.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelink.llm.scratch import written

ROUNDS = 4
# Rows of a shard are numbered in so many parts, side by side.
PARTS = 512


def _numbered(rows: DataFrame, within: str, part: Column, name: str, *order: str) -> DataFrame:
    """Number the rows of each value of `within` from 0 without gaps, part by part."""
    rows = rows.withColumn("__part", part)
    sizes = rows.groupBy(within, "__part").count()
    before = Window.partitionBy(within).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(within, "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy(within, "__part").orderBy(*order)) - 1
    return rows.join(starts, [within, "__part"]).withColumn(name, F.col("__start") + place).drop("__part", "__start")


def _propagated(pieces: DataFrame, capacity: int) -> DataFrame:
    """Move groups towards one shard each; pieces has link, origin, shard and n rows."""
    for turn in range(ROUNDS):
        held = pieces.groupBy("link", "shard").agg(F.sum("n").alias("n"))
        wish = held.groupBy("link").agg(F.max(F.struct("n", F.xxhash64("link", "shard"), "shard")).getField("shard").alias("wish"))
        asked = pieces.join(wish, "link")
        moving = F.when(F.col("wish") != F.col("shard"), F.col("n")).otherwise(0)
        load = asked.groupBy(F.col("shard").alias("wish")).agg(F.sum("n").alias("load"), F.sum(moving).alias("leaving"))
        demand = asked.where("wish != shard").groupBy("wish").agg(F.sum("n").alias("demand"))
        room = F.greatest(F.lit(0), F.lit(capacity) - F.coalesce("load", F.lit(0)) + F.coalesce("leaving", F.lit(0)) / 2)
        quota = demand.join(load, "wish", "left").select("wish", (room / F.col("demand")).alias("quota"))
        # A group's rows are let in or kept out together.
        luck = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        moved = F.when(luck < F.coalesce("quota", F.lit(0)), F.col("wish")).otherwise(F.col("shard"))
        pieces = written(asked.join(F.broadcast(quota), "wish", "left").select("link", "origin", moved.alias("shard"), "n"), "shard_wishes")
    return pieces


def even_shards(rows: DataFrame, link: str, shards: int, key: str = "doc_id") -> DataFrame:
    """Add shard (0 to shards - 1) and slot (from 0, without gaps in each shard) to the rows.

    Shards differ by one row at most. Rows with equal `link` stay together as far as the
    sizes allow; a group larger than a shard is spread. Null links count as one group.
    Repeated rows are placed one by one. Columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot").withColumn("__origin", F.pmod(F.xxhash64(key, F.lit(7)), F.lit(shards)).cast("int"))
    rows = rows.withColumn("__link", F.coalesce(F.xxhash64(link), F.lit(0)))
    total = rows.count()
    pieces = rows.groupBy(F.col("__link").alias("link"), F.col("__origin").alias("origin")).agg(F.count("*").alias("n"))
    linked = pieces.groupBy("link").agg(F.sum("n").alias("all")).where(F.col("all") > 1)
    pieces = pieces.join(linked, "link", "left_semi").select("link", "origin", F.col("origin").alias("shard"), "n")
    pieces = _propagated(written(pieces, "shard_pieces"), -(-total // shards))

    wished = pieces.select(F.col("link").alias("__link"), F.col("origin").alias("__origin"), F.col("shard").alias("__wish"))
    placed = rows.join(wished, ["__link", "__origin"], "left").withColumn("__wish", F.coalesce("__wish", F.lit(-1)))
    # Neighbours in this order share a group, so a full shard turns away few groups.
    part = F.pmod(F.shiftright("__link", 8), F.lit(PARTS)) * 8 + F.pmod(F.xxhash64(key, F.lit(11)), F.lit(8))
    placed = written(_numbered(placed, "__wish", part, "__place", "__link", key), "shard_places")
    size = lambda shard: F.floor((shard + 1) * total / shards) - F.floor(shard * total / shards)
    stays = (F.col("__wish") >= 0) & (F.col("__place") < size(F.col("__wish").cast("long")))
    settled = placed.where(stays).withColumn("shard", F.col("__wish").cast("int")).withColumn("slot", F.col("__place").cast("long"))

    # All others take the free places, shard after shard.
    taken = {row["shard"]: row["count"] for row in settled.groupBy("shard").count().collect()}
    free, offers = 0, []
    for shard in range(shards):
        used, quota = taken.get(shard, 0), (shard + 1) * total // shards - shard * total // shards
        offers.append({"shard": shard, "first": free, "after": free + quota - used, "used": used})
        free += quota - used
    others = _numbered(
        placed.where(~stays).withColumn("__all", F.lit(0)), "__all", F.pmod(F.xxhash64(key, "__link"), F.lit(PARTS * 8)), "__place", key
    ).drop("__all")
    offers = F.from_json(F.lit(json.dumps(offers)), "array<struct<shard int, first long, after long, used long>>")
    offer = F.filter(offers, lambda o: (F.col("__place") >= o["first"]) & (F.col("__place") < o["after"]))[0]
    filled = others.withColumn("__offer", offer).withColumn("shard", F.col("__offer.shard"))
    filled = filled.withColumn("slot", F.col("__offer.used") + F.col("__place") - F.col("__offer.first"))
    names = [F.col(f"`{c}`") for c in rows.columns if c not in ("__origin", "__link")] + ["shard", "slot"]
    return settled.select(*names).union(filled.select(*names))
