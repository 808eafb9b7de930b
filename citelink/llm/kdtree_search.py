"""Exact top-k search by inner product over KD-trees, one tree per shard.

Each shard is split at medians into leaves with tight bounding boxes. A box bounds the
score that any of its vectors can reach, so a query visits leaves from the best bound
down and stops once no bound reaches its k-th score. Every query first searches one
shard; the k-th score found there goes along to all others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelink.llm.scratch import written
from citelink.llm.workers import ship_package

SHARD_ROWS = 8192
LEAF_ROWS = 128


@dataclass
class Tree:
    """Vectors in leaf order; levels hold the lower and upper box corners of all nodes, the root first."""

    ids: np.ndarray
    vectors: np.ndarray
    cuts: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    order, cuts = np.arange(len(ids)), np.array([0, len(ids)])
    levels = []
    while True:
        low = np.array([vectors[order[a:b]].min(0) for a, b in zip(cuts, cuts[1:])])
        high = np.array([vectors[order[a:b]].max(0) for a, b in zip(cuts, cuts[1:])])
        levels.append((low, high))
        if np.diff(cuts).max() <= LEAF_ROWS:
            return Tree(ids[order], vectors[order], cuts, levels)
        halves = [0]
        for a, b, axis in zip(cuts, cuts[1:], (high - low).argmax(1)):
            middle = (a + b) // 2
            part = order[a:b]
            order[a:b] = part[np.argpartition(vectors[part, axis], middle - a)]
            halves += [middle, b]
        cuts = np.array(halves)


def _exact_type(*arrays: np.ndarray) -> type:
    """The fastest numbers in which all sums of products stay exact; object stands for Python's own."""
    sizes = [max(1, int(a.max(initial=0)), -int(a.min(initial=0))) for a in arrays]
    reach = sizes[0] * sizes[1] * arrays[0].shape[1]
    return np.float64 if reach < 2**53 else np.int64 if reach < 2**62 else object


# The greatest number that a decimal column holds.
MOST = 10**38 - 1
# Below any score.
NO_SCORE = -(1 << 200)
_LOWEST = {np.float64: -np.inf, np.int64: -(2**62), object: NO_SCORE}


def search(tree: Tree, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query number, vector id and score of each query's best k that reach its bound, but itself."""
    kind = _exact_type(queries, tree.vectors)
    queries, vectors = queries.astype(kind), tree.vectors.astype(kind)
    lowest = _LOWEST[kind]
    bounds = np.maximum(bounds, lowest).astype(kind)
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    alive = np.ones((len(queries), 1), bool)
    for depth, (low, high) in enumerate(tree.levels):
        reach = positive @ high.T.astype(kind) + negative @ low.T.astype(kind)
        alive = (np.repeat(alive, 2, axis=1) if depth else alive) & (reach >= bounds[:, None])
    reach = np.where(alive, reach, lowest)
    visits = np.argsort(-reach, axis=1, kind="stable")
    scores = np.full((len(queries), k), lowest, kind)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    open_ = np.arange(len(queries))
    for turn in range(visits.shape[1]):
        leaf = visits[open_, turn]
        going = alive[open_, leaf] & (reach[open_, leaf] >= bounds[open_])
        open_, leaf = open_[going], leaf[going]
        if not len(open_):
            break
        for one in np.unique(leaf):
            rows, a, b = open_[leaf == one], tree.cuts[one], tree.cuts[one + 1]
            found = queries[rows] @ vectors[a:b].T
            found[tree.ids[None, a:b] == query_ids[rows, None]] = lowest
            better = (found >= bounds[rows, None]).any(1)
            rows, found = rows[better], found[better]
            every = np.concatenate([scores[rows], found], axis=1)
            names = np.concatenate([ids[rows], np.broadcast_to(tree.ids[a:b], found.shape)], axis=1)
            if kind is object:
                order = np.argsort(names, axis=1, kind="stable")
                every, names = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)
                best = np.argsort(-every, axis=1, kind="stable")[:, :k]
            else:
                best = np.lexsort((names, -every), axis=1)[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
            bounds[rows] = np.maximum(bounds[rows], scores[rows, -1])
    row, place = np.nonzero((scores >= bounds[:, None]) & (scores > lowest))
    return row, ids[row, place], scores[row, place].astype(object if kind is object else np.int64)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    matrix = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return matrix


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k best partners of each query among all vectors, by inner product.

    vectors has an id (long) and a vector (array of long). Returns query_id, rank (from
    1), id and score; equal scores rank by smaller id. A query is never its own partner;
    with fewer than k others it gets all. Null ids and vectors take no part. Rows that
    share an id are partners of other queries one by one, but not of each other. A score
    that 64 bits can't hold is ranked as it is and reported as the nearest number they hold.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("id", "vector", F.coalesce(is_query, F.lit(False)).alias("query")).where("id is not null and vector is not null")
    low, high = F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    rows, width, low, high = vectors.agg(F.count("*"), F.max(F.size("vector")), low, high).first()
    shards, width = max(1, -(-rows // SHARD_ROWS)), width or 0
    # Sums that may pass 64 bits travel as decimals.
    wide = max(abs(low or 0), abs(high or 0)) ** 2 * width >= 2**62
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    def plant(shard: pa.Table) -> pa.Table:
        ids, matrix = shard["id"].to_numpy(), _matrix(shard["vector"], width)
        asked = shard["query"].to_numpy(zero_copy_only=False) if len(shard) else np.zeros(0, bool)
        parts = pickle.dumps(build_tree(ids, matrix)), pickle.dumps((ids[asked], matrix[asked]))
        return pa.table({"shard": shard["shard"][:1], "tree": pa.array(parts[:1], pa.binary()), "queries": pa.array(parts[1:], pa.binary())})

    trees = written(dealt.groupBy("shard").applyInArrow(plant, "shard int, tree binary, queries binary"), "search_trees")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, shard, tree, queries in zip(*(column.to_pylist() for column in batch.columns)):
                ids, matrix, *known = pickle.loads(queries)
                bounds = known[0] if known else np.full(len(ids), NO_SCORE, object)
                row, found, score = search(pickle.loads(tree), ids, matrix, bounds, k) if len(ids) else [np.zeros(0, np.int64)] * 3
                scores = pa.array([Decimal(max(-MOST, min(int(x), MOST))) for x in score], pa.decimal128(38)) if wide else pa.array(score.astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(found), scores], ["query_id", "id", "score"])

    def with_bounds(parts: pa.Table) -> pa.Table:
        """Give the queries of a shard the k-th score that their first search found."""
        ids, matrix = pickle.loads(next(q for q in parts["queries"].to_pylist() if q is not None))
        known = {row["query_id"]: int(row["kth"]) for row in parts.to_pylist() if row["kth"] is not None and row["kth"] > -MOST}
        queries = pickle.dumps((ids, matrix, np.array([known.get(i, NO_SCORE) for i in ids.tolist()], object)))
        return pa.table({"home": parts["shard"][:1], "queries": pa.array([queries], pa.binary())})

    kind = "decimal(38,0)" if wide else "long"
    schema = f"query_id long, id long, score {kind}"
    home = written(trees.select("shard", F.col("shard").alias("to"), "tree", "queries").mapInArrow(look, schema), "home_matches")
    kth = home.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("found")).where(F.col("found") >= k)
    kth = kth.select(F.pmod(F.xxhash64("query_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(None).cast("binary").alias("queries"), "query_id", "kth")
    asked = trees.select("shard", "queries", F.lit(None).cast("long").alias("query_id"), F.lit(None).cast(kind).alias("kth"))
    asked = asked.unionByName(kth).groupBy("shard").applyInArrow(with_bounds, "home int, queries binary")
    # Each block of queries visits every other shard: a stated query set against all rows.
    visits = asked.select("home", "queries", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).where("home != shard")
    away = visits.join(trees.select("shard", "tree"), "shard").select("home", "shard", "tree", "queries").mapInArrow(look, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    score = F.least(F.greatest("score", F.lit(-(2**63))), F.lit(2**63 - 1)).cast("long").alias("score")
    return home.union(away).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", score)
