"""Near-duplicate documents by MinHash, confirmed on the full shingle sets.

1. Each text becomes its set of word shingles; equal sets count as one node.
2. One-permutation MinHash signatures are cut into bands. Nodes that agree in a band
   share a bucket.
3. Every bucket links its members to its smallest node only, so a bucket of n members
   gives n - 1 candidate pairs. These are confirmed by exact set similarity.
4. Two members can be alike although neither is like the smallest node. Stars whose
   members are still in different components are therefore compared among themselves,
   block by block inside tasks, and only links that join components leave the task.

With 32 bands of 4 bins, a pair at similarity 0.75 meets in at least one bucket with
probability 0.999995.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm.components import components
from citelink.llm.one_permutation import band_keys, signatures
from citelink.llm.scratch import broadcast_below, join_on_common_key, written
from citelink.llm.shingles import shingle_sets
from citelink.llm.text_blocks import text_blocks
from citelink.llm.workers import ship_package

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BAND_BINS = 4

# Members of a star that one task compares with as many others.
STAR_BLOCK = 256


def _node(shingles: np.ndarray) -> int:
    """64 bits that stand for a whole set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, set size, node and band keys of every document; no node for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block, words)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(signatures(full), BAND_BINS).view(np.int64) if full else ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[block.start : block.stop],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "node", "bands"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_shingles long, node long, bands array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the wanted nodes, from one document of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_pylist()
            for block in text_blocks(batch.column("text")):
                sets = shingle_sets(block, words)
                # Rows that share an id may hold another text than the one asked for.
                found = [(n, s) for n, s in zip(nodes[block.start : block.stop], sets) if n == _node(s)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([n for n, _ in found], pa.int64()),
                        pa.array([s.view(np.int64) for _, s in found], pa.list_(pa.int64())),
                    ],
                    ["node", "shingles"],
                )

    return docs.join(broadcast_below(wanted), "doc_id").select("node", "text").mapInArrow(run, "node long, shingles array<long>")


def _joining_links(percent: int):
    """Compare two blocks of a star; return links that join different components."""

    def run(block: pa.Table) -> pa.Table:
        nodes, first = np.unique(block["node"].to_numpy(), return_index=True)
        block = block.take(first)
        roots = block["root"].to_numpy()
        lists = block["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        values, column, shared = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row, use = np.repeat(np.arange(len(nodes)), sizes), shared[column] > 1
        order = np.argsort(column[use], kind="stable")
        row, column = row[use][order], column[use][order]
        common = np.zeros((len(nodes), len(nodes)), np.float32)
        width = 4096
        for start in range(0, len(values), width):
            a, b = np.searchsorted(column, [start, start + width])
            if a < b:
                held = np.zeros((len(nodes), width), np.float32)
                held[row[a:b], column[a:b] - start] = 1
                common += held @ held.T
        common = common.astype(np.int64)
        union = sizes[:, None] + sizes[None, :] - common
        left, right = np.nonzero(np.triu(100 * common >= percent * union, 1) & (roots[:, None] != roots[None, :]))
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while x in parent:
                x = parent[x]
            return x

        joined = []
        for a, b in zip(roots[left].tolist(), roots[right].tolist()):
            if top(a) != top(b):
                parent[top(a)] = top(b)
                joined.append((a, b))
        return pa.table({"a": pa.array([x for x, _ in joined], pa.int64()), "b": pa.array([x for _, x in joined], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The group of near-duplicates that each row of docs (doc_id, text) belongs to.

    Returns doc_id, n_shingles (size of the text's shingle set), component_id (the
    smallest doc_id reached over links of at least `percent` % similarity, itself
    included) and kept (whether doc_id is that smallest one). Null, empty and blank
    texts have no shingles and are linked with nothing. Repeated rows come back
    repeated, in one group. A row without doc_id takes its group's id if it has one.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = written(_sketches(docs, words), "sketches")
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    nodes = written(nodes, "nodes")

    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("members")).where("members > 1")
    stars = join_on_common_key(buckets, centres, "bucket", "centres").where("node != centre").select("centre", "node").distinct()
    stars = written(stars, "stars")

    ends = stars.select("node").union(stars.select("centre")).distinct()
    wanted = written(nodes.join(ends, "node").where("doc_id is not null").select("doc_id", "node"), "wanted")
    sets = written(_full_sets(docs, wanted, words), "sets")

    common = F.size(F.array_intersect("shingles", "centre_shingles"))
    union = F.size("shingles") + F.size("centre_shingles") - common
    links = (
        stars.join(sets, "node")
        .join(sets.select(F.col("node").alias("centre"), F.col("shingles").alias("centre_shingles")), "centre")
        .where(100 * common >= percent * union)
        .select("centre", "node")
    )
    roots = components(links)

    # Stars with members in different components: compare those members among themselves.
    members = stars.union(stars.select("centre", "centre").distinct()).join(roots, "node", "left")
    members = members.withColumn("root", F.coalesce("root", "node"))
    split = members.groupBy("centre").agg(F.count("*").alias("members"), F.min("root").alias("low"), F.max("root").alias("high"))
    split = split.where("low != high and members > 2").select("centre", F.ceil(F.col("members") / STAR_BLOCK).alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (
        join_on_common_key(members, split, "centre", "split_stars")
        .select("centre", "node", "root", own.alias("own"), other.alias("other"))
        .select("centre", "node", "root", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .join(sets, "node")
    )
    more = cells.groupBy("centre", "x", "y").applyInArrow(_joining_links(percent), "a long, b long")
    merged = components(more)

    final = F.coalesce("top", "root", "node")
    groups = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = groups.join(merged.toDF("root", "top"), "root", "left").select("node", "doc_id", final.alias("root"))
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = groups.select("node", "root").join(smallest, "root").select("node", "component_id")
    found = sketches.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    Of rows that share a doc_id, one stays. Rows without doc_id all stay.
    """
    groups = written(near_duplicates(docs, words, percent).where("doc_id is not null"), "duplicate_groups")
    ids = groups.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    special = written(ids.where("not kept or rows > 1"), "special_documents")
    names = [F.col(f"`{c}`") for c in docs.columns]
    single = docs.join(broadcast_below(special.select("doc_id")), "doc_id", "left_anti").select(*names)
    repeated = written(special.where("kept").select("doc_id"), "repeated_documents")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(broadcast_below(repeated), "doc_id", "left_semi").select(*names).dropDuplicates(["doc_id"]))
