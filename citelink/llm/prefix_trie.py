"""The trie of conversations: one node for each distinct sequence of first turns.

Conversations are dealt into shards by ranges of their turns, cut at sampled conversations
(splitters). A node that reaches over a cut is the beginning of a splitter, so the trie of
the splitters, the skeleton, holds all nodes that several shards share. Every shard sorts
its conversations and finishes all other nodes alone. For skeleton nodes it returns what it
has seen of them, which is summed over the shards and then up the skeleton.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm.scratch import written
from citelink.llm.workers import ship_package

# Conversations of a shard, about, and sampled ones for each shard to cut at.
SHARD_CONVERSATIONS = 20_000
SAMPLED = 20
# Bytes of a turn's digest.
TURN = 16

NODE = (
    "skeleton int, parent_skeleton int, shard int, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, size long, ends string"
)
_NODE_TYPES = [pa.int32()] * 3 + [pa.int64()] * 8 + [pa.string()]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): the digests of all turns in a row, and the length of each turn's text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("size"))
    paths = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    paths = paths.select(F.col("conv_id").cast("long"), path.alias("path"), F.transform("turns", lambda t: t["size"]).alias("sizes"))
    if conversations is None:
        return paths
    others = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(paths, "conv_id", "left_anti")
    return paths.union(others.select("conv_id", F.lit(b""), F.array().cast("array<int>")))


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // TURN
    differ = np.frombuffer(a, np.uint8, most) != np.frombuffer(b, np.uint8, most)
    return int(differ.argmax()) // TURN


class Skeleton:
    """The trie of sorted splitters; numbers[i][d] is the node of splitter i's first d turns, 0 the root."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.parents, self.depths = [-1], [0]
        self.numbers: list[list[int]] = []
        last, known = b"", [0]
        for path, _ in splitters:
            nodes = known[: _shared_turns(last, path) + 1]
            while len(nodes) <= len(path) // TURN:
                self.parents.append(nodes[-1])
                self.depths.append(len(nodes))
                nodes.append(len(self.parents) - 1)
            self.numbers.append(nodes)
            last, known = path, nodes

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def nodes(self, shard: int, path: bytes) -> list[int]:
        """The skeleton nodes that a path of a shard starts with, the root first."""
        best = [0]
        for i in (shard - 1, shard):
            if 0 <= i < len(self.splitters):
                shared = _shared_turns(self.splitters[i][0], path) + 1
                if shared > len(best):
                    best = self.numbers[i][:shared]
        return best


def _shard_nodes(shared):
    """Nodes of one shard: finished ones, and the shard's part of skeleton nodes."""

    def run(rows: pa.Table) -> pa.Table:
        skeleton, shard = shared.value, rows["shard"][0].as_py()
        order = sorted(zip(rows["path"].to_pylist(), rows["conv_id"].to_pylist(), range(len(rows))))
        sizes = rows["sizes"].to_pylist()
        # One list for each column of a node; a node's place is given when it opens.
        number, parent, first, depth, convs, children, leaves, saved, size, ends = out = [[] for _ in range(10)]
        open_nodes: list[int] = []

        def close() -> None:
            node = open_nodes.pop()
            own = number[node] is not None
            if not own:
                leaves[node] = leaves[node] or 1
                saved[node] += (convs[node] - 1) * size[node]
            if open_nodes:
                above = open_nodes[-1]
                first[above] = first[node] if first[above] is None else min(first[above], first[node])
                convs[above] += convs[node]
                # Skeleton nodes are counted as children and leaves when the shards are put together.
                children[above] += not own
                leaves[above] += leaves[node]
                saved[above] += saved[node]

        last = None
        for path, conv, row in order:
            if path != last:
                keep = 0 if last is None else _shared_turns(last, path) + 1
                while len(open_nodes) > keep:
                    close()
                known = skeleton.nodes(shard, path)
                for d in range(len(open_nodes), len(path) // TURN + 1):
                    fresh = (known[d] if d < len(known) else None, open_nodes[-1] if open_nodes else None, None, d, 0, 0, 0, 0, sizes[row][d - 1] if d else 0, [])
                    for column, value in zip(out, fresh):
                        column.append(value)
                    open_nodes.append(len(number) - 1)
                last = path
            node = open_nodes[-1]
            convs[node] += 1
            first[node] = conv if first[node] is None else min(first[node], conv)
            ends[node].append(conv)
        while open_nodes:
            close()

        inner = [p is not None and number[p] is None for p in parent]
        texts = [",".join(map(str, e)) for e in ends]
        columns = [
            number,
            [None if p is None or i else number[p] for p, i in zip(parent, inner)],
            [shard] * len(number),
            first,
            depth,
            [first[p] if i else None for p, i in zip(parent, inner)],
            convs,
            children,
            leaves,
            saved,
            size,
            [t if n is not None else hashlib.sha256(t.encode()).hexdigest() for t, n in zip(texts, number)],
        ]
        names = [column.split()[0] for column in NODE.split(", ")]
        return pa.table([pa.array(c, t) for c, t in zip(columns, _NODE_TYPES)], names)

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each skeleton node's ids; rows come node by node and shard by shard."""
    node, running = None, None
    for batch in batches:
        for number, ids in zip(batch.column("skeleton").to_pylist(), batch.column("ends").to_pylist()):
            if number == node:
                running.update(b"," + ids.encode())
                continue
            if node is not None:
                yield pa.RecordBatch.from_pydict({"skeleton": pa.array([node], pa.int32()), "digest": [running.hexdigest()]})
            node, running = number, hashlib.sha256(ids.encode())
    if node is not None:
        yield pa.RecordBatch.from_pydict({"skeleton": pa.array([node], pa.int32()), "digest": [running.hexdigest()]})


def _summed_up(skeleton: Skeleton, parts: list) -> list[tuple]:
    """Add the skeleton's own nodes to what the shards counted below them, from the deepest up."""
    rows = {row["skeleton"]: row.asDict() for row in parts}
    more = {number: [0, 0, 0] for number in rows}
    found = []
    for number in sorted(rows, key=lambda n: -skeleton.depths[n]):
        row, (children, leaves, saved) = rows[number], more[number]
        row["n_children"] += children
        own = (row["n_convs"] - 1) * row["size"]
        leaves, saved = leaves + (row["n_children"] == 0), saved + own
        above = skeleton.parents[number]
        if above >= 0:
            more[above] = [x + y for x, y in zip(more[above], (1, leaves, saved))]
        found.append(
            (number, row["conv_id"], row["depth"], rows[above]["conv_id"] if above >= 0 else None, row["n_convs"])
            + (row["n_children"], row["n_leaves"] + leaves, row["saved_tokens"] + saved)
        )
    return found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in turns.

    turns has conv_id, turn (null first), role and text; turns of one conversation with equal
    numbers are put in an order that depends on their role and text only. Null roles and texts
    count as empty, and rows without conv_id for nothing. conversations (conv_id) adds those
    that may have no turns. Repeated rows are turns of their own.

    Returns conv_id (the smallest conversation that starts so), depth, parent_conv_id (null
    for the root), n_convs, n_children, n_leaves (nodes without children below, or itself),
    saved_tokens (characters of text that need not be stored or processed again, if every
    node of the subtree is kept once) and ends_sha256 (of the ids of the conversations that
    end here, in order, joined by commas). Without conversations there are no rows.

    A conversation's turns, as digests of 16 bytes, are held in one task. The driver holds
    the skeleton: one conversation's turns for each shard.
    """
    spark = turns.sparkSession
    ship_package(spark)
    paths = written(_paths(turns, conversations), "turn_paths")
    total = paths.count()
    shards = max(-(-total // SHARD_CONVERSATIONS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    share = min(1.0, SAMPLED * shards / max(total, 1))
    sample = paths.where(F.xxhash64("conv_id") / 2.0**64 + 0.5 <= share).select("path", "conv_id").orderBy("path", "conv_id")
    sample = [(bytes(row["path"]), row["conv_id"]) for row in sample.collect()]
    step = max(1.0, len(sample) / shards)
    skeleton = Skeleton([sample[int(i * step)] for i in range(1, shards) if int(i * step) < len(sample)])
    shared = spark.sparkContext.broadcast(skeleton)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([shared.value.shard(*key) for key in keys], pa.int32()))

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, sizes array<int>, shard int")
    nodes = written(dealt.groupBy("shard").applyInArrow(_shard_nodes(shared), NODE), "trie_nodes")

    parts = nodes.where("skeleton is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = parts.groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("size").alias("size"), *sums)
    columns = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    top = spark.createDataFrame(_summed_up(skeleton, parts.collect()), f"skeleton int, {columns}")
    chunks = nodes.where("skeleton is not null and ends != ''").select("skeleton", "shard", "ends")
    digests = chunks.repartition("skeleton").sortWithinPartitions("skeleton", "shard").mapInArrow(_digests, "skeleton int, digest string")

    names = [column.split()[0] for column in columns.split(", ")]
    top_rows = top.join(digests, "skeleton", "left").select(*names, F.coalesce("digest", F.lit(_NO_ENDS)).alias("ends_sha256"))
    # One row for each skeleton node.
    above = F.broadcast(top.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("above")))
    rest = nodes.where("skeleton is null").join(above, "parent_skeleton", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return top_rows.union(rest.select(*names, F.col("ends").alias("ends_sha256")))
