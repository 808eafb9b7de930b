"""Removal of long passages that an earlier document already holds, over a de Bruijn graph.

Every run of `span` words is an edge between the runs of one word less at its ends, and
a text is a walk over these edges.

1. Each run of words is tagged with the least hash of the shorter runs in it. Equal runs
   have equal tags and neighbours mostly share one, so a few tags a text suffice to find
   the stretches that other documents may repeat. Only these enter the graph.
2. An edge branches if its neighbours differ from one place to another. Between branching
   edges all texts follow the same path, so a path stands for all of its edges, and texts
   are cut into whole paths.
3. The digest of a path's words, joined with its first document, confirms the repeats;
   document and place tell which words go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from citelink.llm.scratch import written
from citelink.llm.text_blocks import Block, StretchHasher, mix, text_blocks, words
from citelink.llm.word_grams import gram_hashes, hash_filter, may_hold
from citelink.llm.workers import map_rows, ship_package

SPAN_WORDS = 13


@dataclass
class Walk:
    """Words, edges and tags of a block; edge i starts at word i of text doc[i] and is real where whole[i]."""

    words: np.ndarray
    doc: np.ndarray
    whole: np.ndarray
    edges: np.ndarray
    tags: np.ndarray
    firsts: np.ndarray


def _walk(block: Block, span: int) -> Walk:
    starts, stops, firsts = words(block)
    hashes = StretchHasher(block.data, fold=False)(starts, stops)
    counts = np.diff(firsts)
    whole = np.arange(len(hashes)) + span <= np.repeat(firsts[1:], counts)
    short = max(1, span * 5 // 8)
    tags = parts = gram_hashes(hashes, short)
    for shift in range(1, span - short + 1):
        tags = np.minimum(tags, np.append(parts[shift:], parts[:shift]) if shift < len(parts) else tags)
    return Walk(hashes, np.repeat(np.arange(len(counts)), counts), whole, gram_hashes(hashes, span), tags, firsts)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _tags(docs: DataFrame, span: int) -> DataFrame:
    """The tags of each text, each once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                walk = _walk(block, span)
                tags, doc = walk.tags[walk.whole], walk.doc[walk.whole]
                _, first = np.unique(mix(tags + doc.astype(np.uint64)), return_index=True)
                yield pa.RecordBatch.from_arrays([_longs(tags[first])], ["tag"])

    return docs.select("text").mapInArrow(run, "tag long")


def _followed(walk: Walk, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that other documents may repeat, and which of them follow on such an edge of the same text."""
    inside = walk.whole & may_hold(known, walk.tags)
    follows = np.zeros(len(inside), bool)
    follows[1:] = inside[1:] & inside[:-1] & (walk.doc[1:] == walk.doc[:-1])
    return inside, follows


def _neighbours(docs: DataFrame, span: int, shared_tags) -> DataFrame:
    """Each edge with a hash of the edges before and after it in a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                walk = _walk(block, span)
                inside, follows = _followed(walk, shared_tags.value)
                before, after = np.zeros((2, len(inside)), np.uint64)
                at = np.flatnonzero(follows)
                before[at], after[at - 1] = walk.edges[at - 1], walk.edges[at]
                both = mix(before * np.uint64(3) + mix(after))
                yield pa.RecordBatch.from_arrays([_longs(walk.edges[inside]), _longs(both[inside])], ["edge", "neighbours"])

    return docs.select("text").mapInArrow(run, "edge long, neighbours long")


def _pieces(docs: DataFrame, span: int, shared_tags, shared_branches) -> DataFrame:
    """(piece, doc_id, version, start, stop) of all path pieces in all texts, in words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                walk = _walk(block, span)
                inside, follows = _followed(walk, shared_tags.value)
                branches = inside & may_hold(shared_branches.value, walk.edges)
                opens = inside & (~follows | branches | np.append(False, branches[:-1])[: len(branches)])
                first = np.flatnonzero(opens)
                # A piece ends where the next one opens or where the edges end.
                breaks = np.flatnonzero(opens | ~inside)
                place = np.searchsorted(breaks, first, "right")
                stop = np.append(breaks, len(inside))[place] + span - 1
                data = walk.words
                digests = [hashlib.blake2b(data[a:b].tobytes(), digest_size=16).digest() for a, b in zip(first.tolist(), stop.tolist())]
                doc = walk.doc[first]
                ids, version = (batch.column(c).take(pa.array(doc + block.start)) for c in ("doc_id", "version"))
                places = [pa.array(x - walk.firsts[doc], pa.int64()) for x in (first, stop)]
                columns = [pa.array(digests, pa.binary()), ids, version, *places]
                yield pa.RecordBatch.from_arrays(columns, ["piece", "doc_id", "version", "start", "stop"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"piece binary, doc_id {kind}, version long, start long, stop long")


def repeated_spans(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """(doc_id, version, start, stop): stretches of words that a document with a smaller doc_id holds too.

    start and stop count words from 0, stop excluded; version is the hash of the text, which
    tells rows that share a doc_id apart. Every run of `span` words that also
    starts in an earlier document lies in one of the stretches, and each stretch consists
    of such runs. Stretches of one document may overlap.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    docs = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("version"))
    tags = _tags(docs, span).groupBy("tag").agg(F.count("*").alias("texts")).where("texts > 1")
    shared_tags = context.broadcast(hash_filter(written(tags.select("tag"), "shared_tags")))
    edges = _neighbours(docs, span, shared_tags).groupBy("edge").agg(F.min("neighbours").alias("least"), F.max("neighbours").alias("most"))
    shared_branches = context.broadcast(hash_filter(written(edges.where("least != most").select("edge"), "branching_edges")))

    pieces = written(_pieces(docs, span, shared_tags, shared_branches), "path_pieces")
    firsts = pieces.groupBy("piece").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    firsts = written(firsts.select("piece", "first"), "first_pieces")
    return pieces.join(firsts, "piece").where("doc_id > first").select("doc_id", "version", "start", "stop")


def drop_repeated_spans(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """Remove every word inside a run of `span` words that also starts in an earlier document.

    Words are what ASCII white space separates, compared as they are. Documents are judged
    as they come in, not on what is left of earlier ones. All columns of docs are kept; text
    holds the words that stay, joined by one space. n_words (before) and n_removed are
    added, replacing columns of these names.

    Null and empty texts have no words and become empty. Rows that share a doc_id count as
    one document, and rows without doc_id keep all words and count for no other row.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_removed")])
    spans = repeated_spans(docs, span).distinct()
    spans = spans.groupBy("doc_id", F.col("version").alias("__version"))
    spans = written(spans.agg(F.collect_list(F.struct("start", "stop")).alias("__spans")), "repeated_spans")
    joined = docs.withColumn("__version", F.xxhash64("text")).join(spans, ["doc_id", "__version"], "left")
    joined = joined.select(*[F.col(f"`{c}`") for c in docs.columns], "__spans")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, found in zip(batch.column(names.index("text")).to_pylist(), batch.column(len(names)).to_pylist()):
                kept = (text or "").encode().split()
                counts.append(len(kept))
                if found:
                    stays = np.ones(len(kept), bool)
                    for part in found:
                        stays[part["start"] : part["stop"]] = False
                    kept = [kept[i] for i in np.flatnonzero(stays).tolist()]
                removed.append(counts[-1] - len(kept))
                texts.append(b" ".join(kept).decode())
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(i) for i, c in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"])

    return map_rows(joined, run, StructType([*docs.schema.fields]).add("n_words", LongType()).add("n_removed", LongType()))
