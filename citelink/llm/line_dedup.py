"""Removal of lines that repeat across documents.

Two Bloom filters over the hashes of all lines, one for lines seen and one for lines
seen again, single out the lines that may repeat. Only those are shuffled, as digests
of the whole line, to confirm the repeat and find the first document that holds it.
A crowded filter lets more lines through to that check; it never hides a repeat.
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

from citelink.llm.scratch import broadcast_below, join_on_common_key, written
from citelink.llm.text_blocks import WHITE, Block, StretchHasher, text_blocks
from citelink.llm.workers import map_rows, ship_package

# Shorter lines are never removed.
KEY_CHARS = 10
# Bits of a filter for each document, and the least and most bits as powers of two:
# no filter takes more than 64 MB, whatever the size of the corpus.
BITS_PER_DOCUMENT = 256
FILTER_POWERS = (22, 29)
SLICE_BYTES = 1 << 19


@dataclass
class Lines:
    """All lines of a block: text i has lines firsts[i] to firsts[i + 1].

    Line j is data[starts[j]:stops[j]]; its key, without outer white space, is
    data[left[j]:right[j]]; long marks keys of enough characters.
    """

    starts: np.ndarray
    stops: np.ndarray
    firsts: np.ndarray
    left: np.ndarray
    right: np.ndarray
    long: np.ndarray


def split_lines(block: Block, key_chars: int) -> Lines:
    data, offsets = block.data, block.offsets
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    stops = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    firsts = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    solid = np.append(np.flatnonzero(~WHITE[data]), len(data))
    left = np.minimum(solid[np.searchsorted(solid, starts)], stops)
    right = np.maximum(solid[np.searchsorted(solid, stops) - 1] + 1, left)
    right = np.where(left == stops, left, right)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return Lines(starts, stops, firsts, left, right, chars[right] - chars[left] >= key_chars)


def _empty_filter(documents: int) -> np.ndarray:
    low, high = FILTER_POWERS
    return np.zeros(1 << min(max((documents * BITS_PER_DOCUMENT).bit_length(), low), high) - 3, np.uint8)


def _places(bits: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """The two bits of each hash in a filter."""
    return [hashes & np.uint64(8 * len(bits) - 1), (hashes >> np.uint64(32)) & np.uint64(8 * len(bits) - 1)]


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    first, second = _places(bits, hashes)
    bit = [(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 for place in (first, second)]
    return (bit[0] & bit[1]).astype(bool)


def _add(bits: np.ndarray, hashes: np.ndarray) -> None:
    for place in _places(bits, hashes):
        np.bitwise_or.at(bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))


def _local_filters(key_chars: int, documents: int):
    """Both filters of one partition, as the non-zero bytes of each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = _empty_filter(documents), _empty_filter(documents)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                lines = split_lines(block, key_chars)
                hashes = StretchHasher(block.data)(lines.left[lines.long], lines.right[lines.long])
                doc = np.repeat(np.arange(len(lines.firsts) - 1), np.diff(lines.firsts))[lines.long]
                order = np.argsort(hashes, kind="stable")
                hashes, doc = hashes[order], doc[order]
                same = hashes[1:] == hashes[:-1]
                _add(again, hashes[1:][same & (doc[1:] != doc[:-1])])
                hashes = hashes[np.append(True, ~same)[: len(hashes)]]
                _add(again, hashes[_holds(once, hashes)])
                _add(once, hashes)
        for start in range(0, len(once), SLICE_BYTES):
            parts = []
            for bits in (once, again):
                used = np.flatnonzero(bits[start : start + SLICE_BYTES]).astype(np.uint32)
                parts += [used.tobytes(), bits[start + used].tobytes()]
            if parts[0]:
                yield pa.RecordBatch.from_pylist([dict(zip(_SLICE.names, [start // SLICE_BYTES, *parts]))], _SLICE)

    return run


_SLICE = pa.schema([("slice", pa.int32())] + [(c, pa.binary()) for c in ("once_at", "once", "again_at", "again")])


def _merged_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted slices of all partitions; what two of them have seen was seen again."""
    current, once, again = None, None, None

    def output() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([again.tobytes()], pa.binary())], ["slice", "bits"])

    for batch in batches:
        for row in batch.to_pylist():
            if row["slice"] != current:
                if current is not None:
                    yield output()
                current, once, again = row["slice"], np.zeros(SLICE_BYTES, np.uint8), np.zeros(SLICE_BYTES, np.uint8)
            at, bits = np.frombuffer(row["once_at"], np.uint32), np.frombuffer(row["once"], np.uint8)
            again[at] |= once[at] & bits
            once[at] |= bits
            again[np.frombuffer(row["again_at"], np.uint32)] |= np.frombuffer(row["again"], np.uint8)
    if current is not None:
        yield output()


def _repeat_filter(docs: DataFrame, key_chars: int) -> np.ndarray:
    """The filter of lines seen again anywhere; 64 MB at most reach the driver."""
    documents = docs.count()
    schema = "slice int, once_at binary, once binary, again_at binary, again binary"
    parts = docs.select("text").mapInArrow(_local_filters(key_chars, documents), schema)
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merged_filters, "slice int, bits binary")
    bits = _empty_filter(documents)
    for row in merged.collect():
        bits[row["slice"] * SLICE_BYTES :][:SLICE_BYTES] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key.lower(), digest_size=16).digest()


def _suspects(docs: DataFrame, key_chars: int) -> DataFrame:
    """(doc_id, key) of each document's lines that the filter takes for repeated ones."""
    shared = docs.sparkSession.sparkContext.broadcast(_repeat_filter(docs, key_chars))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                lines = split_lines(block, key_chars)
                at = np.flatnonzero(lines.long)
                at = at[_holds(shared.value, StretchHasher(block.data)(lines.left[at], lines.right[at]))]
                doc = np.searchsorted(lines.firsts, at, "right") - 1 + block.start
                data = block.data.tobytes()
                keys = [_digest(data[a:b]) for a, b in zip(lines.left[at].tolist(), lines.right[at].tolist())]
                ids = batch.column("doc_id").take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary())], ["doc_id", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, f"doc_id {kind}, key binary").distinct()


def _without(text: str, keys: set[bytes], key_chars: int) -> tuple[str, int]:
    kept, dropped = [], 0
    for line in text.split("\n"):
        key = line.strip(" \t\n\x0b\x0c\r")
        if len(key) >= key_chars and _digest(key.encode()) in keys:
            dropped += 1
        else:
            kept.append(line)
    return "\n".join(kept), dropped


def drop_repeated_lines(docs: DataFrame, key_chars: int = KEY_CHARS) -> DataFrame:
    """Remove lines that an earlier document already holds.

    Lines are compared without outer ASCII white space and with A-Z as a-z. A line of
    at least key_chars characters that is in two or more documents stays only in the
    one with the smallest doc_id, there as often as it occurs. All columns of docs
    are kept, with the shortened text, and n_lines (before) and n_dropped are added,
    replacing columns of these names.

    A null text stays null and counts as one empty line. Rows that share a doc_id count
    as one document. Rows without doc_id keep all lines and count for no other row.
    A document of which every line goes has an empty text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")])
    suspects = written(_suspects(docs, key_chars), "suspect_lines")
    firsts = suspects.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    later = join_on_common_key(suspects, firsts, "key", "first_lines").where("doc_id != first")
    # One list per document, of its own distinct lines.
    gone = written(later.groupBy("doc_id").agg(F.collect_list("key").alias("__gone")), "repeated_lines")
    keys = gone.agg(F.sum(F.size("__gone")) + F.count("*")).first()[0] or 0
    joined = docs.join(broadcast_below(gone, keys), "doc_id", "left").select(*[F.col(f"`{c}`") for c in docs.columns], "__gone")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = batch.column("text").to_pylist(), [], []
            for i, keys in enumerate(batch.column("__gone").to_pylist()):
                lines.append((texts[i] or "").count("\n") + 1)
                dropped.append(0)
                if keys:
                    texts[i], dropped[i] = _without(texts[i] or "", set(keys), key_chars)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            counts = [pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *counts], [*names, "n_lines", "n_dropped"])

    names = docs.columns
    schema = StructType([*docs.schema.fields]).add("n_lines", LongType()).add("n_dropped", LongType())
    return map_rows(joined, run, schema)
