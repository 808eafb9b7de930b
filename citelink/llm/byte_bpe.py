"""Byte-level BPE encoding and decoding with a public rank file.

Texts are cut by the split pattern, and every distinct piece of a batch is encoded
once by replaying the merges over all pieces together: an index leads from each
mergeable pair's rank to the positions that hold it, ranks are taken in order, and a
merge touches only its two neighbours. Texts then look up their pieces.

Token ids are stored as little-endian unsigned 32-bit integers, ready for training
files. A null or empty text has no tokens; repeated rows are encoded alike; text of
any length is encoded whole.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from citelink.llm.text_blocks import text_blocks
from citelink.llm.workers import map_rows, ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct pieces that a task remembers between batches, and output bytes per batch.
REMEMBERED_PIECES = 400_000
OUTPUT_BYTES = 4 << 20
# Text whose new pieces are merged together; more would not fit a processor's cache.
REPLAY_BYTES = 2 << 20

_NO_PAIR = np.int32(2**31 - 1)


def _join(flat: np.ndarray, offsets: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The stretches flat[offsets[i]:offsets[i + 1]] of all items, side by side."""
    lengths = offsets[items + 1] - offsets[items]
    stops = np.cumsum(lengths)
    total = int(stops[-1]) if len(stops) else 0
    return flat[np.repeat(offsets[items] - (stops - lengths), lengths) + np.arange(total)]


@dataclass
class Vocabulary:
    """Byte strings by token id, where the id is also the merge rank."""

    tokens: list[bytes]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        if sorted(ranks) != list(range(len(ranks))):
            raise ValueError(f"{path}: ranks are not 0 to {len(ranks) - 1}")
        return cls([ranks[i] for i in range(len(ranks))])

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {token: i for i, token in enumerate(self.tokens)}

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ids[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that make up another token, as sorted keys, and that token's rank."""
        found = {}
        for rank, token in enumerate(self.tokens):
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys = np.array(sorted(found), np.int64)
        return keys, np.array([found[k] for k in keys.tolist()], np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self.pairs
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, ranks[at], _NO_PAIR)

    @cached_property
    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum([0, *map(len, self.tokens)])

    def decode(self, ids: np.ndarray) -> bytes:
        return _join(*self.flat, ids).tobytes()

    def encode_piece(self, piece: bytes) -> list[int]:
        """Merge one piece by itself: always its lowest-ranked pair, the leftmost first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, _NO_PAIR) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == _NO_PAIR:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[part] for part in parts]


def replay_merges(vocabulary: Vocabulary, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty pieces together; returns all their ids and the offsets of each piece."""
    offsets = np.cumsum([0, *map(len, pieces)])
    size = int(offsets[-1])
    token = vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.arange(1, size + 1, dtype=np.int32)
    before = np.arange(-1, size - 1, dtype=np.int32)
    after[offsets[1:] - 1] = size  # position size stands for "none"
    before[offsets[:-1]] = size
    token, after, before = np.append(token, 0), np.append(after, size), np.append(before, size)
    alive, merged = np.ones(size + 1, bool), np.zeros(size + 1, bool)
    rank = np.full(size + 1, _NO_PAIR)
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def note(positions: np.ndarray) -> np.ndarray:
        """Rank the pairs that begin at these positions and put them into the index."""
        right = after[positions]
        ranks = np.where(right < size, vocabulary.pair_ranks(token[positions], token[right]), _NO_PAIR)
        rank[positions] = ranks
        usable = ranks != _NO_PAIR
        found, positions = ranks[usable], positions[usable]
        order = np.argsort(found, kind="stable")
        found, positions = found[order], positions[order]
        cuts = np.flatnonzero(np.diff(found, prepend=-1))
        for value, group in zip(found[cuts].tolist(), np.split(positions, cuts[1:])):
            if value not in index:
                index[value] = []
                heapq.heappush(queue, value)
            index[value].append(group)
        return ranks

    note(np.arange(size, dtype=np.int32))
    out_of_order = []
    while queue:
        current = heapq.heappop(queue)
        left = np.concatenate(index.pop(current))
        left = np.sort(left[rank[left] == current])
        if not len(left):
            continue
        chained = np.zeros(len(left), bool)
        np.equal(after[left[:-1]], left[1:], out=chained[1:])
        if chained.any():  # as in "aaaa": of overlapping pairs, every second one merges
            at = np.arange(len(left))
            left = left[(at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0]
        right = after[left]
        token[left] = current
        after[left] = after[right]
        before[after[right]] = left
        alive[right] = False
        rank[right] = _NO_PAIR
        merged[left] = True
        neighbours = before[left]
        touched = np.concatenate([left, neighbours[(neighbours < size) & ~merged[neighbours]]])
        merged[left] = False
        lower = note(touched) < current
        if lower.any():
            out_of_order.append(touched[lower])

    kept = np.flatnonzero(alive[:size])
    ids, starts = token[kept], np.searchsorted(kept, offsets)
    alone = {i for i, piece in enumerate(pieces) if piece in vocabulary.ids and starts[i + 1] - starts[i] > 1}
    if out_of_order:  # a merge made a pair of a lower rank, which should have come first in its piece
        alone.update((np.searchsorted(offsets, np.concatenate(out_of_order), "right") - 1).tolist())
    if not alone:
        return ids, starts
    parts = np.split(ids, starts[1:-1])
    for i in alone:
        whole = vocabulary.ids.get(pieces[i])
        parts[i] = np.array(vocabulary.encode_piece(pieces[i]) if whole is None else [whole], np.int32)
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


class Encoder:
    """Encodes batches of texts, remembering the pieces it has seen."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        if len(self.numbers) > REMEMBERED_PIECES:
            self._forget()
        known = len(self.numbers)
        number = self.numbers.__getitem__
        cut = [np.fromiter(map(number, self.split(text.as_py() or "")), np.int32) for text in texts]
        new = [piece.encode() for piece in list(self.numbers)[known:]]
        if new:
            ids, offsets = replay_merges(self.vocabulary, new)
            self.offsets = np.concatenate([self.offsets, offsets[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        for pieces in cut:
            yield _join(self.ids, self.offsets, pieces)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add the column tokens (binary) to the documents.

    With decoded, a column of that name holds the bytes that the ids decode to.
    Columns of the input that have these names are replaced.
    """
    ship_package(docs.sparkSession)
    added = ["tokens"] + ([decoded] if decoded else [])
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added or c == text])
    kept = [c for c in source.columns if c not in added]
    schema = StructType([source.schema[c] for c in kept])
    for name in added:
        schema = schema.add(name, BinaryType())
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)

        def encoded(texts: pa.Array) -> Iterator[np.ndarray]:
            for block in text_blocks(texts, REPLAY_BYTES):
                yield from encoder.encode(texts.slice(block.start, block.stop - block.start))

        def output(rows: pa.RecordBatch, columns: list[list[bytes]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [rows.column(c) for c in kept] + [pa.array(c, pa.binary()) for c in columns], kept + added
            )

        for batch in batches:
            start, filled, columns = 0, 0, [[] for _ in added]
            for i, ids in enumerate(encoded(batch.column(text))):
                columns[0].append(ids.astype("<u4").tobytes())
                if decoded:
                    columns[1].append(encoder.vocabulary.decode(ids))
                filled += sum(len(c[-1]) for c in columns)
                if filled >= OUTPUT_BYTES:
                    yield output(batch.slice(start, i + 1 - start), columns)
                    start, filled, columns = i + 1, 0, [[] for _ in added]
            yield output(batch.slice(start), columns)

    return map_rows(source, run, schema)


def decode(rows: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids decode to; null ids give null."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    source = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != decoded])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = (value.as_py() for value in batch.column(tokens))
            texts = [None if ids is None else shared.value.decode(np.frombuffer(ids, "<u4").astype(np.int64)) for ids in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, decoded])

    return map_rows(source, run, StructType([*source.schema.fields]).add(decoded, BinaryType()))
