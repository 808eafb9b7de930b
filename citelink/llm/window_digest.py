"""Fingerprints of texts from their statistically improbable byte windows.

Every window of 64 bytes has an entropy level. A level's rarity is learned from the
whole corpus, and in each neighbourhood the window of the rarest level wins. Windows
that win often are hashed into Bloom filters of 2048 bits, chained so that none gets
crowded. Two texts are as alike as the bits that their filters share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from citelink.llm.text_blocks import Block, StretchHasher, text_blocks
from citelink.llm.workers import map_rows, ship_package

WINDOW = 64
LEVELS = 1000
# A window is a feature if it is the rarest in this many of the 64 neighbourhoods around it.
WINS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5

_SCALE = 1 << 20
_COUNTS = np.arange(WINDOW + 1)
# Growth of the sum of c * log2(c) over byte counts c, scaled to whole numbers, when a count grows by one.
_GROWTH = np.diff(np.round(_SCALE * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int64))


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level 0 to LEVELS of the window at each byte that has WINDOW bytes from it on."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    order = np.argsort(data, kind="stable")
    groups = order + data[order].astype(np.int64) * (len(data) + WINDOW)
    if groups[-1] < 2**31:
        groups = groups.astype(np.int32)
    # Bytes lie grouped by value: count the equal ones among the 63 before and after each byte.
    counts, gap, near = np.zeros(len(data), np.uint8), np.empty_like(groups), np.empty(len(data), bool)
    for k in range(1, WINDOW):
        np.subtract(groups[k:], groups[:-k], out=gap[k:])
        np.less(gap[k:], WINDOW, out=near[k:])
        if not near[k:].any():
            break
        counts[k:] += near[k:]
    before = counts.astype(np.int64)
    place = np.arange(len(data))
    after = np.cumsum(np.bincount(place - before, minlength=len(data))) - 1 - place
    come, go = np.empty(len(data), np.int64), np.empty(len(data), np.int64)
    come[order], go[order] = _GROWTH[before], _GROWTH[after]
    sums = np.cumsum(np.concatenate([[come[:WINDOW].sum()], come[WINDOW:] - go[:-WINDOW]]))
    return LEVELS - (sums * (LEVELS / _GROWTH.sum())).astype(np.int32)


def _inside(block: Block) -> np.ndarray:
    """Whether the window at each byte lies within one text."""
    inside = np.ones(len(block.data), bool)
    for back in range(1, WINDOW):
        at = block.offsets[1:] - back
        inside[at[at >= block.offsets[:-1]]] = False
    return inside[: max(0, len(block.data) - WINDOW + 1)]


def level_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many windows of the whole corpus have each entropy level."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                counts += np.bincount(entropy_levels(block.data)[_inside(block)], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS + 1)), pa.array(counts)], ["level", "windows"])

    found = docs.select(F.col(f"`{text}`")).mapInArrow(run, "level long, windows long").groupBy("level").agg(F.sum("windows"))
    counts = np.zeros(LEVELS + 1, np.int64)
    for level, windows in found.collect():
        counts[level] = windows
    return counts


def _features(block: Block, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each feature, in order of position."""
    hasher, lengths = StretchHasher(block.data, fold=False), np.diff(block.offsets)
    short = np.flatnonzero((lengths > 0) & (lengths < WINDOW))
    texts, hashes = [short], [hasher(block.offsets[short], block.offsets[short + 1])]
    inside = _inside(block)
    if inside.any():
        size = len(inside)
        ranks = np.where(inside, rarity[entropy_levels(block.data)], LEVELS + 1)
        # Rank first, then position, in one number: 10 bits of rank leave 21 bits in a short one.
        shift, kind = (21, np.int32) if size < 1 << 21 else (48, np.int64)
        best = (ranks.astype(kind) << shift) | np.arange(size, dtype=kind)
        step = 1
        while step < WINDOW:  # best of the neighbourhood of WINDOW windows from each one on
            best[:-step] = np.minimum(best[:-step], best[step:])
            step *= 2
        winners = (best & ((1 << shift) - 1))[inside].astype(np.int64)
        starts = np.flatnonzero(np.diff(winners, prepend=-1))
        wins = np.diff(np.append(starts, len(winners)))
        winners = winners[starts]
        text = np.searchsorted(block.offsets, winners, "right") - 1
        chosen = (wins >= WINS) | (np.diff(text, prepend=-1) > 0)
        texts.append(text[chosen])
        hashes.append(hasher(winners[chosen], winners[chosen] + WINDOW))
    text, found = np.concatenate(texts), np.concatenate(hashes)
    order = np.argsort(text, kind="stable")
    return text[order], found[order]


def fingerprints(block: Block, rarity: np.ndarray) -> list[str]:
    """One fingerprint per text: its filters side by side in base64; empty for an empty text."""
    text, hashes = _features(block, rarity)
    firsts = np.searchsorted(text, np.arange(len(block.offsets)))
    chained = -(-np.diff(firsts) // FILTER_FEATURES)
    slots = np.concatenate([[0], np.cumsum(chained)])
    slot = slots[text] + (np.arange(len(text)) - firsts[text]) // FILTER_FEATURES
    bits = np.zeros((slots[-1], FILTER_BITS), bool)
    for k in range(FEATURE_BITS):
        bits[slot, (hashes >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)] = True
    packed, width = np.packbits(bits).tobytes(), FILTER_BITS // 8
    return [base64.b64encode(packed[a * width : b * width]).decode() for a, b in zip(slots[:-1].tolist(), slots[1:].tolist())]


def rarity_order(counts: np.ndarray) -> np.ndarray:
    """Rank of each entropy level, the rarest first; levels below a tenth carry too little and come last."""
    order = np.lexsort((np.arange(len(counts)), counts, np.arange(len(counts)) < len(counts) // 10))
    ranks = np.empty(len(counts), np.int64)
    ranks[order] = np.arange(len(counts))
    return ranks


def add_fingerprints(docs: DataFrame, counts: np.ndarray, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text, given the level counts of the corpus.

    Equal texts have equal fingerprints. A text under 64 bytes is one feature; a null or
    empty text has an empty fingerprint. A column that has the new name is replaced.
    """
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c != name]
    rarity = rarity_order(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for block in text_blocks(batch.column(text)) for f in fingerprints(block, rarity)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(found, pa.string())], [*names, name])

    schema = StructType([docs.schema[c] for c in names]).add(name, StringType())
    return map_rows(docs.select(*[F.col(f"`{c}`") for c in docs.columns]), run, schema)


def likeness(left: str, right: str) -> float:
    """0 to 1: how much of the smaller fingerprint is found in the other.

    Each filter counts with its best partner: the shared bits beyond those expected by
    chance, against the most there could be. Equal fingerprints give 1, and a text
    without features is only like another such text.
    """
    if left == right:
        return 1.0
    sides = sorted((np.frombuffer(base64.b64decode(x), np.uint8).reshape(-1, FILTER_BITS // 8) for x in (left, right)), key=len)
    if not len(sides[0]):
        return 0.0
    few, many = (np.unpackbits(side, axis=1).astype(np.float32) for side in sides)
    own, other = few.sum(1)[:, None], many.sum(1)[None, :]
    chance, most = own * other / FILTER_BITS, np.minimum(own, other)
    return float(np.clip((few @ many.T - chance) / np.maximum(most - chance, 1), 0, 1).max(1).mean())


def likeness_column(left: str, right: str) -> Column:
    """likeness() of two fingerprint columns; null if either is null."""

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([None if x is None or y is None else likeness(x, y) for x, y in pairs], pa.float64())

    return F.arrow_udf(compare, "double")(left, right)
