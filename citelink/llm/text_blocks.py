"""Whole texts of Arrow batches as flat byte arrays, and hashes of stretches of them.

Python steps on text work on blocks: the UTF-8 bytes of many documents side by
side plus the offset of each, so that NumPy handles thousands of texts per call.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Blocks whose arrays fit a processor's cache.
BLOCK_BYTES = 1 << 17

WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# ASCII letters, and all bytes of characters outside ASCII.
LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


@dataclass
class Block:
    """Documents start to stop of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text counts as empty.

    A block holds at most block_bytes, or one longer text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield Block(start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, kept for the next call."""
    if len(_powers[0]) < length:
        size = max(length, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


class StretchHasher:
    """64-bit hashes of any stretches of a block; equal bytes give equal hashes.

    With fold, A-Z count as a-z.
    """

    def __init__(self, data: np.ndarray, fold: bool = True):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        codes = _FOLDED_CODES if fold else _BYTE_CODES
        np.cumsum(codes[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        hashes = (self._sums[stops] - self._sums[starts]) * self._inverse[starts]
        return mix(hashes + (stops - starts).astype(np.uint64) * np.uint64(_BASE))


def words(block: Block, allowed: np.ndarray = ~WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of all runs of allowed bytes, and the first word of each text.

    A run ends with its text. The last array has one more entry than the block has texts.
    """
    inside = allowed[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.searchsorted(starts, block.offsets)
