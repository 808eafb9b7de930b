"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from citelink.llm.text_blocks import Block, StretchHasher, mix, words

_PLACES = mix(np.arange(101, 133, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z equal to a-z.

    A shingle is a run of `size` words. A text with fewer words has its whole
    sequence of words as its one shingle; a text without words has none.
    """
    starts, stops, firsts = words(block)
    hashes = StretchHasher(block.data)(starts, stops)
    counts = np.diff(firsts)
    ends = np.repeat(firsts[1:], counts)
    at = np.arange(len(hashes))
    shingles = np.zeros(len(hashes), np.uint64)
    for place in range(size):
        inside = at + place < ends
        shingles[inside] += hashes[at[inside] + place] * _PLACES[place]
    shingles = mix(shingles)
    lengths = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return [np.unique(shingles[first : first + length]) for first, length in zip(firsts.tolist(), lengths.tolist())]
