"""One-permutation MinHash with optimal densification."""

from __future__ import annotations

import numpy as np

from citelink.llm.text_blocks import mix

BINS = 128
_SHIFT = np.uint64(64 - 7)
# For each bin, all bins in an order of its own: an empty bin copies the first filled one.
_DONORS = np.array([np.random.default_rng(i).permutation(BINS) for i in range(BINS)]).T.copy()


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS minimum hashes for each non-empty sorted set of 64-bit hashes.

    The hash space is cut into equal bins and the minimum of each is kept, so a set is
    hashed once. Two sets agree in a bin with the probability of their Jaccard similarity.
    """
    values = np.concatenate(sets)
    cells = np.repeat(np.arange(len(sets)) * BINS, [len(s) for s in sets]) + (values >> _SHIFT).astype(np.int64)
    firsts = np.flatnonzero(np.diff(cells, prepend=-1))
    minima, filled = np.zeros(len(sets) * BINS, np.uint64), np.zeros(len(sets) * BINS, bool)
    minima[cells[firsts]] = values[firsts]
    filled[cells[firsts]] = True
    empty = np.flatnonzero(~filled)
    for donors in _DONORS:
        if not len(empty):
            break
        source = empty - empty % BINS + donors[empty % BINS]
        found = filled[source]
        minima[empty[found]] = minima[source[found]]
        empty = empty[~found]
    return minima.reshape(-1, BINS)


def band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of `rows` neighbouring bins, different from band to band."""
    bands = minima.reshape(len(minima), -1, rows)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys
