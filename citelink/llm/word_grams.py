"""Hashes of neighbouring words, and bitmaps that tell which hashes a table may hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm.text_blocks import mix

_PLACES = mix(np.arange(501, 565, dtype=np.uint64)) | np.uint64(1)
# Bits for each hash of a filter, and the least and most bits as powers of two: no filter
# takes more than 64 MB. A crowded one lets more hashes through, never fewer.
BITS_PER_HASH = 32
FILTER_POWERS = (20, 29)
# Bits that Spark packs into one value.
_BUCKET_BITS = 32768


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of `size` words from each place on; the last size - 1 places hold shorter ones."""
    sums = np.zeros(len(words), np.uint64)
    for place in range(min(size, len(words))):
        sums[: len(words) - place] += words[place:] * _PLACES[place]
    return mix(sums)


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the hashes in a written table's one column of longs."""
    low, high = FILTER_POWERS
    bits = 1 << min(max((hashes.count() * BITS_PER_HASH).bit_length(), low), high)
    bit = F.col(hashes.columns[0]).bitwiseAND(F.lit(bits - 1)) + 1
    rows = hashes.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("bit"))
    found = np.zeros(bits // 8, np.uint8)
    for row in rows.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        start = (row["bucket"] - 1) * _BUCKET_BITS // 8
        found[start : start + _BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return found


def may_hold(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in a filter; about one in thirty others passes as well."""
    place = hashes & np.uint64(8 * len(found) - 1)
    return ((found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
