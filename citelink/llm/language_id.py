"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of 4-character sequences. All
sequences lie in one sorted array of hashes, next to their log-probability in every
language, so a text is looked up once for all of them. The language of the lowest
cross-entropy per character wins; a text that even this one describes worse than it
describes nearly all its own texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelink.llm.scratch import sample_per_class
from citelink.llm.text_blocks import mix
from citelink.llm.workers import ship_package

ORDER = 4
# Documents of each language used for fitting; every fifth of them, if there are five, only sets the scores.
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
# Standard deviations above the usual cross-entropy at which a text is rejected.
REJECT_DEVIATIONS = 6.0

_SPACE = np.uint64(32)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _characters(text: str) -> np.ndarray:
    """Lower-case letters with one space for each run of anything else, a space first; 16 bits each."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[:1] = letter[:1]
    values = np.where(letter, np.where(points < 0xFFFF, points, 0xFFFF), 32)[kept]
    return np.concatenate([[32], values]).astype(np.uint64)


def _sequences(characters: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The last `order` characters at each one after the first space, packed into 64 bits."""
    padded = np.concatenate([np.full(order - 1, _SPACE), characters[1:]])
    packed = np.zeros(max(0, len(characters) - 1), np.uint64)
    for k in range(order):
        packed = (packed << np.uint64(16)) | padded[k : k + len(packed)]
    return packed


class HashArray:
    """Sorted hashes with an index over their first bits."""

    def __init__(self, packed: np.ndarray):
        hashes = mix(packed)
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        self.shift = np.uint64(64 - max(8, int(2 * len(packed)).bit_length()))
        marks = np.arange(1 << (64 - int(self.shift)), dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(self.hashes[:-1], marks).astype(np.int32)

    def find(self, packed: np.ndarray) -> np.ndarray:
        """Place of each value in the sorted array, -1 where it has none."""
        wanted = mix(packed)
        at = self.starts[wanted >> self.shift].astype(np.int64)
        found = np.where(self.hashes[at] == wanted, at, -1)
        open_ = np.flatnonzero(self.hashes[at] < wanted)
        while len(open_):
            at[open_] += 1
            here = self.hashes[at[open_]]
            hit = here == wanted[open_]
            found[open_[hit]] = at[open_[hit]]
            open_ = open_[here < wanted[open_]]
        return found


@dataclass
class LanguageModel:
    """By order from 1 on: sequences with their log-probabilities, and contexts with their back-off weights (log2)."""

    languages: list[str]
    sequences: list[HashArray]
    chances: list[np.ndarray]
    contexts: list[HashArray]
    backoffs: list[np.ndarray]
    slope: float = 8.0
    limits: np.ndarray | None = None

    def log_chances(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """log2 of each last character's probability after the others; one column per language."""
        if order == 0:
            return np.full((len(packed), len(self.languages)), -16.0, np.float32)
        at = self.sequences[order - 1].find(packed)
        result = self.chances[order - 1][at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            rest = packed[missing]
            lower = self.log_chances(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            context = self.contexts[order - 1].find(rest >> np.uint64(16))
            result[missing] = lower + np.where(context[:, None] < 0, 0, self.backoffs[order - 1][context])
        return result

    def cross_entropy(self, texts: list[str | None]) -> np.ndarray:
        """Bits per character of each text in each language; not a number for texts without letters."""
        result = np.full((len(texts), len(self.languages)), np.nan)
        group: list[tuple[int, np.ndarray]] = []
        size = 0
        for i, text in enumerate(texts):
            packed = _sequences(_characters(text or ""))
            if len(packed):
                group.append((i, packed))
                size += len(packed)
            if group and (size > 1 << 16 or i == len(texts) - 1):
                self._measure(group, result)
                group, size = [], 0
        if group:
            self._measure(group, result)
        return result

    def _measure(self, group: list[tuple[int, np.ndarray]], result: np.ndarray) -> None:
        lengths = np.array([len(packed) for _, packed in group])
        chances = self.log_chances(np.concatenate([packed for _, packed in group]))
        sums = np.add.reduceat(chances, np.cumsum(lengths) - lengths, axis=0, dtype=np.float64)
        result[[i for i, _ in group]] = -sums / lengths[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Nearest language, score from 0 to 1, and whether the text is rejected."""
        bits = self.cross_entropy(texts)
        known = ~np.isnan(bits).any(1) if self.languages else np.zeros(len(texts), bool)
        names, score, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        rows = np.flatnonzero(known)
        if len(rows):
            best = bits[rows].argmin(1)
            least = bits[rows, best]
            score[rows] = 1 / np.exp2(-self.slope * np.minimum(bits[rows] - least[:, None], 100)).sum(1)
            rejected[rows] = least > self.limits[best] if self.limits is not None else False
            for row, language in zip(rows.tolist(), best.tolist()):
                names[row] = self.languages[language]
        return names, score, rejected


def _smoothed(packed: np.ndarray, counts: np.ndarray, lower) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kneser-Ney log-probabilities of one language's sequences, and its contexts with their back-off weights."""
    ones, twos = (counts == 1).sum(), (counts == 2).sum()
    discount = min(0.95, max(0.1, ones / max(1, ones + 2 * twos)))
    contexts, place, distinct = np.unique(packed >> np.uint64(16), return_inverse=True, return_counts=True)
    totals = np.bincount(place, counts)
    backoff = discount * distinct / totals
    return np.log2((counts - discount) / totals[place] + backoff[place] * np.exp2(lower)), contexts, np.log2(backoff)


def build_model(languages: list[str], language: np.ndarray, packed: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Model from the counts of 4-character sequences of each language (by its number)."""
    levels = {ORDER: (language, packed, counts.astype(np.float64))}
    for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters that come before
        above, longer, _ = levels[order + 1]
        shorter = longer & np.uint64((1 << 16 * order) - 1)
        row = np.lexsort((shorter, above))
        shorter, above = shorter[row], above[row]
        first = np.flatnonzero(np.append(True, (shorter[1:] != shorter[:-1]) | (above[1:] != above[:-1]))[: len(row)])
        levels[order] = above[first], shorter[first], np.diff(np.append(first, len(row))).astype(np.float64)
    model = LanguageModel(languages, [], [], [], [])
    for order in range(1, ORDER + 1):
        owner, values, seen = levels[order]
        every = np.unique(values)
        lower = model.log_chances(every & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        contexts = np.unique(every >> np.uint64(16))
        chances = np.array(lower, np.float32)
        backoffs = np.zeros((len(contexts), len(languages)), np.float32)
        for k in range(len(languages)):
            own = owner == k
            at = np.searchsorted(every, values[own])
            known, held, weights = _smoothed(values[own], seen[own], lower[at, k])
            backoffs[np.searchsorted(contexts, held), k] = weights
            chances[:, k] += backoffs[np.searchsorted(contexts, every >> np.uint64(16)), k]
            chances[at, k] = known
        for arrays, tables, keys, table in ((model.sequences, model.chances, every, chances), (model.contexts, model.backoffs, contexts, backoffs)):
            arrays.append(HashArray(keys))
            tables.append(table[arrays[-1].order])
    return model


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from docs (doc_id, text, lang) with a known language.

    At most per_language documents of each language are used, chosen by a hash of their
    id. Four fifths of each language, and all documents of one with fewer than five, give
    the counts; on the rest, the score is fitted to how often the nearest language is
    right, and the usual cross-entropy is measured for rejection.
    """
    ship_package(docs.sparkSession)
    chosen = sample_per_class(docs.where("text is not null").select("doc_id", "lang"), "lang", per_language)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    chosen = chosen.distinct().withColumn("place", F.row_number().over(order))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    held = F.col("place") % 5 == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                packed, times = np.unique(_sequences(_characters(text)), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(packed), pa.string()), pa.array(packed.view(np.int64)), pa.array(times.astype(np.int64))],
                    ["lang", "packed", "times"],
                )

    counted = rows.where(~held).select("lang", "text").mapInArrow(count, "lang string, packed long, times long")
    table = counted.groupBy("lang", "packed").agg(F.sum("times").alias("times")).toArrow()
    languages = sorted(set(table["lang"].unique().to_pylist()))
    if not languages:
        return LanguageModel([], [], [], [], [])
    language = np.searchsorted(languages, table["lang"].to_pylist())
    model = build_model(languages, language, table["packed"].to_numpy().view(np.uint64), table["times"].to_numpy())

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = shared.value.cross_entropy(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(list(bits), pa.list_(pa.float64()))], ["lang", "bits"])

    tried = rows.where(held & F.col("lang").isin(languages)).select("lang", "text").mapInArrow(measure, "lang string, bits array<double>").collect()
    tried = [row for row in tried if not np.isnan(row["bits"]).any()]
    if tried:
        bits, truth = np.array([row["bits"] for row in tried]), np.searchsorted(languages, [row["lang"] for row in tried])
        own = bits[np.arange(len(bits)), truth]
        slopes = np.exp2(np.arange(-2, 8, 0.5))
        gaps = bits - own[:, None]
        loss = [np.log2(np.exp2(np.clip(-slope * gaps, -100, 100)).sum(1)).mean() for slope in slopes]
        model.slope = float(slopes[int(np.argmin(loss))])
        spread = max(own.std(), 0.05)
        usual = np.array([own[truth == k].mean() if (truth == k).any() else own.mean() for k in range(len(languages))])
        model.limits = usual + REJECT_DEVIATIONS * spread
    return model


def language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Struct of nearest (language), score (0 to 1), rejected, and lang: nearest, or `und` if rejected.

    A text that is null or has no letter is `und` with score 0. Whole texts are read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        names, score, rejected = shared.value.predict(texts.to_pylist())
        lang = [UNKNOWN if out else name for name, out in zip(names, rejected.tolist())]
        return pa.StructArray.from_arrays([pa.array(x) for x in (names, score, rejected, lang)], ["nearest", "score", "rejected", "lang"])

    return F.arrow_udf(run, "nearest string, score double, rejected boolean, lang string")(F.col(f"`{text}`"))
