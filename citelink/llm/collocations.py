"""Phrases whose words come together more often than apart, over a weighted de Bruijn graph.

Words that often follow each other are found first, by counts of hashed word pairs; only
they can be part of a frequent phrase. From each place where such a pair starts, the
longest run of such pairs, up to the greatest phrase length, is one edge of the graph. A
run that stops earlier, at the end of a piece or at a rare pair, is a shorter one. Since
every place gives one edge, the count of a shorter phrase is the sum of all edges that
start with it: what flows through its node and what ends there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelink.llm.scratch import broadcast_below, written
from citelink.llm.text_blocks import Block, StretchHasher, mix, text_blocks, words
from citelink.llm.word_grams import gram_hashes, hash_filter, may_hold
from citelink.llm.workers import ship_package

PHRASE_WORDS = 4
LEAST_COUNT = 30
# A phrase is part of a longer one that has this share of its occurrences.
PART_PERCENT = 80
TOP_PHRASES = 2000
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"

_CUTS = np.zeros(256, bool)
_CUTS[[ord(c) for c in ".,;:!?"] + [0x0A, 0x0B, 0x0C, 0x0D]] = True
_INSIDE = ~_CUTS
_INSIDE[[0x20, 0x09]] = False

BLOCK_BYTES = 1 << 20
# Hashes that a task gathers before it counts them.
GATHERED = 1 << 22
# Parts in which the phrases of a language are ranked first.
PARTS = 64


def _language(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def _hashed(block: Block, langs: list[str]) -> tuple[np.ndarray, ...]:
    """Starts, stops, language hashes and hashes of all words, and of the pairs that a piece holds, 0 elsewhere."""
    starts, stops, firsts = words(block, _INSIDE)
    hashes = StretchHasher(block.data)(starts, stops)
    lang = np.repeat(np.array([_language(x) for x in langs], np.uint64), np.diff(firsts))
    pieces = np.append(0, np.cumsum(_CUTS[block.data]))[starts] if len(starts) else starts
    joined = np.zeros(len(starts), bool)
    joined[:-1] = pieces[1:] == pieces[:-1]
    joined[firsts[1:-1][firsts[1:-1] > 0] - 1] = False
    pairs = np.where(joined, mix(gram_hashes(hashes, 2) + lang), np.uint64(0))
    return starts, stops, lang, mix(hashes + lang), pairs


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, list[str]]]:
    langs = batch.column("lang").to_pylist()
    for block in text_blocks(batch.column("text"), BLOCK_BYTES):
        yield block, langs[block.start : block.stop]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, each pair of neighbours and any word of each language occurs, by hash."""
    gathered, size = [], 0

    def counted() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], ["key", "n"])

    for batch in batches:
        for block, langs in _blocks(batch):
            *_, lang, single, pairs = _hashed(block, langs)
            gathered += [single, pairs[pairs > 0], mix(lang)]
            size += 3 * len(single)
            if size > GATHERED:
                yield counted()
                gathered, size = [], 0
    if gathered:
        yield counted()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys under which `_counts` has a word and all words of its language."""
    for batch in batches:
        lang = np.array([_language(x) for x in batch.column("lang").to_pylist()], np.uint64)
        block = next(text_blocks(batch.column("phrase"), 1 << 40), None)
        hashes = StretchHasher(block.data)(block.offsets[:-1], block.offsets[1:]) if block else lang
        columns = [pa.array(mix(hashes + lang).view(np.int64)), pa.array(mix(lang).view(np.int64))]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("phrase"), *columns], ["lang", "phrase", "key", "all_key"])


def _edges(shared, longest: int):
    """The longest phrase of frequent pairs from each place, with its count in a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, langs in _blocks(batch):
                starts, stops, lang, single, pairs = _hashed(block, langs)
                frequent = (pairs > 0) & may_hold(shared.value, pairs)
                length = np.ones(len(starts), np.int64)
                going = frequent.copy()
                key = single.copy()
                for more in range(1, longest):
                    length += going
                    key[going] = mix(key[going] * np.uint64(3) + np.roll(single, -more)[going])
                    going &= np.roll(frequent, -more)
                at = np.flatnonzero(length > 1)
                _, first, counts = np.unique(key[at], return_index=True, return_counts=True)
                at = at[first]
                data, text_of = block.data.tobytes(), np.searchsorted(block.offsets, starts[at], "right") - 1
                phrases = []
                for a, size in zip(at.tolist(), length[at].tolist()):
                    phrases.append(b" ".join([data[starts[i] : stops[i]] for i in range(a, a + size)]).lower())
                columns = [pa.array([langs[i] for i in text_of.tolist()], pa.string()), pa.array(phrases, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

    return run


def phrase_counts(docs: DataFrame, longest: int = PHRASE_WORDS, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, f, all_words) of all phrases of 2 to `longest` words that occur `least` times, and of their words.

    all_words is the number of words of the language and only given for single words.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts = docs.mapInArrow(_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = written(counts.where(F.col("n") >= least), "word_counts")
    shared = docs.sparkSession.sparkContext.broadcast(hash_filter(counts.select("key")))

    edges = docs.mapInArrow(_edges(shared, longest), "lang string, phrase string, n long")
    edges = edges.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    parts = F.split("phrase", " ")
    starts = F.transform(F.sequence(F.lit(2), F.size(parts)), lambda size: F.array_join(F.slice(parts, F.lit(1), size), " "))
    phrases = edges.select("lang", F.explode(starts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    phrases = written(phrases.where(F.col("f") >= least), "frequent_phrases")

    single = phrases.select("lang", F.explode(F.split("phrase", " ")).alias("phrase")).distinct()
    keyed = written(single.mapInArrow(_keys, "lang string, phrase string, key long, all_key long"), "phrase_words")
    totals = keyed.select(F.col("all_key").alias("key")).distinct().join(counts, "key")
    totals = broadcast_below(written(totals.select(F.col("key").alias("all_key"), F.col("n").alias("all_words")), "language_words"))
    single = keyed.join(counts, "key").join(totals, "all_key").select("lang", "phrase", F.col("n").alias("f"), "all_words")
    return written(phrases.withColumn("all_words", F.lit(None).cast("long")).unionByName(single), "phrase_counts")


def collocations(
    docs: DataFrame, longest: int = PHRASE_WORDS, least: int = LEAST_COUNT, part_percent: int = PART_PERCENT, top: int = TOP_PHRASES
) -> DataFrame:
    """The `top` strongest phrases of each language in docs (text, lang).

    Texts are cut at . , ; : ! ? and line breaks into pieces and those at spaces and tabs
    into words, with A-Z as a-z. Phrases of 2 to `longest` words that occur at least `least`
    times within pieces, overlaps included, are candidates. A candidate that occurs a times
    is scored at its weakest cut in two, whose sides occur l and r times, as
    2,000,000 * a / (l + r), rounded down. Candidates inside a longer one with part_percent %
    of their occurrences are left out.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score,
    ranked by score, a and phrase. Null languages count as `und`; null and empty texts have
    no words; repeated rows count each time. Languages without candidates have no rows.
    """
    known = phrase_counts(docs, longest, least)
    candidates = known.where("all_words is null").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    piece = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("left"), piece(F.col("k") + 1, F.size("words")).alias("right"))
    side = broadcast_below(known)
    cuts = cuts.join(side.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"), F.col("all_words")), ["lang", "left"])
    cuts = cuts.join(side.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr(f"cast(cast(a as decimal(20,0)) * {SCORE_SCALE} div (cast(l as decimal(20,0)) + r) as long)"))
    # The cut after the first word tells the number of words of the language.
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max("all_words").alias("n"))

    size = F.size("words")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: piece(i, k))))
    longer = candidates.where(size > 2).select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    scored = written(scored, "scored_phrases").join(written(longer, "longer_phrases"), ["lang", "phrase"], "left")
    scored = scored.where(F.col("most").isNull() | (100 * F.col("most").cast("decimal(20,0)") < part_percent * F.col("a").cast("decimal(20,0)")))

    rows = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = rows.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
