"""Secrets in text: known forms, and strings that read like random characters.

Known forms are found by patterns. Beyond them, two Markov models of neighbouring
characters, one of secrets and one of ordinary identifiers, are compared by their
log-likelihood ratio over the best stretches of every long run of identifier characters,
so that a path or name before a secret does not count against it. Both are trained on
samples that the patterns label. Everything is made of Spark's own functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.llm.scratch import written

# Kind, pattern, group that must have the least length, least length.
KNOWN_FORMS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
# The same patterns asking for the least length at once: they tell texts without any match cheaply.
_HINTS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{6,})""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM = "random"
RANDOM_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
RANDOM_LEAST = 20

CHARACTERS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"
# Documents of each kind (with known secrets, and any) that the models are trained on.
SAMPLE_DOCUMENTS = 1000
# A string is taken for a secret if it is e**12 times likelier under the model of secrets.
LEAST_RATIO = 12.0
# Pairs that a character's overall share counts for.
PRIOR = 20.0

# Characters beside a stretch that are first searched for the end of its word.
NEAR = 64
# Neighbouring pairs of characters whose stretches are gathered at a time.
PART = 500

_SPAN = "struct<start:int,stop:int,place:int,kind:string,value:string>"


def _spans(text: Column, kind: str, place: int, pattern: str, group: int, least: int, hint: str) -> Column:
    """Spans of all matches of a pattern in code points, those with a too short group left out.

    The lengths of the text between matches and of the matches add up to positions.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    empty = F.array().cast(f"array<{_SPAN}>")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["0"])
        stop = start + F.length(match["1"])
        span = F.struct(
            start.alias("start"), stop.alias("stop"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), match["2"].alias("value")
        )
        found = F.when(F.length(match["2"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(stop.alias("at"), found.alias("spans"))

    rows = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)), matches, groups)
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(hint), F.aggregate(rows, start, step, lambda state: state["spans"])).otherwise(empty)


def known_secrets(text: Column) -> Column:
    """Array of (start, stop, place, kind, value) of all known forms, in order of start and kind."""
    kinds = [_spans(text, kind, i, pattern, group, least, _HINTS[kind]) for i, (kind, pattern, group, least) in enumerate(KNOWN_FORMS)]
    return F.array_sort(F.concat(*kinds))


def _numbers(value: Column) -> Column:
    """The place in the alphabet of each character of a string, from 1; 0 for others."""
    return F.transform(F.split(value, ""), lambda c: F.when(c != "", F.instr(F.lit(CHARACTERS), c)).otherwise(0))


def _pairs(value: Column, pair) -> Column:
    """pair(a, b) of each two neighbouring characters; the string is cut into characters once."""
    size = F.greatest(F.length(value) - 1, F.lit(0))
    return F.zip_with(F.slice(_numbers(value), F.lit(1), size), F.slice(_numbers(value), F.lit(2), size), pair)


def _pair_counts(values: DataFrame) -> dict[tuple[int, int], int]:
    """How often each character of the alphabet follows another one, in a column named value."""
    pairs = values.select(F.explode(_pairs(F.col("value"), lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("pair"))
    counts = pairs.select("pair.*").where("a > 0 and b > 0").groupBy("a", "b").count()
    return {(row["a"], row["b"]): row["count"] for row in counts.collect()}


def learn_ratios(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> list[float]:
    """Log-likelihood ratio of each pair of characters, secrets against ordinary identifiers.

    Learns from `documents` texts with known secrets, whose values are the first kind
    of samples, and as many texts of any kind, whose words of 8 letters and more are the
    second. Both are chosen by a hash of the text. Only the counts of character pairs
    reach the driver.
    """
    hit = F.lit(False)
    for hint in _HINTS.values():
        hit = hit | F.col("text").rlike(hint)
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("hash"))
    hashes = written(texts.select("hash", hit.alias("hit")), "text_hashes")

    def sample(kind: Column) -> DataFrame:
        """The distinct texts of the lowest hashes; only these texts are shuffled."""
        lowest = hashes.where(kind).select("hash").distinct().orderBy("hash").limit(documents)
        return texts.join(F.broadcast(lowest), "hash").dropDuplicates(["hash"])

    secrets = sample(F.col("hit")).select(F.explode(known_secrets(F.col("text"))).alias("span"))
    plain = sample(~F.col("hit"))
    plain = plain.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"[A-Za-z_]{8,}"), F.lit(0)))).alias("value"))
    secret, ordinary = _pair_counts(secrets.select("span.value")), _pair_counts(plain)
    numbers = range(1, len(CHARACTERS) + 1)

    def chances(counts: dict[tuple[int, int], int]) -> dict[tuple[int, int], float]:
        """Log-probability of each next character, leaning on its overall share where a pair is rare."""
        total = sum(counts.values())
        share = {b: (sum(counts.get((a, b), 0) for a in numbers) + 0.5) / (total + 0.5 * len(CHARACTERS)) for b in numbers}
        seen = {a: sum(counts.get((a, b), 0) for b in numbers) for a in numbers}
        return {(a, b): math.log((counts.get((a, b), 0) + PRIOR * share[b]) / (seen[a] + PRIOR)) for a in numbers for b in numbers}

    secret, ordinary = chances(secret), chances(ordinary)
    return [round(secret[pair] - ordinary[pair], 4) for pair in secret]


def _stretches(run: Column, ratios: Column) -> Column:
    """Spans within a run whose pairs of neighbouring characters sum to LEAST_RATIO or more.

    A running sum starts again where it falls to 0, or by LEAST_RATIO below its highest
    value, where the stretch ended. Each stretch is widened to whole words of letters and
    digits, so that no end of a secret is left out.
    """
    value = run["value"]
    pair = lambda a, b: F.element_at(ratios, ((a - 1) * len(CHARACTERS) + b).cast("int"))

    def state(at: Column, total: Column, best: Column, start: Column, stop: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), total.alias("total"), best.alias("best"), start.alias("start"), stop.alias("stop"), found.alias("found"))

    def closed(s: Column) -> Column:
        stretch = F.array(F.struct(s["start"].alias("start"), s["stop"].alias("stop")))
        return F.when(s["best"] >= LEAST_RATIO, F.concat(s["found"], stretch)).otherwise(s["found"])

    def step(s: Column, ratio: Column) -> Column:
        total, following = s["total"] + ratio, s["at"] + 1
        over = (total <= 0) | (total <= s["best"] - LEAST_RATIO)
        return (
            F.when(over, state(following, F.lit(0.0), F.lit(0.0), following, following, closed(s)))
            .when(total > s["best"], state(following, total, total, s["start"], following + 1, s["found"]))
            .otherwise(state(following, total, s["best"], s["start"], s["stop"], s["found"]))
        )

    def widened(stretch: Column) -> Column:
        start, stop, near = stretch["start"], stretch["stop"], F.lit(NEAR)
        word = lambda text: F.length(F.regexp_extract(text, "^[A-Za-z0-9]*", 0))
        # Nearly all words end within a few characters; the rest of a long run is only read for others.
        left = word(F.reverse(F.substring(value, F.greatest(start - near, F.lit(0)) + 1, F.least(start, near))))
        left = F.when(left < NEAR, left).otherwise(word(F.reverse(F.substring(value, F.lit(1), start))))
        right = word(F.substring(value, stop + 1, near))
        right = F.when(right < NEAR, right).otherwise(word(F.substring(value, stop + 1, F.length(value))))
        start, stop = start - left, stop + right
        return F.struct(
            (run["start"] + start).alias("start"), (run["start"] + stop).alias("stop"), run["place"].alias("place"), run["kind"].alias("kind"),
            F.substring(value, start + 1, stop - start).alias("value"),
        )

    none = F.array().cast("array<struct<start:int,stop:int>>")
    first = state(F.lit(0), F.lit(0.0), F.lit(0.0), F.lit(0), F.lit(0), none)

    def part(s: Column, steps: Column) -> Column:
        """Spark copies the state at each step, so what was found before these steps is kept apart."""
        start = state(s["at"], s["total"], s["best"], s["start"], s["stop"], none)
        joined = lambda t: state(t["at"], t["total"], t["best"], t["start"], t["stop"], F.concat(s["found"], t["found"]))
        return F.aggregate(steps, start, step, joined)

    cut = lambda steps: F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(PART)), lambda at: F.slice(steps, at, PART))
    parts = F.transform(F.array(_pairs(value, pair)), cut)[0]
    spans = F.transform(F.aggregate(parts, first, part, closed), widened)
    # Stretches of one word are neighbours and come out equal.
    new = lambda all: F.filter(all, lambda span, at: (at == 0) | (F.get(all, at - 1)["start"] != span["start"]) | (F.get(all, at - 1)["stop"] != span["stop"]))
    return F.transform(F.array(spans), new)[0]


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add the column secrets: (start, stop, place, kind, value) of every secret in the whole text.

    Positions count code points from 0, stop excluded. Known forms are always reported;
    in runs of 20 or more identifier characters with letters and digits, the stretches
    that the models call for are added as `random` where no known form touches them. Null
    and empty texts have an empty array. A column named secrets is replaced.
    """
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    text = F.coalesce("text", F.lit(""))
    runs = _spans(text, RANDOM, len(KNOWN_FORMS), RANDOM_PATTERN, 0, RANDOM_LEAST, RANDOM_PATTERN)

    def found(known: Column, runs: Column) -> Column:
        mixed = F.filter(runs, lambda run: run["value"].rlike("[0-9]") & run["value"].rlike("[A-Za-z]"))
        stretches = F.flatten(F.transform(mixed, lambda run: _stretches(run, table)))
        apart = lambda span: ~F.exists(known, lambda other: (other["start"] < span["stop"]) & (span["start"] < other["stop"]))
        return F.array_sort(F.concat(known, F.filter(stretches, apart)))

    # As the one element of an array, both lists are made once for a text, not for each span.
    lists = F.array(F.struct(known_secrets(text).alias("known"), runs.alias("runs")))
    return docs.drop("secrets").withColumn("secrets", F.transform(lists, lambda both: found(both["known"], both["runs"]))[0])
