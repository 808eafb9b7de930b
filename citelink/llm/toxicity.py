"""Toxicity as a severity on an ordered scale, by cumulative-link regression.

A text is the set of its words and of their beginnings, so that inflected forms of an
insult count together. One weight per feature serves all grades: the chance of reaching
grade k is the logistic function of the text's total weight minus the k-th threshold,
and the thresholds are ordered. The model is fitted on a bounded sample of labelled
documents, with most weights held at zero, and scores whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.llm.scratch import sample_per_class
from citelink.llm.text_blocks import LETTERS, Block, StretchHasher, text_blocks, words
from citelink.llm.workers import ship_package

# Labelled documents of each grade used for fitting, and features tried.
SAMPLE_PER_GRADE = 1500
MOST_FEATURES = 2048
LEAST_DOCUMENTS = 5
BEGINNINGS = (3, 4, 5, 6)
# A feature gets a weight only if the loss per document falls faster than this.
PENALTY = 2e-3
STEPS = 400


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and beginning; words are runs of letters, A-Z as a-z."""
    starts, stops, firsts = words(block, LETTERS)
    hasher, text = StretchHasher(block.data), np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    texts, hashes = [text], [hasher(starts, stops)]
    for size in BEGINNINGS:
        longer = stops - starts > size
        texts.append(text[longer])
        # Odd: a beginning differs from the whole word of the same letters.
        hashes.append(~hasher(starts[longer], starts[longer] + size))
    return np.concatenate(texts), np.concatenate(hashes)


def feature_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct feature hashes of each text."""
    found = []
    for block in text_blocks(texts):
        text, hashes = _features(block)
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(1, len(block.offsets) - 1))
        found += [np.unique(part) for part in np.split(hashes[order], cuts)]
    return found


@dataclass
class SeverityModel:
    """Weights of known features (sorted hashes), and one threshold for each grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, texts: pa.Array) -> np.ndarray:
        """Expected grade of each text."""
        totals = np.zeros(len(texts))
        if len(self.features):
            possible = np.zeros(1 << 16, bool)
            possible[self.features >> np.uint64(48)] = True
            for block in text_blocks(texts):
                text, hashes = _features(block)
                near = np.flatnonzero(possible[hashes >> np.uint64(48)])
                at = np.minimum(np.searchsorted(self.features, hashes[near]), len(self.features) - 1)
                hit = self.features[at] == hashes[near]
                pairs = np.unique(text[near[hit]] * len(self.features) + at[hit])
                totals[block.start : block.stop] = np.bincount(
                    pairs // len(self.features), self.weights[pairs % len(self.features)], block.stop - block.start
                )
        return _sigmoid(totals[:, None] - self.thresholds[None, :]).sum(1)


def _descend(row, column, grades, importance, weights, steps_up, penalty):
    """Accelerated proximal descent over the weights and the thresholds.

    row and column say which text has which feature. The thresholds are the first of
    steps_up plus the exponentials of the others, so they stay in order.
    """
    size, top, texts = len(weights), len(steps_up), np.arange(len(grades))

    def gradient(parameters: np.ndarray) -> np.ndarray:
        gaps = np.exp(parameters[size + 1 :])
        total = np.bincount(row, parameters[column], len(texts))
        passed = _sigmoid(total[:, None] - parameters[size] - np.concatenate([[0], np.cumsum(gaps)]))
        reach = np.column_stack([np.ones(len(texts)), passed, np.zeros(len(texts))])
        low, high = reach[texts, grades], reach[texts, grades + 1]
        share = importance / np.maximum(low - high, 1e-12)
        low, high = low * (1 - low) * share, high * (1 - high) * share
        by_threshold = np.bincount(grades, low, top + 2)[1 : top + 1] - np.bincount(grades + 1, high, top + 2)[1 : top + 1]
        tails = np.cumsum(by_threshold[::-1])[::-1]
        return np.concatenate([-np.bincount(column, (low - high)[row], size), tails[:1], tails[1:] * gaps])

    # The step follows from the largest curvature of the loss.
    direction = np.ones(size)
    for _ in range(20):
        direction /= max(np.linalg.norm(direction), 1e-12)
        direction = np.bincount(column, (np.bincount(row, direction[column], len(texts)) * importance)[row], size)
    rate = 1 / (0.5 * np.linalg.norm(direction) + 0.5)
    current = ahead = np.concatenate([weights, steps_up])
    for step in range(STEPS):
        last, current = current, ahead - rate * gradient(ahead)
        current[:size] = np.sign(current[:size]) * np.maximum(np.abs(current[:size]) - rate * penalty, 0)
        ahead = current + step / (step + 3) * (current - last)
    return current[:size], current[size:]


def fit(sets: list[np.ndarray], grades: np.ndarray, shares: np.ndarray) -> SeverityModel:
    """Fit the model; shares are the parts of all documents that have each grade from 0 on."""
    top = len(shares) - 1
    if top < 1 or not len(sets):
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))
    importance = (shares / np.maximum(np.bincount(grades, minlength=top + 1), 1))[grades]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    features, column, documents = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)

    def narrow(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place = np.full(len(features), -1)
        place[kept] = np.arange(len(kept))
        held = place[column] >= 0
        return features[kept], row[held], place[column[held]]

    # Try the features whose presence shifts the grade most, in standard errors.
    shift = np.abs(np.bincount(column, (grades - grades.mean())[row], len(features))) / np.sqrt(documents)
    kept = np.argsort(np.where(documents < LEAST_DOCUMENTS, 0, -shift), kind="stable")[:MOST_FEATURES]
    features, row, column = narrow(np.sort(kept[documents[kept] >= LEAST_DOCUMENTS]))

    above = np.clip(np.cumsum(shares[::-1])[::-1][1:], 1e-6, 1 - 1e-6)
    start = np.log((1 - above) / above)
    steps_up = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    weights, steps_up = _descend(row, column, grades, importance, np.zeros(len(features)), steps_up, PENALTY)
    # The first descent picks the features; the second one frees them from most of the penalty.
    used = np.flatnonzero(weights)
    features, row, column = narrow(used)
    weights, steps_up = _descend(row, column, grades, importance, weights[used], steps_up, PENALTY / 20)
    return SeverityModel(features, weights, steps_up[0] + np.concatenate([[0], np.cumsum(np.exp(steps_up[1:]))]))


def learn_severity(docs: DataFrame, labels: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> SeverityModel:
    """Learn from labels (doc_id, grade from 0 on) of docs (doc_id, text).

    At most per_grade documents of each grade are used, chosen by a hash of their id;
    the grades' true shares come from all labels. Without labels of two grades the
    model finds every text harmless.
    """
    ship_package(docs.sparkSession)
    counts = dict(labels.where("grade is not null").groupBy("grade").count().collect())
    present = sorted(counts)
    chosen = F.broadcast(sample_per_class(labels.select("doc_id", "grade"), "grade", per_grade))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id")

    def run(batches):
        for batch in batches:
            sets = [s.tobytes() for s in feature_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(sets, pa.binary())], ["grade", "features"])

    found = rows.select("grade", "text").mapInArrow(run, f"grade {labels.schema['grade'].dataType.simpleString()}, features binary").toArrow()
    sets = [np.frombuffer(value.as_py(), np.uint64) for value in found["features"]]
    # Grades that no document has are skipped, and put back as thresholds equal to the next one's.
    model = fit(sets, np.searchsorted(present, found["grade"].to_numpy()), np.array([counts[g] for g in present]) / max(1, sum(counts.values())))
    if len(model.thresholds):
        model.thresholds = np.repeat(model.thresholds, np.diff(present))
    return model


def severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> Column:
    """Expected grade of each whole text; a null or empty text has that of a text without known features."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: pa.array(shared.value.severity(texts), pa.float64()), "double")(F.col(f"`{text}`"))
