"""A nine-paper example that exercises the tricky semantics, built in the test."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from citelink import schemas

T0 = datetime.datetime(2020, 1, 1)

# (paper_id, year, title, authors, journal, abstract); None is a missing value.
PAPERS = [
    (1, 2000, "A", "Ann,Bob", "J1", "gauge theory"),
    (2, 1998, "B", "Bob,Cy", "J1", "Gauge gauge string"),
    (3, 1996, "C", "Ann, Bob", "J2", "string theory"),
    (4, 1996, "D", None, None, None),
    (5, 2002, "E", "Cy,Cy,", None, None),
    (6, 1994, "F", "Cy,Cy,", "J2", "brane"),
    (7, 2001, "G", "Di", "J3", "spin"),
    (8, 1999, "H", "Ed", "J3", "spin."),
    (9, 1999, "I", "Flo", "J4", "brane"),
]

POSITIVE = [(1, 2), (1, 3), (2, 3), (3, 4), (5, 1), (5, 6), (6, 6), (7, 9), (9, 7), (8, 9), (9, 8), (99, 2)]
NEGATIVE = [(5, 4), (2, 6), (2, 1)]
CANDIDATES = [(1, 4), (5, 2), (7, 8), (3, 6), (4, 1), (1, 99)]
EXTRA_TRUTH = [(1, 4), (5, 2)]

# s, t, label, then the nine features in vector order (booleans as 0/1).
EXPECTED_TRAINING = [
    (1, 2, 1.0, -2, 1, 1, 1, 2.899101, 2, 1, 1, 0.2),
    (1, 3, 1.0, -4, 1, 1, 0, 1.449551, 2, 1, 1, 0.2),
    (2, 3, 1.0, -2, 0, 0, 0, 1.449551, 2, 0, 1, 0.2),
    (5, 1, 1.0, -2, 0, 0, 0, 0.0, 1, 1, 0, 0.0),
    (5, 6, 1.0, -8, 2, 1, 0, 0.0, 2, 2, 0, 0.0),
    (5, 4, 0.0, -6, 0, 0, 0, 1.449551, 1, 1, 0, 0.0),
    (7, 9, 1.0, -2, 0, 0, 0, 0.0, 2, 1, 0, 0.0),
    (2, 6, 0.0, -4, 1, 1, 0, 0.0, 2, 0, 0, 0.0),
]
EXPECTED_CANDIDATES = [
    (1, 4, 1.0, -4, 0, 0, 0, 0.0, 1, 0, 1, 1 / 3),
    (5, 2, 1.0, -4, 1, 1, 0, 0.0, 2, 2, 0, 0.0),
    (7, 8, 0.0, -2, 0, 0, 1, 0.0, 1, 0, 2, 2.0),
    (3, 6, 0.0, -2, 0, 0, 1, 0.0, 2, 0, 0, 0.0),
]


def papers_df(spark: SparkSession):
    return spark.createDataFrame([(*row, T0) for row in PAPERS], schemas.PAPERS)


def labeled_pairs_df(spark: SparkSession):
    rows = [(s, t, 1) for s, t in POSITIVE] + [(s, t, 0) for s, t in NEGATIVE]
    return spark.createDataFrame(rows, schemas.LABELED_PAIRS)


def candidate_pairs_df(spark: SparkSession):
    return spark.createDataFrame(CANDIDATES, schemas.CANDIDATE_PAIRS)


def citations_df(spark: SparkSession):
    rows = [(s, t, T0) for s, t in POSITIVE + EXTRA_TRUTH]
    return spark.createDataFrame(rows, schemas.CITATIONS)
