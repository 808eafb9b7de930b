"""The nine-paper example: graph, text and feature values checked by hand."""

import math

import pytest
from pyspark.sql import functions as F

from citelink.operators import graph, overlap, text
from citelink.operators.features import common_authors
from citelink.operators.papers import node_table
from citelink.plans import features as pf
from citelink.schemas import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS
from tests import fixtures
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def ctx(spark):
    edges = graph.positive_edges(fixtures.labeled_pairs_df(spark))
    return pf.FeatureContext.build(fixtures.papers_df(spark), edges)


def _as_numbers(rows):
    return [tuple(float(v) if isinstance(v, bool) else v for v in r) for r in rows]


def test_in_degrees_and_neighbor_bags(spark):
    edges = graph.positive_edges(fixtures.labeled_pairs_df(spark))
    degrees = {r["id"]: r["in_degree"] for r in graph.in_degrees(edges).collect()}
    assert degrees == {1: 1, 2: 2, 3: 2, 4: 1, 6: 2, 7: 1, 8: 1, 9: 2}
    bags = {r["id"]: r["neighbors"] for r in graph.neighbor_lists(edges).collect()}
    assert bags == {
        1: [2, 3, 5], 2: [1, 3, 99], 3: [1, 2, 4], 4: [3], 5: [1, 6], 6: [5, 6, 6],
        7: [9, 9], 8: [9, 9], 9: [7, 7, 8, 8], 99: [2],
    }
    profile = {r["id"] for r in graph.vertex_profile(edges).collect()}
    assert profile == set(degrees)
    kept = {r["id"]: r["in_degree"] for r in graph.vertex_profile(edges, keep_uncited=True).collect()}
    assert kept[5] == 0 and kept[99] == 0


def test_idf_and_buckets(spark):
    nodes = node_table(fixtures.papers_df(spark))
    tf = text.term_frequencies(nodes)
    idf = {r["bucket"]: r["idf"] for r in text.idf_table(tf, nodes).collect()}
    for bucket in (571, 14524, 3888, 2402, 13372):
        assert idf[bucket] == pytest.approx(math.log(10 / 3))
    assert 18541 not in idf
    assert idf[7409] == pytest.approx(math.log(5))
    assert idf[15704] == pytest.approx(math.log(5))


def test_training_features(spark, ctx):
    rows = pf.pair_features(pf.training_rows(fixtures.labeled_pairs_df(spark)), ctx)
    assert rows.columns == FEATURE_TABLE_COLUMNS
    assert_same_rows(_as_numbers(rows.collect()), fixtures.EXPECTED_TRAINING, "training features")


def test_candidate_features(spark, ctx):
    rows = pf.candidate_rows(fixtures.candidate_pairs_df(spark), fixtures.citations_df(spark))
    got = pf.pair_features(rows, ctx)
    assert_same_rows(_as_numbers(got.collect()), fixtures.EXPECTED_CANDIDATES, "candidate features")


def test_opt_in_variants(spark, ctx):
    train = pf.training_rows(fixtures.labeled_pairs_df(spark))
    cosine = {(r["s_id"], r["t_id"]): r["text_similarity"] for r in pf.pair_features(train, ctx, normalize_text=True).collect()}
    assert cosine[(1, 2)] == pytest.approx(0.632456, abs=1e-6)
    assert cosine[(1, 3)] == pytest.approx(0.5, abs=1e-6)
    assert cosine[(2, 3)] == pytest.approx(0.316228, abs=1e-6)
    pairs = fixtures.candidate_pairs_df(spark)
    sets = {(r["s_id"], r["t_id"]): r for r in overlap.pair_overlap(pairs, ctx.edges, distinct=True).collect()}
    assert (sets[(7, 8)]["common_neighbors"], sets[(7, 8)]["jaccard"]) == (1, 1.0)
    kept = {(r["s_id"], r["t_id"]): r for r in overlap.pair_overlap(pairs, ctx.edges, keep_uncited=True).collect()}
    assert (kept[(5, 2)]["common_neighbors"], kept[(5, 2)]["jaccard"]) == (1, 0.25)


def test_author_edge_cases(spark):
    # Author strings made up for the test: trailing commas, only commas, empty, untrimmed.
    rows = [("A. Ko,B. Li,", "A. Ko,B. Li"), (",,", ",,"), ("", ""), ("A. Ko, B. Li", "A. Ko,B. Li"), ("X,X,X", "X,X"), (None, "X")]
    df = spark.createDataFrame(rows, "s_authors string, t_authors string")
    got = [r["common_authors"] for r in common_authors(df).collect()]
    assert got == [2, 0, 1, 1, 2, 0]
    trimmed = [r["common_authors"] for r in common_authors(df, trim=True).collect()]
    assert trimmed == [2, 0, 0, 2, 2, 0]


def test_feature_vector_order(spark, ctx):
    rows = pf.pair_features(pf.training_rows(fixtures.labeled_pairs_df(spark)), ctx)
    vec = pf.with_feature_vector(rows).filter((F.col("s_id") == 5) & (F.col("t_id") == 6)).first()["features"]
    assert vec == [-8.0, 2.0, 1.0, 0.0, 0.0, 2.0, 2.0, 0.0, 0.0]
    assert len(FEATURE_COLUMNS) == 9
