"""Token counts and text similarity from packed vectors, on abstracts made up here."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from citelink.functions.arrays import value_counts
from citelink.operators import text

ABSTRACTS = [(1, "gauge theory of gauge fields"), (2, "Gauge  fields, and strings"), (3, None), (4, " \t"), (5, "theory " * 40_000), (6, "brane")]


@pytest.fixture()
def nodes(spark):
    return spark.createDataFrame(ABSTRACTS, "paper_id long, abstract string")


def test_value_counts(spark):
    arrays = [[3, 1, 3, 3, 2], [], [7], None]
    rows = spark.createDataFrame([(a,) for a in arrays], "a array<int>").select(value_counts(F.col("a")).alias("n")).collect()
    assert [r["n"] for r in rows] == [None if a is None else dict(collections.Counter(a)) for a in arrays]


@pytest.mark.parametrize("num_features", [20_000, 100_000])
def test_term_frequencies_count_every_token_without_a_shuffle(nodes, num_features):
    tokens = text.abstract_tokens(nodes).select("paper_id", F.explode("tokens").alias("token"))
    expected = tokens.groupBy("paper_id", text.token_bucket(F.col("token"), num_features).alias("bucket")).count()
    found = text.term_frequencies(nodes, num_features)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_similarity_from_counts_equals_that_from_weights(spark, nodes):
    counts, weights = text.text_counts(nodes), text.text_weights(nodes)
    idf = text.idf_table(text.count_rows(counts), nodes)
    pairs = spark.createDataFrame([(s, t) for s in range(1, 8) for t in range(1, 8)], "s_id long, t_id long")
    for normalize in (False, True):
        found = {r[:2]: r[2] for r in text.pair_text_similarity(pairs, normalize=normalize, counts=counts, idf=idf).collect()}
        expected = {r[:2]: r[2] for r in text.pair_text_similarity(pairs, weights, normalize=normalize).collect()}
        assert len(found) == 49 and found.keys() == expected.keys()
        assert all(math.isclose(found[k], expected[k], rel_tol=1e-9, abs_tol=1e-12) for k in found)


def test_similarity_visits_only_shared_buckets(spark, nodes):
    counts = text.text_counts(nodes)
    idf = text.idf_table(text.count_rows(counts), nodes)
    pairs = spark.createDataFrame([(1, 2), (2, 1), (1, 6), (1, 3), (4, 5), (5, 1), (1, 99), (98, 99), (1, 2), (None, 1)], "s_id long, t_id long")
    found = text.pair_text_similarity(pairs, counts=counts, idf=idf)
    assert "map_zip_with" not in found._jdf.queryExecution().analyzed().toString()
    vectors, weight = {r["paper_id"]: r["vector"] for r in counts.collect()}, {r["bucket"]: r["idf"] for r in idf.collect()}
    expected = {}
    for s, t in pairs.distinct().collect():
        a, b = vectors.get(s, {}), vectors.get(t, {})
        expected[s, t] = pytest.approx(sum(n * b[k] * weight[k] ** 2 for k, n in a.items() if k in b))
    rows = found.collect()
    assert len(rows) == 9 and {(r["s_id"], r["t_id"]): r["text_similarity"] for r in rows} == expected


def test_tokens_are_cut_at_each_of_six_characters(spark):
    texts = ["", " ", "\t\n", " a  B.", "a\tb\nc\u000bd\fe\rf \r\n", "\u039f\u03a3 x\u00a0y\u2003z", "a\u0085b"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "paper_id int, abstract string").transform(text.abstract_tokens)
    expected = [[""], [], [], ["", "a", "", "b."], ["a", "b", "c", "d", "e", "f"], ["\u03bf\u03c3", "x\u00a0y\u2003z"], ["a\u0085b"]]
    assert [r["tokens"] for r in found.orderBy("paper_id").collect()] == expected
