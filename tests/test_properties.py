"""Laws of the overlap and similarity operators on generated inputs."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citelink.functions.arrays import bag_overlap
from citelink.operators import graph, overlap, text

SMALL = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

lists = st.lists(st.integers(min_value=0, max_value=6), max_size=8)


@SMALL
@given(st.lists(st.tuples(lists, lists), min_size=1, max_size=12))
def test_bag_overlap_is_counter_intersection(spark, rows):
    df = spark.createDataFrame(rows, "a array<int>, b array<int>")
    got = [r[0] for r in df.select(bag_overlap(F.col("a"), F.col("b"))).collect()]
    assert got == [sum((Counter(a) & Counter(b)).values()) for a, b in rows]
    swapped = [r[0] for r in df.select(bag_overlap(F.col("b"), F.col("a"))).collect()]
    assert swapped == got


edges = st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=1, max_size=25)


def _brute_overlap(edge_list, s, t, distinct, keep_uncited):
    bags = {}
    for a, b in edge_list:
        bags.setdefault(a, []).append(b)
        bags.setdefault(b, []).append(a)
    cited = {b for _, b in edge_list}
    def listing(v):
        if v not in bags or (not keep_uncited and v not in cited):
            return None
        return sorted(set(bags[v])) if distinct else bags[v]
    ls, lt = listing(s), listing(t)
    if ls is None or lt is None:
        return 0, 0.0
    common = sum((Counter(ls) & Counter(lt)).values())
    return common, common / len(set(ls) | set(lt))


@SMALL
@given(edges, st.lists(st.tuples(st.integers(0, 8), st.integers(0, 8)), min_size=1, max_size=10), st.booleans(), st.booleans())
def test_join_overlap_matches_brute_force(spark, edge_list, pair_list, distinct, keep_uncited):
    e = spark.createDataFrame(edge_list, "s_id long, t_id long")
    p = spark.createDataFrame(pair_list, "s_id long, t_id long")
    got = {(r["s_id"], r["t_id"]): (r["common_neighbors"], r["jaccard"])
           for r in overlap.pair_overlap(p, e, keep_uncited=keep_uncited, distinct=distinct).collect()}
    for s, t in set(pair_list):
        common, jac = _brute_overlap(edge_list, s, t, distinct, keep_uncited)
        assert got[(s, t)][0] == common
        assert abs(got[(s, t)][1] - jac) < 1e-12
        if distinct:
            assert 0.0 <= got[(s, t)][1] <= 1.0


@SMALL
@given(edges)
def test_overlap_is_symmetric_and_bounded(spark, edge_list):
    e = spark.createDataFrame(edge_list, "s_id long, t_id long")
    ids = sorted({v for pair in edge_list for v in pair})
    pairs = [(a, b) for a in ids for b in ids]
    p = spark.createDataFrame(pairs, "s_id long, t_id long")
    got = {(r["s_id"], r["t_id"]): r["common_neighbors"] for r in overlap.pair_overlap(p, e, keep_uncited=True).collect()}
    bags = {r["id"]: len(r["neighbors"]) for r in graph.neighbor_lists(e).collect()}
    for (a, b), c in got.items():
        assert c == got[(b, a)]
        assert c <= min(bags[a], bags[b])


def _brute_adamic_adar(edge_list, s, t):
    sets = {}
    for a, b in edge_list:
        sets.setdefault(a, set()).add(b)
        sets.setdefault(b, set()).add(a)
    cited = {b for _, b in edge_list}
    if s not in cited or t not in cited:
        return 0.0
    return sum(1 / math.log(len(sets[z])) for z in sets[s] & sets[t] if len(sets[z]) >= 2)


@SMALL
@given(edges, st.lists(st.tuples(st.integers(0, 8), st.integers(0, 8)), min_size=1, max_size=10))
def test_adamic_adar_matches_brute_force(spark, edge_list, pair_list):
    e = spark.createDataFrame(edge_list, "s_id long, t_id long")
    p = spark.createDataFrame(pair_list, "s_id long, t_id long")
    adj = graph.adjacency(e)
    got = {(r["s_id"], r["t_id"]): r["adamic_adar"] for r in overlap.adamic_adar(p, adj, graph.vertex_stats(adj)).collect()}
    assert set(got) == set(pair_list)
    for s, t in set(pair_list):
        assert abs(got[(s, t)] - _brute_adamic_adar(edge_list, s, t)) < 1e-12
        assert abs(got[(s, t)] - _brute_adamic_adar(edge_list, t, s)) < 1e-12


abstracts = st.lists(st.sampled_from(["gauge", "theory", "brane", "", " ", "x.", "Ünï", "\t"]), max_size=6).map(" ".join)


@SMALL
@given(st.lists(abstracts, min_size=2, max_size=6))
def test_text_similarity_symmetric_and_nonnegative(spark, texts):
    nodes = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "paper_id long, abstract string")
    weights = text.text_weights(nodes)
    pairs = spark.createDataFrame([(a, b) for a in range(len(texts)) for b in range(len(texts))], "s_id long, t_id long")
    dots = {(r["s_id"], r["t_id"]): r["text_similarity"] for r in text.pair_text_similarity(pairs, weights).collect()}
    cos = {(r["s_id"], r["t_id"]): r["text_similarity"] for r in text.pair_text_similarity(pairs, weights, normalize=True).collect()}
    for (a, b), v in dots.items():
        assert v >= 0 and abs(v - dots[(b, a)]) < 1e-9
        assert -1e-9 <= cos[(a, b)] <= 1 + 1e-9


def test_features_do_not_depend_on_partitioning(spark):
    from tests import fixtures
    from citelink.plans import features as pf

    papers = fixtures.papers_df(spark)
    pairs = fixtures.labeled_pairs_df(spark)
    one = pf.pair_features(pf.training_rows(pairs.coalesce(1)), pf.FeatureContext.build(papers.coalesce(1), graph.positive_edges(pairs.coalesce(1))))
    many = pf.pair_features(pf.training_rows(pairs.repartition(7)), pf.FeatureContext.build(papers.repartition(5), graph.positive_edges(pairs.repartition(3))))
    assert sorted(one.collect()) == sorted(many.collect())


def test_map_and_join_dot_products_agree(spark):
    from tests import fixtures
    from citelink.operators.papers import node_table

    nodes = node_table(fixtures.papers_df(spark))
    weights = text.text_weights(nodes)
    ids = [r[0] for r in nodes.select("paper_id").collect()] + [99]
    pairs = spark.createDataFrame([(a, b) for a in ids for b in ids], "s_id long, t_id long")
    by_map = {(r["s_id"], r["t_id"]): r["text_similarity"] for r in text.pair_text_similarity(pairs, weights).collect()}
    by_join = {(r["s_id"], r["t_id"]): r["dot"] for r in text.pair_dot_products(pairs, weights).collect()}
    for key, value in by_map.items():
        assert abs(value - by_join.get(key, 0.0)) < 1e-9
