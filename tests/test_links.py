"""Ranks, ranking quality, influence and suggested pairs against brute force on small tables made up here."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from citelink.operators import graph, influence, links, overlap, ranking
from citelink.operators.features import in_degree_diff
from citelink.plans.store import write_table


@pytest.fixture()
def write(spark, scratch_dir):
    return lambda name, df: write_table(spark, df, name, os.path.basename(scratch_dir))


def test_ranks_within_groups_of_any_size(spark, write):
    rng = random.Random(1)
    rows = {(0 if rng.random() < 0.7 else rng.randrange(1, 9), rng.randrange(900)): rng.randrange(5) / 4 for _ in range(1500)}
    scores = spark.createDataFrame([(s, t, 1.0, p) for (s, t), p in rows.items() for _ in range(1 + t % 2)], "s_id long, t_id long, label double, probability double")
    expected = set()
    for s in range(9):
        found = sorted((-p, t) for (other, t), p in rows.items() if other == s)
        expected |= {(s, place + 1, t, -p) for place, (p, t) in enumerate(found)}
    assert {(r["s_id"], r["rank"], r["t_id"], r["probability"]) for r in ranking.ranked_targets(scores, write).collect()} == expected


def test_ranking_quality_counts_pairs(spark, write):
    rng = random.Random(2)
    values = {"example": [(3.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)], "constant": [(2.0, i % 2.0) for i in range(9)], "one": [(1.0, 1.0)]}
    values["random"] = [(rng.randrange(20) / 8 - 1, float(rng.randrange(2))) for _ in range(400)]
    rows = spark.createDataFrame([(name, v, label) for name, pairs in values.items() for v, label in pairs], "score string, value double, label double")
    found = {r["score"]: r["auc"] for r in ranking.ranking_quality(rows, write).collect()}
    for name, pairs in values.items():
        ones, zeros = [v for v, label in pairs if label], [v for v, label in pairs if not label]
        wins = [(a > b) + (a == b) / 2 for a in ones for b in zeros]
        assert found[name] == (pytest.approx(sum(wins) / len(wins)) if wins else None)
    assert found["example"] == 0.875 and found["constant"] == 0.5


def test_pagerank_solves_its_equations(spark, write):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(40)) for _ in range(150)] + [(70, 70), (1, 2), (2, 1), (1, 2)]
    citations = spark.createDataFrame(edges, "citing_id long, cited_id long")
    ids = sorted({i for edge in edges for i in edge})
    place, out = {v: i for i, v in enumerate(ids)}, defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    step = np.full((len(ids), len(ids)), 0.0)
    for a in ids:
        for b in out[a] or ids:
            step[place[b], place[a]] = 1 / len(out[a] or ids)
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * step, np.full(len(ids), 0.15))
    found = {r["paper_id"]: r["score"] for r in influence.pagerank(citations, write).collect()}
    np.testing.assert_allclose([found[i] for i in ids], exact, rtol=1e-3)
    assert len(found) == len(ids)


def test_pagerank_of_one_edge_and_none(spark, scratch_dir):
    for number, (edges, expected) in enumerate([([(1, 2)], {1: 0.701754, 2: 1.298246}), ([], {})]):
        write = lambda name, df: write_table(spark, df, name, f"{os.path.basename(scratch_dir)}-{number}")
        found = influence.pagerank(spark.createDataFrame(edges, "citing_id long, cited_id long"), write)
        assert {r["paper_id"]: r["score"] for r in found.collect()} == pytest.approx(expected, rel=1e-3)


def test_second_step_pairs_of_a_much_cited_paper(spark, write, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 20)
    rng = random.Random(4)
    edges = [(s, 500) for s in range(200)] + [(500, t) for t in range(600, 640)] + [(rng.randrange(300), rng.randrange(300)) for _ in range(300)]
    years = {i: rng.choice([None, 1990, 2000, 2010]) for i in range(640) if i != 500}
    found = links.second_step_pairs(
        spark.createDataFrame(edges + edges[:50], "s_id long, t_id long"), spark.createDataFrame(list(years.items()), "paper_id long, year int"), write
    )
    through, cites = defaultdict(set), defaultdict(set)
    for s, t in edges:
        cites[s].add(t)
    for s, t in edges:
        for target in cites[t]:
            if years.get(s) and years.get(target) and years[s] > years[target]:
                through[s, target].add(t)
    assert {(r["s_id"], r["t_id"]): r["via"] for r in found.collect()} == {pair: len(middle) for pair, middle in through.items()}


def test_graph_features_of_all_folds_at_once(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(40), rng.choice([7, rng.randrange(40)])) for _ in range(260)] + [(3, 3), (None, 4), (4, None)]
    edges = spark.createDataFrame(edges + edges[:30], "s_id long, t_id long")
    pairs = [(rng.randrange(44), rng.randrange(44), i) for i in range(300)]
    features = spark.createDataFrame([(*p, 0, 0, 0, 0.0) for p in pairs + pairs[:9]], "s_id long, t_id long, row int, t_in_degree int, in_degree_diff int, common_neighbors int, jaccard double")
    by_fold = links.graph_features_by_fold(features, graph.adjacency(edges), 5).persist()
    for fold in range(5):
        others = edges.where(links.fold_of("s_id", "t_id", 5) != fold)
        expected = features.select("s_id", "t_id", "row").join(overlap.pair_overlap(features, others), ["s_id", "t_id"]).transform(in_degree_diff)
        found = links.without_fold(by_fold, fold)
        assert found.schema.simpleString() == features.schema.simpleString()
        assert sorted(found.collect()) == sorted(expected.select(*features.columns).collect())
