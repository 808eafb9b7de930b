"""Neighbour lists on pairs, on a small graph made up here with one paper that most others cite."""

import random

import pytest

from citelink.operators import graph


@pytest.fixture()
def pairs():
    rng = random.Random(3)
    found = [(i, 1, 1) for i in range(2, 60)] + [(1, 2, 1), (1, 1, 1), (2, 3, 1), (3, 2, 1)]
    found += [(rng.randrange(2, 60), rng.randrange(60, 80), rng.randrange(2)) for _ in range(80)]
    return found + found[:9] + [(i, 1, 0) for i in range(90, 100)] + [(98, 99, 0)]


def _attached(spark, pairs):
    rows = spark.createDataFrame(pairs, "s_id long, t_id long, label int")
    adjacency = graph.adjacency(graph.positive_edges(rows))
    return graph.attach_profiles(rows, adjacency, graph.vertex_stats(adjacency))


@pytest.mark.parametrize("block", [7, 1000])
def test_every_pair_gets_both_lists(spark, monkeypatch, pairs, block):
    monkeypatch.setattr(graph, "BLOCK", block)
    edges = [(s, t) for s, t, label in pairs if label]

    def profile(i):
        degree = sum(t == i for _, t in edges)
        return degree, sorted([t for s, t in edges if s == i] + [s for s, t in edges if t == i]) if degree else None

    expected = [(s, t, label, profile(s)[0], profile(t)[0], profile(s)[1], profile(t)[1]) for s, t, label in pairs]
    found = [tuple(r) for r in _attached(spark, pairs).select("s_id", "t_id", "label", "s_in_degree", "t_in_degree", "s_neighbors", "t_neighbors").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_pairs_naming_a_much_cited_paper_are_spread(spark, monkeypatch, pairs):
    monkeypatch.setattr(graph, "BLOCK", 7)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        parts = _attached(spark, pairs).where("t_id = 1").rdd.glom().map(len).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(size > 0 for size in parts) > 1
