"""Related papers and point-in-time features on small graphs made up here."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from citelink.operators import history, related
from citelink.plans.store import write_table

DAY = datetime(2020, 1, 1)


@pytest.fixture()
def write(spark, scratch_dir):
    return lambda name, df: write_table(spark, df, name, os.path.basename(scratch_dir))


@pytest.mark.parametrize("long_list", [0, 4, 1000])
def test_related_papers_with_long_reference_lists(spark, write, monkeypatch, long_list):
    monkeypatch.setattr(related, "BLOCK", 7)
    rng = random.Random(5)
    edges = [(c, rng.randrange(40)) for c in range(100, 160) for _ in range(rng.choice([1, 2, 3, 6, 25]))]
    edges += [(1, 1), (1, 2), (300, 77)] + edges[:30]
    citers = defaultdict(set)
    for citing, cited in edges:
        citers[cited].add(citing)
    expected = set()
    for a in citers:
        scored = [(-Fraction(len(citers[a] & citers[b]), len(citers[a] | citers[b])), b) for b in citers if b != a and citers[a] & citers[b]]
        expected |= {(a, place + 1, b, len(citers[a] & citers[b]), float(-share)) for place, (share, b) in enumerate(sorted(scored)[:3])}
    found = related.related_papers(spark.createDataFrame(edges, "citing_id long, cited_id long"), write, k=3, long_list=long_list)
    assert {tuple(r) for r in found.collect()} == expected
    assert found.dtypes == [("paper_id", "bigint"), ("rank", "int"), ("related_id", "bigint"), ("together", "bigint"), ("similarity", "double")]


def _features(spark, write, rows):
    feed = spark.createDataFrame(rows, "citing_id long, cited_id long, recorded_at timestamp")
    found = history.point_in_time_features(feed, write)
    assert [kind for _, kind in found.dtypes] == ["bigint", "bigint", "timestamp", "int", "int", "int", "double"]
    return {(r["s_id"], r["t_id"]): tuple(r)[3:] for r in found.collect()}


def test_features_use_earlier_citations_only(spark, write):
    rows = [(1, 3, DAY), (2, 3, DAY + timedelta(1)), (1, 2, DAY + timedelta(2)), (1, 2, DAY + timedelta(9)), (4, 3, DAY + timedelta(2)), (5, 3, None)]
    assert _features(spark, write, rows) == {
        (1, 3): (0, 0, 0, 0.0),
        (2, 3): (1, 1, 0, 0.0),
        (1, 2): (0, 0, 1, 1.0),
        (4, 3): (2, 2, 0, 0.0),
        (5, 3): (0, 0, 0, 0.0),
    }


def test_no_citations(spark, write):
    assert _features(spark, write, []) == {}
    assert related.related_papers(spark.createDataFrame([], "citing_id long, cited_id long"), lambda name, df: write(f"none_{name}", df)).isEmpty()


def test_much_cited_papers_get_few_pairs_of_their_own(spark):
    lists = {c: [100, 101, *range(c % 4, c % 4 + 3)] for c in range(50)} | {50: [100], 51: []}
    sizes = {p: sum(p in papers for papers in lists.values()) for papers in lists.values() for p in papers}
    listed = spark.createDataFrame([(c, p, sizes[p], p % 2) for c, papers in lists.items() for p in papers], "citing_id long, paper_id long, size long, in_long long")
    found = related.pairs_in_lists(listed).collect()
    order = {p: (size, p) for p, size in sizes.items()}
    expected = [sorted(two, key=order.get) for papers in lists.values() for two in combinations(papers, 2)]
    assert sorted((r["paper_id"], r["other_id"]) for r in found) == sorted(map(tuple, expected))
    assert {r["other_id"] for r in found if r["paper_id"] in (100, 101)} == {100}
    assert all((r["size"], r["other_size"]) == (sizes[r["paper_id"]], sizes[r["other_id"]]) for r in found)
    assert all((r["in_long"], r["other_in_long"]) == (r["paper_id"] % 2, r["other_id"] % 2) for r in found)
