"""Refreshing the training features in two runs, on the small example tables."""

import math

from citelink.operators import graph
from citelink.plans import features as pf
from citelink.plans.incremental import IncrementalTrainingFeatures
from tests import fixtures


def test_two_runs_equal_a_rebuild_and_keep_one_row_of_terms_per_pair(spark):
    papers, pairs = fixtures.papers_df(spark), fixtures.labeled_pairs_df(spark)
    job = IncrementalTrainingFeatures(spark, key="two_runs")
    job.refresh(0, papers.where("paper_id % 3 > 0"), pairs.where("(s_id + t_id) % 4 > 0"))
    found = job.refresh(1, papers.where("paper_id % 3 = 0"), pairs.where("(s_id + t_id) % 4 = 0"))
    context = pf.FeatureContext.build(papers, graph.positive_edges(pairs))
    expected = pf.pair_features(pf.training_rows(pairs), context)
    for a, b in zip(sorted(found.collect()), sorted(expected.collect()), strict=True):
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b, strict=True))

    terms = job.table.read(1, "pair_terms")
    assert terms.count() == terms.select("s_id", "t_id").distinct().count() == found.select("s_id", "t_id").distinct().count()
