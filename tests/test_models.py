"""Model jobs on sf0.01, checked against NumPy and against their own laws."""

import os
from collections import Counter

import numpy as np
import pytest

from citelink.plans import model_jobs
from citelink.schemas import FEATURE_COLUMNS
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def _newton_logistic(x, y, reg):
    """L2 logistic regression with the penalty on features scaled by their sample std."""
    std = x.std(axis=0, ddof=1)
    keep = std > 0
    z = np.hstack([x[:, keep] / std[keep], np.ones((len(x), 1))])
    w = np.zeros(z.shape[1])
    penalty = np.full(z.shape[1], reg)
    penalty[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(z @ w)))
        grad = z.T @ (p - y) / len(y) + penalty * w
        hess = (z * (p * (1 - p))[:, None]).T @ z / len(y) + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    coef = np.zeros(x.shape[1])
    coef[keep] = w[:-1] / std[keep]
    return coef, w[-1]


def test_forest_importances_sum_to_one(spark, folder):
    rows = model_jobs.forest_feature_importances(spark, folder).collect()
    assert [r["feature"] for r in rows] == FEATURE_COLUMNS
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert all(0.0 <= r["importance"] <= 1.0 for r in rows)


def _weighted_f1(pairs):
    """Class-weighted F1 of (label, prediction) pairs, computed by counting."""
    total = len(pairs)
    score = 0.0
    for c in {label for label, _ in pairs}:
        tp = sum(1 for label, pred in pairs if label == c and pred == c)
        labelled = sum(1 for label, _ in pairs if label == c)
        predicted = sum(1 for _, pred in pairs if pred == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / labelled
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        score += labelled / total * f1
    return score


def test_candidate_scores_by_year_match_counting(spark, folder):
    from citelink.plans.workspace import Workspace

    years = {r["paper_id"]: r["year"] for r in Workspace(spark, folder).nodes.select("paper_id", "year").collect()}
    got = {(r["model"], r["s_year"]): (r["weighted_f1"], r["rows"]) for r in model_jobs.candidate_scores_by_year(spark, folder).collect()}
    jobs = {
        "logistic_regression": model_jobs.logistic_regression_scores,
        "random_forest": model_jobs.random_forest_scores,
        "decision_tree": model_jobs.decision_tree_scores,
    }
    expected = {}
    for name, job in jobs.items():
        by_year = {}
        for r in job(spark, folder).collect():
            by_year.setdefault(years.get(r["s_id"]), []).append((r["label"], r["prediction"]))
        for year, pairs in by_year.items():
            expected[(name, year)] = (_weighted_f1(pairs), len(pairs))
    assert set(got) == set(expected)
    for key, (f1, rows) in expected.items():
        assert got[key][1] == rows
        assert got[key][0] == pytest.approx(f1, abs=1e-12)
