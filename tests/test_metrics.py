"""Evaluation and clustering on small hand-made inputs."""

import pytest

from citelink.operators import classify, cluster
from pyspark.ml.functions import array_to_vector


def test_weighted_f1_example(spark):
    # TP 3, FN 1, FP 2, TN 4.
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    preds = spark.createDataFrame(rows, "label double, prediction double")
    got = classify.weighted_f1(preds).first()
    assert got["f1"] == pytest.approx(0.703030, abs=1e-6)
    assert got["rows"] == 10


def test_weighted_f1_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rows = [(1.0, 1.0)] * 5 + [(1.0, 0.0)] * 4 + [(0.0, 1.0)] * 7 + [(0.0, 0.0)] * 2 + [(0.0, 0.0)]
    preds = spark.createDataFrame(rows, "label double, prediction double")
    expected = MulticlassClassificationEvaluator(metricName="f1").evaluate(preds)
    assert classify.weighted_f1(preds).first()["f1"] == pytest.approx(expected)


def test_weighted_f1_per_group_equals_each_group_alone(spark):
    # Group 2020 never predicts class 1; the null group is a group of its own.
    rows = (
        [(2019, 1.0, 1.0)] * 3 + [(2019, 1.0, 0.0)] + [(2019, 0.0, 1.0)] * 2 + [(2019, 0.0, 0.0)] * 4
        + [(2020, 1.0, 0.0)] * 2 + [(2020, 0.0, 0.0)] * 3
        + [(None, 1.0, 1.0)] + [(None, 0.0, 1.0)]
    )
    preds = spark.createDataFrame(rows, "year int, label double, prediction double")
    got = {r["year"]: (r["f1"], r["rows"]) for r in classify.weighted_f1(preds, by=["year"]).collect()}
    assert set(got) == {2019, 2020, None}
    for year in got:
        alone = spark.createDataFrame([(lab, pred) for y, lab, pred in rows if y == year], "label double, prediction double")
        expected = classify.weighted_f1(alone).first()
        assert got[year] == (pytest.approx(expected["f1"]), expected["rows"])
    assert got[2019][0] == pytest.approx(0.703030, abs=1e-6)
    # Class 1: no true positive, F1 0; class 0: precision 3/5, recall 1.
    assert got[2020][0] == pytest.approx(3 / 5 * (2 * 0.6 / 1.6))


def test_confusion_counts_list_empty_cells(spark):
    preds = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    got = {(r["label"], r["prediction"]): r["rows"] for r in classify.confusion_counts(preds).collect()}
    assert got == {(0.0, 0.0): 0, (0.0, 1.0): 0, (1.0, 0.0): 0, (1.0, 1.0): 2}


@pytest.mark.parametrize("fit", [cluster.fit_kmeans, cluster.fit_bisecting_kmeans])
def test_two_clusters(spark, fit):
    pts = spark.createDataFrame(
        [(i, i, 0.0, [x, y]) for i, (x, y) in enumerate([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)])],
        "s_id long, t_id long, label double, features array<double>",
    )
    model = fit(pts.withColumn("features", array_to_vector("features")), k=2, seed=1)
    centers = sorted(tuple(map(float, c)) for c in model.clusterCenters())
    assert centers == [(0.0, 1.0), (10.0, 1.0)]
    report = cluster.cluster_report(pts, [list(c) for c in model.clusterCenters()]).collect()
    assert sum(r["cost"] for r in report) == pytest.approx(4.0)
    assert sorted(r["size"] for r in report) == [2, 2]


def test_logistic_regression_fits_separable_data(spark):
    rows = [(i, i, float(i % 2), [float(i % 2) * 3 + 0.1 * (i % 5), 1.0 - 0.05 * i]) for i in range(40)]
    df = spark.createDataFrame(rows, "s_id long, t_id long, label double, features array<double>")
    data = classify.ml_frame(df)
    for name, fitter in classify.FITTERS.items():
        model = fitter(data)
        scored = classify.score_pairs(model, data).collect()
        accuracy = sum(r["prediction"] == r["label"] for r in scored) / len(scored)
        assert accuracy == 1.0, name
        assert all(0.0 <= r["probability"] <= 1.0 for r in scored)


def test_class_centroid_cost(spark):
    pts = spark.createDataFrame(
        [(1, 1, 1.0, [0.0, 0.0]), (2, 2, 1.0, [0.0, 2.0]), (3, 3, 0.0, [10.0, 0.0]), (4, 4, 0.0, [10.0, 2.0])],
        "s_id long, t_id long, label double, features array<double>",
    )
    centroids = cluster.label_centroids(pts, width=2)
    assert centroids == {1.0: [0.0, 1.0], 0.0: [10.0, 1.0]}
    got = cluster.class_centroid_cost(pts, width=2).first()
    assert (got["cost"], got["near_positive"], got["points"]) == (4.0, 2, 4)
