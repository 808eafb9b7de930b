"""Jobs that fit, score, evaluate and cluster on the pair feature tables.

Models train on the written training feature table and are evaluated on the
written candidate feature table. A fitted model is saved beside the feature
tables, keyed by the same fingerprint, so jobs of one dataset share it.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.clustering import BisectingKMeansModel, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.operators import classify, cluster
from citelink.plans import features as pf
from citelink.plans.store import is_committed, table_folder, write_marker
from citelink.plans.workspace import Workspace

SEED = 1

_LOADERS = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "decision_tree": DecisionTreeClassificationModel,
    "kmeans": KMeansModel,
    "bisecting_kmeans": BisectingKMeansModel,
}

_FITTERS = {
    "logistic_regression": lambda df: classify.fit_logistic(df),
    "random_forest": lambda df: classify.fit_random_forest(df, seed=SEED),
    "decision_tree": lambda df: classify.fit_decision_tree(df, seed=SEED),
    "kmeans": lambda df: cluster.fit_kmeans(df, k=2, seed=SEED),
    "bisecting_kmeans": lambda df: cluster.fit_bisecting_kmeans(df, k=2, seed=SEED),
}


# Fitted models loaded in this process, by saved path; models are immutable.
_LOADED: dict = {}


class ModelBench:
    """Training and test sets of one dataset, and the models fitted on them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.ws = Workspace(spark, folder)
        self._models = {}

    @property
    def train_vectors(self) -> DataFrame:
        return pf.with_feature_vector(self.ws.training_features)

    @property
    def test_vectors(self) -> DataFrame:
        return pf.with_feature_vector(self.ws.candidate_features)

    def model(self, name: str):
        """Fit (or load the saved) model of that name on the training vectors."""
        if name in self._models:
            return self._models[name]
        t = self.ws.tables
        key = self.ws.key(t.papers, t.labeled_pairs, model=name, seed=SEED)
        folder = table_folder(self.spark, "models", key)
        if folder in _LOADED:
            fitted = _LOADED[folder]
        elif is_committed(self.spark, folder):
            fitted = _LOADERS[name].load(f"{folder}/model")
        else:
            train = classify.ml_frame(self.train_vectors).persist()
            try:
                fitted = _FITTERS[name](train)
            finally:
                train.unpersist()
            fitted.write().overwrite().save(f"{folder}/model")
            write_marker(self.spark, f"{folder}/commit", key=key)
        _LOADED[folder] = fitted
        self._models[name] = fitted
        return fitted

    def scores(self, name: str) -> DataFrame:
        return classify.score_pairs(self.model(name), classify.ml_frame(self.test_vectors))

    def centers(self, name: str):
        return [list(map(float, c)) for c in self.model(name).clusterCenters()]


def _scores(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return ModelBench(spark, folder).scores(name)


def logistic_regression_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Regularised logistic regression fitted on training features, scored on candidates."""
    return _scores(spark, folder, "logistic_regression")


def random_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest of 20 depth-5 trees (seed 1), scored on candidates."""
    return _scores(spark, folder, "random_forest")


def decision_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One entropy tree of depth up to 30 (seed 1), scored on candidates."""
    return _scores(spark, folder, "decision_tree")


def weighted_f1_of_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted F1 of the rule 'predict a citation when a neighbour is shared'."""
    features = Workspace(spark, folder).candidate_features
    predictions = features.select("label", (F.col("common_neighbors") >= 1).cast("double").alias("prediction"))
    return classify.weighted_f1(predictions)


def forest_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importance of each feature in the fitted forest."""
    return classify.feature_importances(spark, ModelBench(spark, folder).model("random_forest"))


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients (original feature scale) and intercept of the logistic regression."""
    return classify.logistic_coefficients(spark, ModelBench(spark, folder).model("logistic_regression"))


def model_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows by true label and predicted label, for each classifier."""
    bench = ModelBench(spark, folder)
    out = None
    for name in classify.MODEL_NAMES:
        part = classify.confusion_counts(bench.scores(name)).select(F.lit(name).alias("model"), "label", "prediction", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def candidate_scores_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted F1 of each classifier per publication year of the citing paper.

    Shows whether some years of citing papers are predicted worse than
    others. Scores are joined to the node table on s_id, then only the
    (year, label, prediction) counts are shuffled.
    """
    bench = ModelBench(spark, folder)
    years = bench.ws.nodes.select(F.col("paper_id").alias("s_id"), F.col("year").alias("s_year"))
    out = None
    for name in classify.MODEL_NAMES:
        scored = bench.scores(name).join(years, "s_id", "left")
        part = classify.weighted_f1(scored, by=["s_year"]).select(
            F.lit(name).alias("model"), "s_year", "rows", F.col("f1").alias("weighted_f1")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _cluster_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bench = ModelBench(spark, folder)
    return cluster.cluster_report(bench.train_vectors, bench.centers(name))


def kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Two k-means clusters of the unscaled training vectors: centre, size, cost."""
    return _cluster_report(spark, folder, "kmeans")


def bisecting_kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Two bisecting k-means clusters of the unscaled training vectors."""
    return _cluster_report(spark, folder, "bisecting_kmeans")


def kmeans_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest k-means centre and distance for every training pair."""
    bench = ModelBench(spark, folder)
    return cluster.assignments(bench.train_vectors, bench.centers("kmeans"))


def class_centroid_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error of the training vectors against the two label means."""
    return cluster.class_centroid_cost(ModelBench(spark, folder).train_vectors)


def link_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The whole experiment: weighted F1 of three classifiers and two clustering costs."""
    bench = ModelBench(spark, folder)
    rows = []
    for name in classify.MODEL_NAMES:
        f1 = classify.weighted_f1(bench.scores(name)).first()["f1"]
        rows.append((name, "weighted_f1", float(f1)))
    train = bench.train_vectors
    for name in ("kmeans", "bisecting_kmeans"):
        cost = cluster.cluster_report(train, bench.centers(name)).agg(F.sum("cost")).first()[0]
        rows.append((name, "cost", float(cost)))
    return spark.createDataFrame(rows, "model string, metric string, value double")
