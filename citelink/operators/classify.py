"""Classifiers on pair feature vectors, and their evaluation.

Fitting uses Spark ML; only model-sized values (coefficients, importances,
confusion counts) come back to the driver. Scores are lazy projections that
ship the fitted model to the tasks.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.schemas import FEATURE_COLUMNS

MODEL_NAMES = ["logistic_regression", "random_forest", "decision_tree"]


def ml_frame(vectors: DataFrame) -> DataFrame:
    """Turn the features array of (s_id, t_id, label, features) into an ML vector column."""
    return vectors.withColumn("features", array_to_vector(F.col("features")))


def fit_logistic(train: DataFrame, max_iter: int = 10000, reg_param: float = 0.1, elastic_net: float = 0.0, tol: float = 1e-6):
    """L2-regularised binary logistic regression with an intercept on standardised features."""
    return LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net, tol=tol).fit(train)


def fit_random_forest(train: DataFrame, seed: int = 1, num_trees: int = 20, max_depth: int = 5):
    """Random forest: bootstrap samples, Gini, 32 bins, sqrt-sized feature subsets."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, impurity="gini", maxBins=32,
                                  featureSubsetStrategy="auto", seed=seed).fit(train)


def fit_decision_tree(train: DataFrame, seed: int = 1, max_depth: int = 30):
    """One entropy tree of depth up to max_depth."""
    return DecisionTreeClassifier(maxDepth=max_depth, impurity="entropy", maxBins=32, seed=seed).fit(train)


FITTERS = {
    "logistic_regression": fit_logistic,
    "random_forest": fit_random_forest,
    "decision_tree": fit_decision_tree,
}


def score_pairs(model, pairs: DataFrame) -> DataFrame:
    """(s_id, t_id, label, probability of class 1, prediction) for each row."""
    scored = model.transform(pairs)
    return scored.select(
        "s_id",
        "t_id",
        "label",
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Rows per (label, prediction), including zero cells of the 0/1 grid."""
    spark = predictions.sparkSession
    grid = spark.createDataFrame([(lab, pred) for lab in (0.0, 1.0) for pred in (0.0, 1.0)], "label double, prediction double")
    counts = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def weighted_f1(predictions: DataFrame, by=()) -> DataFrame:
    """Class-weighted F1 over the true classes, with the row count: (*by, f1, rows).

    For each class c among the labels, F1_c from precision and recall (0 when
    undefined), weighted by the share of rows labelled c. With group columns
    in by, the score is computed per group; a null group value is a group of
    its own. Only the (group, label, prediction) counts are shuffled.
    """
    by = list(by)
    counts = predictions.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    per_label = counts.groupBy(*by, F.col("label").alias("c")).agg(
        F.sum("n").alias("labelled"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp")
    )
    per_pred = counts.groupBy(*[F.col(b).alias(f"p_{b}") for b in by], F.col("prediction").alias("p_c")).agg(
        F.sum("n").alias("predicted")
    )
    on = [F.col(k).eqNullSafe(F.col(f"p_{k}")) for k in by + ["c"]]
    j = per_label.join(per_pred, on, "left")
    precision = F.when(F.coalesce(F.col("predicted"), F.lit(0)) > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("labelled")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return j.select(*by, (F.col("labelled") * f1).alias("weighted"), F.col("labelled")).groupBy(*by).agg(
        (F.sum("weighted") / F.sum("labelled")).alias("f1"), F.sum("labelled").cast("long").alias("rows")
    )


def feature_importances(spark: SparkSession, model, names=tuple(FEATURE_COLUMNS)) -> DataFrame:
    """(feature, importance) of a fitted tree ensemble."""
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(names, [float(v) for v in values])), "feature string, importance double")


def logistic_coefficients(spark: SparkSession, model, names=tuple(FEATURE_COLUMNS)) -> DataFrame:
    """(feature, coefficient) on the original feature scale, plus the intercept."""
    rows = list(zip(names, [float(v) for v in model.coefficients.toArray()]))
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")
