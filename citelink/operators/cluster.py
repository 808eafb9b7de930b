"""Clustering of pair feature vectors and within-cluster costs.

Centres are model-sized (k rows of nine doubles) and are passed to the tasks
as literal arrays; distances are array expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.schemas import FEATURE_COLUMNS


def fit_kmeans(points: DataFrame, k: int = 2, seed: int = 1, init_steps: int = 5, max_iter: int = 20, tol: float = 1e-4):
    """Euclidean k-means with a parallel k-means++ style start."""
    return KMeans(k=k, seed=seed, initMode="k-means||", initSteps=init_steps, maxIter=max_iter, tol=tol).fit(points)


def fit_bisecting_kmeans(points: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20):
    """Top-down k-means; with k=2 the whole set is split once."""
    return BisectingKMeans(k=k, seed=seed, maxIter=max_iter).fit(points)


def squared_distance(features: Column, center) -> Column:
    """Squared Euclidean distance between an array column and a literal centre."""
    c = F.array(*[F.lit(float(v)) for v in center])
    return F.aggregate(F.zip_with(features, c, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, d: acc + d)


def nearest_center(features: Column, centers) -> tuple[Column, Column]:
    """(index of the nearest centre, ties to the smaller index; squared distance to it)."""
    dists = F.array(*[F.struct(squared_distance(features, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)])
    best = F.array_min(dists)
    return best["i"], best["d"]


def cluster_report(points: DataFrame, centers) -> DataFrame:
    """(cluster, center, size, cost) for each centre, assigning points to the nearest one."""
    idx, d2 = nearest_center(F.col("features"), centers)
    stats = points.select(idx.alias("cluster"), d2.alias("d2")).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("d2").alias("cost")
    )
    spark = points.sparkSession
    centres = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centers)], "cluster int, center array<double>")
    return centres.join(stats, "cluster", "left").select(
        "cluster", "center", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )


def assignments(points: DataFrame, centers) -> DataFrame:
    """(s_id, t_id, label, cluster, distance) with the nearest centre of each point."""
    idx, d2 = nearest_center(F.col("features"), centers)
    return points.select("s_id", "t_id", "label", idx.alias("cluster"), F.sqrt(d2).alias("distance"))


def clustering_cost(points: DataFrame, centers) -> Column:
    """Aggregate expression input: squared distance of each point to its nearest centre."""
    return nearest_center(F.col("features"), centers)[1]


def label_centroids(points: DataFrame, width: int = len(FEATURE_COLUMNS)) -> dict:
    """Mean feature vector per label value present: {label: [means]}; one small row per label."""
    means = points.groupBy("label").agg(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(width)]).collect()
    return {float(r["label"]): [float(r[f"m{i}"]) for i in range(width)] for r in means}


def class_centroid_cost(points: DataFrame, width: int = len(FEATURE_COLUMNS)) -> DataFrame:
    """Squared error of every point against the nearer of the two label means.

    (cost, near_positive, points): near_positive counts points strictly nearer
    the mean of label 1 than that of label 0.
    """
    centroids = label_centroids(points, width)
    d_pos = squared_distance(F.col("features"), centroids[1.0]) if 1.0 in centroids else None
    d_neg = squared_distance(F.col("features"), centroids[0.0]) if 0.0 in centroids else None
    if d_pos is not None and d_neg is not None:
        best = F.least(d_pos, d_neg)
        nearer_pos = d_pos < d_neg
    elif d_pos is not None:
        best, nearer_pos = d_pos, F.lit(True)
    elif d_neg is not None:
        best, nearer_pos = d_neg, F.lit(False)
    else:
        best, nearer_pos = F.lit(None).cast("double"), F.lit(False)
    return points.agg(
        F.coalesce(F.sum(best), F.lit(0.0)).alias("cost"),
        F.count_if(nearer_pos).cast("long").alias("near_positive"),
        F.count(F.lit(1)).cast("long").alias("points"),
    )
