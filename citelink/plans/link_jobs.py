"""Jobs that turn the fitted classifiers into predicted links, and judge how well they rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.operators import classify, graph, links, ranking
from citelink.plans import features as pf
from citelink.plans.model_jobs import ModelBench
from citelink.plans.store import is_committed, table_folder, write_marker, write_table
from citelink.schemas import FEATURE_COLUMNS

PENALTIES = (0.001, 0.01, 0.1, 1.0)
FOLDS = 5


def top_predicted_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate target of each citing paper, ranked by predicted probability, with its title."""
    bench = ModelBench(spark, folder)
    t = bench.ws.tables
    write = bench.ws.writer("predicted_links", t.papers, t.citations, t.labeled_pairs, t.candidate_pairs)
    ranked = ranking.ranked_targets(bench.scores("logistic_regression"), write)
    titles = bench.ws.current_papers.select(F.col("paper_id").alias("t_id"), F.col("title").alias("t_title"))
    return ranked.join(titles, "t_id").select("s_id", "rank", "t_id", "t_title", "label", "probability")


def ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of each single feature and of each classifier's probability over the candidate rows."""
    bench = ModelBench(spark, folder)
    t = bench.ws.tables
    features = F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS])
    values = bench.ws.candidate_features.select(F.explode(features).alias("f"), "label").select("f.score", "f.value", "label")
    for name in classify.MODEL_NAMES:
        values = values.union(bench.scores(name).select(F.lit(name), "probability", "label"))
    found = ranking.ranking_quality(values, bench.ws.writer("ranking_quality", t.papers, t.citations, t.labeled_pairs, t.candidate_pairs))
    names = spark.createDataFrame([(name,) for name in [*FEATURE_COLUMNS, *classify.MODEL_NAMES]], "score string")
    return names.join(found, "score", "left")


def predicted_missing_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Papers cited by the papers a paper cites, which no labelled pair names, with their predicted probability."""
    bench = ModelBench(spark, folder)
    ws, t = bench.ws, bench.ws.tables
    write = ws.writer("missing_citations", t.papers, t.citations, t.labeled_pairs)
    years = ws.nodes.select("paper_id", "year")
    found = links.second_step_pairs(ws.training_edges, years, write)
    found = write("unlisted", found.join(t.labeled_pairs.select("s_id", "t_id").distinct(), ["s_id", "t_id"], "left_anti"))
    features = pf.distinct_pair_features(found, ws.context, name="missing_citations").withColumn("label", F.lit(0.0))
    scores = classify.score_pairs(bench.model("logistic_regression"), classify.ml_frame(pf.with_feature_vector(features)))
    feed = graph.feed_edges(t.citations).distinct().withColumn("in_feed", F.lit(True))
    scored = found.join(scores.select("s_id", "t_id", "probability"), ["s_id", "t_id"]).join(feed, ["s_id", "t_id"], "left")
    return scored.select("s_id", "t_id", "via", F.coalesce("in_feed", F.lit(False)).alias("in_feed"), "probability")


def _features_by_fold(bench: ModelBench) -> DataFrame:
    """All training features, with graph features from the citations of the other folds for each fold."""
    ws, t = bench.ws, bench.ws.tables

    def build() -> DataFrame:
        return links.graph_features_by_fold(ws.training_features, ws.training_adjacency, FOLDS)

    return write_table(ws.spark, build, "features_by_fold", ws.key(t.papers, t.labeled_pairs, folds=FOLDS))


def cross_validated_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted F1 of each penalty in each fold, and the penalty with the best mean.

    The citations of a fold are left out of the graph that its features are computed on.
    Text features don't depend on the fold and are taken from the training features. The
    model with the chosen penalty is fitted on all training features and saved.
    """
    bench = ModelBench(spark, folder)
    by_fold = _features_by_fold(bench)
    held_out_in = links.fold_of("s_id", "t_id", FOLDS)
    found = []
    for fold in range(FOLDS):
        features = pf.with_feature_vector(links.without_fold(by_fold, fold))
        vectors = classify.ml_frame(features.withColumn("held_out", held_out_in == fold)).persist()
        try:
            held_out, train = vectors.where("held_out"), vectors.where("not held_out")
            count, labels = held_out.count(), train.select("label").distinct().count()
            for penalty in PENALTIES:
                f1 = None
                if count and labels:
                    f1 = classify.weighted_f1(classify.score_pairs(classify.fit_logistic(train, reg_param=penalty), held_out)).first()["f1"]
                found.append((penalty, fold, count, f1))
        finally:
            vectors.unpersist()
    means = {p: [f1 for q, _, _, f1 in found if q == p and f1 is not None] for p in PENALTIES}
    chosen = max(PENALTIES, key=lambda p: (sum(means[p]) / len(means[p]) if means[p] else -1.0, p))
    save_chosen_model(bench, chosen)
    rows = [(penalty, fold, count, f1, penalty == chosen) for penalty, fold, count, f1 in found]
    return spark.createDataFrame(rows, "penalty double, fold int, held_out_rows long, f1 double, chosen boolean")


def chosen_model_folder(bench: ModelBench) -> str:
    """Where the model with the cross-validated penalty is saved."""
    t = bench.ws.tables
    return table_folder(bench.spark, "chosen_model", bench.ws.key(t.papers, t.labeled_pairs))


def save_chosen_model(bench: ModelBench, penalty: float) -> None:
    folder = chosen_model_folder(bench)
    train = classify.ml_frame(bench.train_vectors)
    if is_committed(bench.spark, folder) or train.isEmpty():
        return
    classify.fit_logistic(train, reg_param=penalty).write().overwrite().save(f"{folder}/model")
    write_marker(bench.spark, f"{folder}/commit", key=penalty)
