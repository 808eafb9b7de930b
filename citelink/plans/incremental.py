"""Incremental refresh of the training feature table.

New labelled pairs and paper versions arrive in runs. Each run writes a new
version of a set of state tables and of the feature table, and the result
equals the feature table rebuilt from all rows delivered so far. Only pairs
whose inputs changed are recomputed:

* node features (years, authors, journals, usability) of pairs that are new or
  touch a paper with a new version;
* shared-bucket term products of those pairs, kept as one map per pair; text
  similarity of every pair is then sum(tf_s * tf_t * idf^2) over its stored
  products, because a new paper changes the IDF of every bucket. Neither the
  products nor the token counts of a paper are shuffled bucket by bucket;
* degrees and neighbour overlap of pairs touching a vertex of a new edge;
  adjacency counts are merged additively.

A run whose version is already committed is skipped, so a restart after a
stop in either run gives the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelink import schemas
from citelink.functions.text import DEFAULT_NUM_FEATURES
from citelink.operators import graph, overlap, pairs, papers, text
from citelink.operators.features import in_degree_diff, metadata_features
from citelink.plans.store import VersionedTable
from citelink.schemas import FEATURE_TABLE_COLUMNS

KEYS = ["s_id", "t_id"]

ADJACENCY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nbr", T.LongType()),
    T.StructField("mult", T.IntegerType()),
    T.StructField("in_mult", T.IntegerType()),
])
PAIR_BASE = T.StructType([
    T.StructField("s_id", T.LongType()),
    T.StructField("t_id", T.LongType()),
    T.StructField("year_diff", T.IntegerType()),
    T.StructField("common_authors", T.IntegerType()),
    T.StructField("is_self_citation", T.BooleanType()),
    T.StructField("is_same_journal", T.BooleanType()),
])
PAIR_GRAPH = T.StructType([
    T.StructField("s_id", T.LongType()),
    T.StructField("t_id", T.LongType()),
    T.StructField("s_in_degree", T.IntegerType()),
    T.StructField("t_in_degree", T.IntegerType()),
    T.StructField("common_neighbors", T.IntegerType()),
    T.StructField("jaccard", T.DoubleType()),
])
PARTS = {
    "papers": schemas.PAPERS,
    "pairs": schemas.LABELED_PAIRS,
    "adjacency": ADJACENCY,
    "pair_base": PAIR_BASE,
    "pair_graph": PAIR_GRAPH,
}


def state_schemas(num_features: int) -> dict[str, T.StructType | str]:
    """Schema of each stored table; buckets take as many bytes as their number needs."""
    bucket = text.bucket_type(num_features)
    return PARTS | {
        "counts": f"paper_id long, vector map<{bucket}, int>",
        "pair_terms": f"s_id long, t_id long, products map<{bucket}, long>",
    }


def merge_adjacency(previous: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Add the adjacency counts of new edges to stored ones."""
    return previous.unionByName(graph.adjacency(new_edges)).groupBy("id", "nbr").agg(
        F.sum("mult").cast("int").alias("mult"), F.sum("in_mult").cast("int").alias("in_mult")
    )


def touching(pair_keys: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct pairs with s_id or t_id among ids (a small set per run)."""
    by_s = pair_keys.join(ids.select(F.col("id").alias("s_id")), "s_id", "left_semi")
    by_t = pair_keys.join(ids.select(F.col("id").alias("t_id")), "t_id", "left_semi")
    return by_s.unionByName(by_t).distinct()


def shared_terms(pair_keys: DataFrame, counts: DataFrame) -> DataFrame:
    """(s_id, t_id, products): for each bucket that both papers hold, tf_s * tf_t."""
    s_counts = counts.select(F.col("paper_id").alias("s_id"), F.col("vector").alias("s_vector"))
    t_counts = counts.select(F.col("paper_id").alias("t_id"), F.col("vector").alias("t_vector"))
    products = F.map_zip_with("s_vector", "t_vector", lambda bucket, x, y: x.cast("long") * y)
    return pair_keys.join(s_counts, "s_id").join(t_counts, "t_id").select(
        "s_id", "t_id", F.map_filter(products, lambda bucket, product: product.isNotNull()).alias("products")
    )


class IncrementalTrainingFeatures:
    """Versioned training feature table refreshed by runs of arriving rows."""

    def __init__(self, spark: SparkSession, key: str, num_features: int = DEFAULT_NUM_FEATURES):
        self.spark = spark
        self.num_features = num_features
        self.table = VersionedTable(spark, "incremental_training_features", key)

    def features(self, run: int | None = None) -> DataFrame:
        version = self.table.latest() if run is None else run
        return self.table.read(version, "features")

    def _previous(self, run: int) -> dict:
        prev = self.table.latest(before=run)
        if prev is None:
            return {name: self.spark.createDataFrame([], schema) for name, schema in state_schemas(self.num_features).items()}
        return {name: self.table.read(prev, name) for name in state_schemas(self.num_features)}

    def refresh(self, run: int, new_papers: DataFrame, new_pairs: DataFrame) -> DataFrame:
        """Merge one run of new rows and return the feature table after it."""
        if run in self.table.committed_versions():
            return self.features(run)
        prev = self._previous(run)

        def write(name: str, df: DataFrame) -> DataFrame:
            return self.table.write_part(run, name, df)

        current = write("papers", papers.upsert_papers(prev["papers"], new_papers))
        all_pairs = write("pairs", prev["pairs"].unionByName(new_pairs.select("s_id", "t_id", "label")))
        new_edges = graph.positive_edges(new_pairs)
        adjacency = write("adjacency", merge_adjacency(prev["adjacency"], new_edges))

        changed = new_papers.select(F.col("paper_id").alias("id")).distinct()
        linked = graph.graph_vertices(new_edges)
        nodes = current.select("paper_id", "year", "authors", "journal", "abstract")
        counts = write(
            "counts",
            prev["counts"]
            .join(changed.select(F.col("id").alias("paper_id")), "paper_id", "left_anti")
            .unionByName(text.text_counts(nodes.join(changed.select(F.col("id").alias("paper_id")), "paper_id", "left_semi"), self.num_features)),
        )

        keys = all_pairs.select(*KEYS).distinct()
        old_keys = prev["pairs"].select(*KEYS).distinct()
        redo = keys.join(old_keys, KEYS, "left_anti").unionByName(touching(keys, changed)).distinct()
        redo = write("redo_pairs", redo)

        usable = pairs.temporal_filter(pairs.attach_node_attributes(redo, nodes))
        base_new = metadata_features(usable).select(*PAIR_BASE.fieldNames())
        pair_base = write("pair_base", prev["pair_base"].join(redo, KEYS, "left_anti").unionByName(base_new))

        pair_terms = write(
            "pair_terms",
            prev["pair_terms"].join(redo, KEYS, "left_anti").unionByName(shared_terms(base_new.select(*KEYS), counts)),
        )

        regraph = touching(pair_base.select(*KEYS), linked).unionByName(base_new.select(*KEYS)).distinct()
        stats = graph.vertex_stats(adjacency).filter(F.col("in_degree") > 0)
        graph_new = overlap.neighbor_overlap(regraph, adjacency.select("id", "nbr", "mult"), stats.select("id", "in_degree", "n_distinct"))
        pair_graph = write(
            "pair_graph",
            prev["pair_graph"].join(regraph, KEYS, "left_anti").unionByName(graph_new.select(*PAIR_GRAPH.fieldNames())),
        )

        idf = text.idf_table(text.count_rows(counts), current)
        dots = pair_terms.withColumn("squares", text.squared_idf(idf).scalar()).select(
            *KEYS, text.scaled_sum(F.col("products"), F.col("squares")).alias("text_similarity")
        )
        per_pair = (
            pair_base.join(dots, KEYS, "left")
            .withColumn("text_similarity", F.coalesce("text_similarity", F.lit(0.0)))
            .join(pair_graph, KEYS)
            .transform(in_degree_diff)
        )
        rows = all_pairs.select("s_id", "t_id", F.col("label").cast("double").alias("label"))
        features = write("features", rows.join(per_pair, KEYS).select(*FEATURE_TABLE_COLUMNS))
        self.table.mark_committed(run)
        return features
