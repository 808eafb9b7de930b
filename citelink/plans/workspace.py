"""Shared, written intermediate tables of one dataset folder.

The token counts, IDF values, TF-IDF rows and the two feature tables are each written once per
fingerprint of their input files and parameters, then read back; the current
paper table is upserted with the files that are new. Jobs that need them share one copy, a restarted job reuses finished
tables, and the lineage of later stages starts at files in shared storage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from citelink.functions.text import DEFAULT_NUM_FEATURES
from citelink.operators import graph, papers, text
from citelink.plans import features as pf
from citelink.plans.merged import merge_new_files
from citelink.plans.store import FileVersions, input_fingerprint, write_table
from citelink.sources.tables import Tables, read_papers


class Workspace:
    def __init__(self, spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES):
        self.spark = spark
        self.folder = folder
        self.num_features = num_features
        self.tables = Tables.load(spark, folder)

    @cached_property
    def _versions(self) -> FileVersions:
        t = self.tables
        return FileVersions(t.papers, t.citations, t.labeled_pairs, t.candidate_pairs)

    def key(self, *frames: DataFrame, **params) -> str:
        """Fingerprint of some of the input tables and parameters; storage is looked at once per workspace."""
        return input_fingerprint(*frames, params=params, versions=self._versions)

    def writer(self, job: str, *frames: DataFrame):
        """A function (name, df) that writes an intermediate table of a job over some input tables, once."""
        return lambda name, df: write_table(self.spark, df, f"{job}_{name}", self.key(*frames))

    @cached_property
    def current_papers(self) -> DataFrame:
        """The latest version of every paper, all seven columns; newly delivered files are merged in."""
        return merge_new_files(
            self.spark,
            "current_papers",
            f"{self.folder.rstrip('/')}/papers.parquet",
            self._versions.of(self.tables.papers),
            read=read_papers,
            reduce=papers.latest_versions,
            merge=papers.upsert_papers,
            keys=["paper_id"],
        )

    @cached_property
    def nodes(self) -> DataFrame:
        return self.current_papers.select("paper_id", "year", "authors", "journal", "abstract")

    def _text_table(self, name: str, build) -> DataFrame:
        return write_table(self.spark, build, name, self.key(self.tables.papers, num_features=self.num_features))

    @cached_property
    def counts(self) -> DataFrame:
        """Token counts of every current paper's abstract, one row per paper, written once."""
        return self._text_table("text_counts", lambda: text.text_counts(self.nodes, self.num_features))

    @cached_property
    def idf(self) -> DataFrame:
        """Document frequency and IDF per bucket over the whole node table, written once."""
        return self._text_table("idf", lambda: text.idf_table(text.count_rows(self.counts), self.nodes))

    @cached_property
    def weights(self) -> DataFrame:
        """TF-IDF rows of every current paper, statistics over the whole node table."""
        return self._text_table("tfidf_weights", lambda: text.tfidf_weights(text.count_rows(self.counts), self.idf))

    @cached_property
    def training_edges(self) -> DataFrame:
        return graph.positive_edges(self.tables.labeled_pairs)

    @cached_property
    def training_adjacency(self) -> DataFrame:
        """(id, nbr, mult, in_mult) of the training graph, written once."""
        t = self.tables
        return write_table(self.spark, lambda: graph.adjacency(self.training_edges), "training_adjacency", self.key(t.labeled_pairs))

    @cached_property
    def training_stats(self) -> DataFrame:
        """(id, in_degree, n_distinct, n_bag) per training-graph vertex, written once."""
        t = self.tables
        return write_table(
            self.spark, lambda: graph.vertex_stats(self.training_adjacency), "training_vertex_stats", self.key(t.labeled_pairs)
        )

    def _stage(self, name: str, build) -> DataFrame:
        t = self.tables
        key = self.key(t.papers, t.labeled_pairs, t.candidate_pairs, t.citations, stage=name)
        return write_table(self.spark, build, "stage", key)

    @cached_property
    def context(self) -> pf.FeatureContext:
        return pf.FeatureContext(
            nodes=self.nodes,
            counts=self.counts,
            idf=self.idf,
            edges=self.training_edges,
            adjacency=self.training_adjacency,
            stats=self.training_stats,
            stage=self._stage,
        )

    @cached_property
    def training_rows(self) -> DataFrame:
        return pf.training_rows(self.tables.labeled_pairs)

    @cached_property
    def candidate_rows(self) -> DataFrame:
        return pf.candidate_rows(self.tables.candidate_pairs, self.tables.citations)

    @cached_property
    def training_features(self) -> DataFrame:
        t = self.tables
        return write_table(
            self.spark,
            lambda: pf.pair_features(self.training_rows, self.context, name="training"),
            "training_features",
            self.key(t.papers, t.labeled_pairs, num_features=self.num_features),
        )

    @cached_property
    def candidate_features(self) -> DataFrame:
        t = self.tables
        return write_table(
            self.spark,
            lambda: pf.pair_features(self.candidate_rows, self.context, name="candidate"),
            "candidate_features",
            self.key(t.papers, t.labeled_pairs, t.candidate_pairs, t.citations, num_features=self.num_features),
        )

    def feature_table(
        self, pair_rows: DataFrame, name: str, *frames: DataFrame, pair_set: str, ctx=None, **options
    ) -> DataFrame:
        """Write and return a feature table of a named pair set under extra options."""
        return write_table(
            self.spark,
            lambda: pf.pair_features(pair_rows, ctx or self.context, name=pair_set, **options),
            name,
            self.key(*frames, num_features=self.num_features, **options),
        )
