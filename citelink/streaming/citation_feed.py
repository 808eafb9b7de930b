"""Running citation statistics from the citation feed read as a stream.

The feed is read with Structured Streaming. What is known about each edge
(citing_id, cited_id) so far, above all the time of its first recording, is
kept in one of two ways (edge_state):

* "table" (default): a versioned edge table of the distinct_citations shape.
  Each micro-batch is reduced to one row per edge on the JVM, joined with the
  previous edge table on the edge key, and the merged table is written as the
  next version. A batch costs a pass over the edge table, which is cheap per
  row, so this suits bulk loads and batches that are large against the
  history.
* "state_store": the stream's state store, through applyInPandasWithState
  keyed by edge. Only the edges of a batch are looked up and updated, so a
  batch costs in proportion to its own size, not the history; the per-edge
  Python step costs far more per row, so this suits frequent small batches
  over a long history (use the RocksDB provider, see citelink.config).

Either way a batch becomes one change row per edge it contains: whether the
edge was known before, its earlier first recording, and the batch's first and
last recording. These are merged, in foreachBatch, into two tables kept as
numbered versions (one per batch id):

* in_degrees: distinct citers and last recording time per cited paper;
* monthly: edges per calendar month (UTC) of their first recording.

Totals are adjusted by differences: a new edge adds a citer and a month; an
edge whose first recording moved to an earlier month moves between months.
Nothing is dropped for lateness, and results do not depend on how rows are
split into batches.

Restarts: the stream's checkpoint records which files each batch read (and,
with the state store, the edge state after each batch), and a batch whose
version is already committed is skipped, so a batch replayed after a failure
is counted once. Versions are written under the session's checkpoint folder.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from citelink import schemas
from citelink.functions.time import utc_month_start
from citelink.operators.citations import distinct_citations, merge_edge_rows
from citelink.plans.store import VersionedTable, file_versions, fingerprint, table_folder
from citelink.sources.paths import input_files, literal

EDGES = T.StructType([
    T.StructField("citing_id", T.LongType()),
    T.StructField("cited_id", T.LongType()),
    T.StructField("first_recorded_at", T.TimestampType()),
    T.StructField("last_recorded_at", T.TimestampType()),
    T.StructField("deliveries", T.LongType()),
])
IN_DEGREES = T.StructType([
    T.StructField("cited_id", T.LongType()),
    T.StructField("citers", T.LongType()),
    T.StructField("last_recorded_at", T.TimestampType()),
])
MONTHLY = T.StructType([
    T.StructField("month_start", T.TimestampType()),
    T.StructField("new_edges", T.LongType()),
])
# Stored per edge: the first recording, as microseconds since the epoch.
EDGE_STATE = "first_us long"
# Emitted per edge of a batch; times are microseconds since the epoch.
EDGE_CHANGES = "citing_id long, cited_id long, seen boolean, old_first_us long, batch_first_us long, batch_last_us long"
EDGE_KEY = ["citing_id", "cited_id"]
EDGE_STATES = ("table", "state_store")


def edge_changes(feed: DataFrame) -> DataFrame:
    """The change row of every edge in each micro-batch of a feed stream."""

    # Defined here so that it is shipped to the Python workers by value and
    # needs only pandas there.
    def track_edge(key, frames, state):
        """Fold one edge's rows of a micro-batch into its stored first recording.

        frames are the edge's rows of the batch in Arrow-sized chunks, so an
        edge delivered very often is reduced chunk by chunk, never held whole.
        """
        batch_first = batch_last = None
        for frame in frames:
            times = frame["t"].dropna()
            if len(times):
                lo, hi = int(times.min()), int(times.max())
                batch_first = lo if batch_first is None else min(batch_first, lo)
                batch_last = hi if batch_last is None else max(batch_last, hi)
        seen = state.exists
        old_first = state.get[0] if seen else None
        known = [v for v in (old_first, batch_first) if v is not None]
        state.update((min(known) if known else None,))
        yield pd.DataFrame({
            "citing_id": [int(key[0])],
            "cited_id": [int(key[1])],
            "seen": [seen],
            "old_first_us": pd.array([old_first], dtype="Int64"),
            "batch_first_us": pd.array([batch_first], dtype="Int64"),
            "batch_last_us": pd.array([batch_last], dtype="Int64"),
        })

    return (
        feed.select("citing_id", "cited_id", F.unix_micros(F.col("recorded_at").cast("timestamp")).alias("t"))
        .groupBy("citing_id", "cited_id")
        .applyInPandasWithState(track_edge, EDGE_CHANGES, EDGE_STATE, "update", GroupStateTimeout.NoTimeout)
    )


def table_changes(batch_edges: DataFrame, known_edges: DataFrame) -> DataFrame:
    """Change rows of a batch's edges against the edge table before the batch."""
    known = known_edges.select(*EDGE_KEY, F.lit(True).alias("seen"), F.col("first_recorded_at").alias("old_first"))
    return batch_edges.join(known, EDGE_KEY, "left").select(
        *EDGE_KEY,
        F.coalesce("seen", F.lit(False)).alias("seen"),
        "old_first",
        "first_recorded_at",
        "last_recorded_at",
    )


def change_times(changes: DataFrame) -> DataFrame:
    """State-store change rows with their times as timestamps."""
    return changes.select(
        "citing_id",
        "cited_id",
        "seen",
        F.timestamp_micros("old_first_us").alias("old_first"),
        F.timestamp_micros("batch_first_us").alias("first_recorded_at"),
        F.timestamp_micros("batch_last_us").alias("last_recorded_at"),
    )


def merge_in_degrees(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a batch to the per-paper totals: new distinct citers and the latest recording."""
    delta = changes.groupBy("cited_id").agg(
        F.count_if(~F.col("seen")).alias("new_citers"),
        F.max("last_recorded_at").alias("batch_last"),
    )
    merged = previous.join(delta, "cited_id", "full")
    return merged.select(
        "cited_id",
        (F.coalesce("citers", F.lit(0)) + F.coalesce("new_citers", F.lit(0))).cast("long").alias("citers"),
        F.greatest("last_recorded_at", "batch_last").alias("last_recorded_at"),
    )


def merge_monthly(previous: DataFrame, changes: DataFrame, session_tz: str) -> DataFrame:
    """Move edges between months as their first recording changes, and add new edges."""
    new_first = F.least("old_first", "first_recorded_at")
    with_months = changes.select(
        utc_month_start(F.col("old_first"), session_tz).alias("old_month"),
        utc_month_start(new_first, session_tz).alias("new_month"),
        F.col("old_first").isNull().alias("is_new"),
    )
    moved = F.col("is_new") | (F.col("old_month") != F.col("new_month"))
    changed = with_months.filter(moved).select(
        F.explode(
            F.array(
                F.struct(F.col("new_month").alias("month_start"), F.lit(1).alias("change")),
                F.struct(F.col("old_month").alias("month_start"), F.when(F.col("is_new"), 0).otherwise(-1).alias("change")),
            )
        ).alias("c")
    ).select("c.month_start", "c.change")
    delta = changed.filter(F.col("month_start").isNotNull()).groupBy("month_start").agg(F.sum("change").alias("delta"))
    merged = previous.join(delta, "month_start", "full").select(
        "month_start", (F.coalesce("new_edges", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("long").alias("new_edges")
    )
    return merged.filter(F.col("new_edges") > 0)


class CitationFeedState:
    """The versioned in-degree and monthly tables (and edge table, if kept) of one feed stream."""

    def __init__(self, spark: SparkSession, key: str, edge_state: str = "table"):
        if edge_state not in EDGE_STATES:
            raise ValueError(f"edge_state must be one of {EDGE_STATES}")
        self.spark = spark
        self.edge_state = edge_state
        self.table = VersionedTable(spark, "citation_stream", key)
        self.session_tz = spark.conf.get("spark.sql.session.timeZone")

    def part(self, name: str, schema: T.StructType) -> DataFrame:
        latest = self.table.latest()
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return self.table.read(latest, name)

    def stream(self, feed: DataFrame) -> DataFrame:
        """What each micro-batch hands to apply_batch: feed rows, or edge change rows."""
        return feed if self.edge_state == "table" else edge_changes(feed)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch; a batch that is already committed is skipped."""
        committed = self.table.committed_versions()
        if batch_id in committed:
            return
        earlier = [v for v in committed if v < batch_id]
        spark = batch.sparkSession
        kept = {"in_degrees": IN_DEGREES, "monthly": MONTHLY}
        if self.edge_state == "table":
            kept["edges"] = EDGES
        previous = {
            name: self.table.read(earlier[-1], name) if earlier else spark.createDataFrame([], schema)
            for name, schema in kept.items()
        }
        parts = {}
        if self.edge_state == "table":
            batch_edges = distinct_citations(batch)
            changes = table_changes(batch_edges, previous["edges"])
            parts["edges"] = merge_edge_rows(previous["edges"], batch_edges)
        else:
            changes = change_times(batch)
        # Several parts read the changes; keep them so the batch is reduced once.
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parts["in_degrees"] = merge_in_degrees(previous["in_degrees"], changes)
            parts["monthly"] = merge_monthly(previous["monthly"], changes, self.session_tz)
            self.table.commit(batch_id, parts)
        finally:
            changes.unpersist()


def _generation(spark: SparkSession, key: str, source: str, file_glob: str | None) -> str:
    """Key of the stream over the present files.

    The stream itself knows files by name only. If one that it has read was changed or
    removed, a new stream starts over the files as they are now.
    """
    reader = spark.read.schema(schemas.CITATIONS)
    files = file_versions((reader.option("pathGlobFilter", file_glob) if file_glob else reader).parquet(literal(source)))
    seen = VersionedTable(spark, "citation_stream_files", key)
    log = sorted(seen.log(), key=lambda r: int(r["version"]))
    known = json.loads(log[-1]["note"]) if log else {"generation": 0, "files": []}
    generation = known["generation"] + any(f not in files for f in known["files"])
    if not log or files != known["files"]:
        seen.mark_committed(len(log), json.dumps({"generation": generation, "files": files}))
    return f"{key}-{generation}"


def run_feed_stream(
    spark: SparkSession,
    source: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    key: str | None = None,
    edge_state: str = "table",
) -> CitationFeedState:
    """Process every feed file now available in the folder source; return the state.

    file_glob restricts the files read by name (for a folder holding other
    tables too). edge_state chooses how per-edge history is kept (see the
    module notes). The stream keeps its progress under the checkpoint folder,
    so running again only processes files that arrived since.
    """
    key = key or fingerprint("citation_feed", edge_state, source, file_glob)
    key = _generation(spark, key, source, file_glob)
    state = CitationFeedState(spark, f"{key}-{edge_state}", edge_state)
    reader = spark.readStream.schema(schemas.CITATIONS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        state.stream(reader.parquet(literal(source)))
        .writeStream.outputMode("update")
        .foreachBatch(state.apply_batch)
        .option("checkpointLocation", table_folder(spark, "citation_stream_progress", f"{key}-{edge_state}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def feed_source(spark: SparkSession, folder: str, name: str = "citations.parquet") -> tuple[str, str | None]:
    """(folder to watch, file name filter) for the feed table named name in folder.

    A table written by Spark is a folder of part files and is watched as it
    is; a single Parquet file is watched through its parent folder, filtered
    by its name.
    """
    path = f"{folder.rstrip('/')}/{name}"
    files = input_files(spark.read.schema(schemas.CITATIONS).parquet(literal(path)))
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + name)
    return (folder, name) if single else (path, None)


def citation_stream_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct citers and last recording time per cited paper, maintained from the feed stream."""
    source, glob = feed_source(spark, folder)
    return run_feed_stream(spark, source, file_glob=glob).part("in_degrees", IN_DEGREES)


def citation_stream_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """New distinct edges per UTC calendar month of first recording, from the feed stream."""
    source, glob = feed_source(spark, folder)
    return run_feed_stream(spark, source, file_glob=glob).part("monthly", MONTHLY)
