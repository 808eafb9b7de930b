"""The feed stream gives the same totals however rows are split into batches."""

import os

import pytest

from pyspark.sql import functions as F

from citelink import schemas
from citelink.plans.reference_sql import reference_sql
from citelink.streaming import citation_feed
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


def _split_feed(spark, folder, out, parts):
    # Rows are spread over several files in a shuffled order, so late rows and
    # re-sent copies land in different batches.
    feed = spark.read.parquet(f"{folder}/citations.parquet")
    feed = feed.withColumn("part", F.abs(F.hash("citing_id", "cited_id", "recorded_at")) % parts)
    for p in range(parts):
        feed.filter(F.col("part") == p).drop("part").coalesce(1).write.mode("overwrite").parquet(f"{out}/batch={p:03d}")
    return [f"{out}/batch={p:03d}" for p in range(parts)]


@pytest.mark.parametrize("edge_state", citation_feed.EDGE_STATES)
def test_batches_do_not_change_the_result(spark, scratch_dir, edge_state):
    folder = os.path.join(data_dir(), "sf0.01")
    src = os.path.join(scratch_dir, "feed")
    _split_feed(spark, folder, src, 4)
    state = citation_feed.run_feed_stream(spark, src, max_files_per_trigger=1, key="split-test", edge_state=edge_state)
    assert len(state.table.committed_versions()) == 4
    for name, part, schema in [
        ("citation_stream_in_degrees", "in_degrees", citation_feed.IN_DEGREES),
        ("citation_stream_monthly_counts", "monthly", citation_feed.MONTHLY),
    ]:
        expected = duckdb_rows(folder, reference_sql(name))
        assert_same_rows(state.part(part, schema).collect(), expected, name)


@pytest.mark.parametrize("edge_state", citation_feed.EDGE_STATES)
def test_restart_processes_only_new_files(spark, scratch_dir, edge_state):
    folder = os.path.join(data_dir(), "sf0.01")
    staged = os.path.join(scratch_dir, "staged")
    parts = _split_feed(spark, folder, staged, 3)
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    os.rename(parts[0], os.path.join(live, os.path.basename(parts[0])))
    citation_feed.run_feed_stream(spark, live, key="restart-test", edge_state=edge_state)
    for p in parts[1:]:
        os.rename(p, os.path.join(live, os.path.basename(p)))
    state = citation_feed.run_feed_stream(spark, live, key="restart-test", edge_state=edge_state)
    again = citation_feed.run_feed_stream(spark, live, key="restart-test", edge_state=edge_state)
    assert again.table.committed_versions() == state.table.committed_versions()
    expected = duckdb_rows(folder, reference_sql("citation_stream_in_degrees"))
    assert_same_rows(state.part("in_degrees", citation_feed.IN_DEGREES).collect(), expected, "after restart")


@pytest.mark.parametrize("edge_state", citation_feed.EDGE_STATES)
def test_replayed_batch_is_skipped(spark, scratch_dir, edge_state):
    folder = os.path.join(data_dir(), "sf0.001")
    feed = spark.read.schema(schemas.CITATIONS).parquet(f"{folder}/citations.parquet")
    if edge_state == "table":
        batch = feed
    else:
        # The change rows a first batch holding the whole feed emits: every edge new.
        batch = feed.groupBy("citing_id", "cited_id").agg(
            F.lit(False).alias("seen"),
            F.lit(None).cast("long").alias("old_first_us"),
            F.min(F.unix_micros("recorded_at")).alias("batch_first_us"),
            F.max(F.unix_micros("recorded_at")).alias("batch_last_us"),
        )
    state = citation_feed.CitationFeedState(spark, f"replay-test-{edge_state}", edge_state)
    state.apply_batch(batch, 0)
    state.apply_batch(batch, 0)
    expected = duckdb_rows(folder, reference_sql("citation_stream_in_degrees"))
    assert_same_rows(state.part("in_degrees", citation_feed.IN_DEGREES).collect(), expected, "replayed batch")


@pytest.mark.parametrize("edge_state", citation_feed.EDGE_STATES)
def test_edge_state_folds_late_and_repeated_rows(spark, scratch_dir, edge_state):
    from datetime import datetime

    src = os.path.join(scratch_dir, "feed")
    schema = "citing_id long, cited_id long, recorded_at timestamp"
    batches = [
        [(1, 2, datetime(2001, 5, 3)), (1, 2, datetime(2001, 5, 3)), (3, 3, datetime(2001, 6, 1))],
        # A late row moves edge (1, 2) to April; a repeat of (3, 3) changes nothing.
        [(1, 2, datetime(2001, 4, 30, 23, 59)), (3, 3, datetime(2001, 7, 1)), (4, 2, datetime(2001, 5, 9))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/batch={i}")
    state = citation_feed.run_feed_stream(spark, src, max_files_per_trigger=1, key="fold-test", edge_state=edge_state)
    assert state.table.committed_versions() == [0, 1]
    monthly = {(r["month_start"].year, r["month_start"].month): r["new_edges"] for r in state.part("monthly", citation_feed.MONTHLY).collect()}
    assert monthly == {(2001, 4): 1, (2001, 5): 1, (2001, 6): 1}
    degrees = {r["cited_id"]: (r["citers"], r["last_recorded_at"]) for r in state.part("in_degrees", citation_feed.IN_DEGREES).collect()}
    assert degrees == {2: (2, datetime(2001, 5, 9)), 3: (1, datetime(2001, 7, 1))}
