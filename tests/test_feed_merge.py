"""The feed edge table is upserted with new files only."""

import os

import pytest

from pyspark.sql import functions as F

from citelink.plans.graph_jobs import merge_feed_files
from citelink.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


def test_new_files_are_merged_once(spark, scratch_dir):
    folder = os.path.join(data_dir(), "sf0.01")
    feed = spark.read.parquet(f"{folder}/citations.parquet").withColumn("part", F.abs(F.hash("citing_id", "recorded_at")) % 3)
    path = os.path.join(scratch_dir, "feed")
    feed.filter("part < 2").drop("part").write.parquet(path)
    first = merge_feed_files(spark, path).count()
    feed.filter("part = 2").drop("part").write.mode("append").parquet(path)
    merged = merge_feed_files(spark, path).collect()
    again = merge_feed_files(spark, path).collect()
    expected = duckdb_rows(folder, reference_sql("distinct_citations"))
    assert first <= len(merged)
    assert_same_rows(merged, expected, "after the second delivery")
    assert_same_rows(again, expected, "after a rerun")


def test_feed_delay_bands_on_built_rows(spark):
    from datetime import datetime, timedelta

    from citelink.operators.citations import feed_delay_report

    t0 = datetime(2001, 3, 4, 5, 6, 7)
    rows = [
        (1, 2, t0), (1, 2, t0),                      # an exact copy of the first recording
        (1, 2, t0 + timedelta(hours=23)),            # within a day
        (1, 2, t0 + timedelta(days=1)),              # exactly one day: within a week
        (3, 3, t0 + timedelta(days=40)),             # a loop, first row of its edge
        (3, 3, t0 + timedelta(days=40 + 365)),       # exactly a year later
        (4, 1, None),                                # no recording time
        (5, 1, t0), (5, 1, None),                    # a missing time next to a known one
    ]
    feed = spark.createDataFrame(rows, "citing_id long, cited_id long, recorded_at timestamp")
    got = {r["delay_band"]: (r["band_order"], r["rows"], r["edges"], r["max_delay_days"]) for r in feed_delay_report(feed).collect()}
    assert got == {
        "first": (0, 4, 3, 0.0),
        "within_day": (1, 1, 1, pytest.approx(23 / 24)),
        "within_week": (2, 1, 1, 1.0),
        "within_month": (3, 0, 0, None),
        "within_year": (4, 0, 0, None),
        "later": (5, 1, 1, 365.0),
        "unknown": (6, 2, 2, None),
    }
