"""New files are merged into the parts of a table that hold their keys, on rows made up here."""

import os
import random

import pytest

from citelink import schemas
from citelink.operators import papers
from citelink.plans import merged
from citelink.plans.store import VersionedTable, file_versions
from citelink.sources.tables import read_papers


def deliver(spark, path, rows):
    """Add a file of (paper_id, day of revision) versions."""
    frame = spark.createDataFrame(rows, "paper_id long, day int").selectExpr(
        "paper_id", "2000 + day AS year", "concat('title ', day) AS title", "'A. Ko' AS authors", "'J' AS journal",
        "CASE WHEN day % 2 = 0 THEN repeat('text ', 20) END AS abstract", "timestamp_seconds(day * 86400) AS revised_at",
    )
    frame.select(*schemas.PAPERS.fieldNames()).coalesce(1).write.mode("append").parquet(path)


def current(spark, path):
    files = file_versions(read_papers(spark, path))
    rows = merged.merge_new_files(
        spark, "merge_test", path, files, read=read_papers, reduce=papers.latest_versions, merge=papers.upsert_papers, keys=["paper_id"], part_bytes=2000
    )
    return {r["paper_id"]: (r["year"], r["title"]) for r in rows.collect()}


def written_bytes(folder):
    return sum(os.path.getsize(os.path.join(where, name)) for where, _, names in os.walk(folder.removeprefix("file:")) for name in names)


def test_small_delivery_writes_few_parts(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "papers.parquet")
    rng = random.Random(6)
    rows = [(rng.randrange(4000), rng.randrange(9)) for _ in range(6000)]
    latest = {}

    def expect(more):
        for paper, day in more:
            latest[paper] = max(day, latest.get(paper, 0))
        return {paper: (2000 + day, f"title {day}") for paper, day in latest.items()}

    deliver(spark, path, rows)
    assert current(spark, path) == expect(rows)
    table = VersionedTable(spark, "merge_test", merged.fingerprint("merged", path))
    assert len(os.listdir(table.path(0))) > 8

    update = [(rows[0][0], 10), (5000, 3), (rows[1][0], 0)]
    deliver(spark, path, update)
    # A run that stops just before it logs the new version changes nothing.
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "mark_committed", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            current(spark, path)
    assert table.committed_versions() == [0]
    assert current(spark, path) == expect(update)
    assert written_bytes(table.path(1)) + written_bytes(table.path(1, "batch")) < written_bytes(table.path(0)) / 2
    assert current(spark, path) == expect([]) and table.committed_versions() == [0, 1]


def test_input_without_rows_gets_its_first_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "papers.parquet")
    deliver(spark, path, [])
    assert current(spark, path) == {}
    deliver(spark, path, [(1, 2), (1, 3)])
    assert current(spark, path) == {1: (2003, "title 3")}
