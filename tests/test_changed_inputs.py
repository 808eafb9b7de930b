"""Stored tables follow their input files, and text input loses no line."""

from datetime import datetime

import pytest

from citelink.functions.authors import author_items
from citelink.functions.text import tokenize
from citelink.plans import graph_jobs
from citelink.sources import delimited
from citelink.streaming.citation_feed import citation_stream_in_degrees
from pyspark.sql import functions as F

DAY = datetime(2020, 1, 1)


def write_tables(spark, folder, papers, citations):
    """A few made-up papers and citations, in place of whatever the folder held."""
    rows = [(i, 2000, f"title {i}", "A. Ko", "J", "text", DAY) for i in range(papers)]
    schema = "paper_id long, year int, title string, authors string, journal string, abstract string, revised_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/papers.parquet")
    edges = [(i + 1, 0, DAY) for i in range(citations)]
    edges = spark.createDataFrame(edges, "citing_id long, cited_id long, recorded_at timestamp")
    edges.coalesce(1).write.mode("overwrite").parquet(f"{folder}/citations.parquet")
    for name, columns in (("labeled_pairs", "s_id long, t_id long, label int"), ("candidate_pairs", "s_id long, t_id long")):
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_replaced_inputs_are_read_again(spark, scratch_dir):
    for papers, citations in ((5, 3), (8, 6)):
        write_tables(spark, scratch_dir, papers, citations)
        for _ in range(2):
            assert graph_jobs.current_papers(spark, scratch_dir).count() == papers
            merged = graph_jobs.distinct_citations(spark, scratch_dir).agg(F.count("*"), F.sum("deliveries")).first()
            assert tuple(merged) == (citations, citations)
            degrees = citation_stream_in_degrees(spark, scratch_dir).collect()
            assert [row[1] for row in degrees] == [citations]


def test_folder_names_may_hold_spaces_and_patterns(spark, scratch_dir):
    folder = f"{scratch_dir}/a b [1] 50%"
    write_tables(spark, folder, 4, 3)
    assert graph_jobs.current_papers(spark, folder).count() == 4
    assert graph_jobs.distinct_citations(spark, folder).count() == 3
    assert [row[1] for row in citation_stream_in_degrees(spark, folder).collect()] == [3]


@pytest.mark.parametrize("line_break", ["\r", "\r\n", "\n"])
def test_paper_fields_keep_line_breaks(spark, scratch_dir, line_break):
    text = f'1,2000,"a{line_break}b",X,J,t\n2,2001,c,Y,J,t\n3,2002,d,Z,J,t\n'
    with open(f"{scratch_dir}/papers.csv", "w", newline="") as out:
        out.write(text)
    rows, _ = delimited.read_papers_text(spark, f"{scratch_dir}/papers.csv")
    assert [(r["paper_id"], r["title"]) for r in rows.orderBy("paper_id").collect()] == [(1, f"a{line_break}b"), (2, "c"), (3, "d")]


def test_every_pair_line_is_a_row_or_quarantined(spark, scratch_dir):
    lines = ["1 2 1", "1  0", "3 4 ", "5 ", "6 7 x", "8 9 0 1"]
    with open(f"{scratch_dir}/pairs.txt", "w") as out:
        out.write("\n".join(lines) + "\n")
    rows, quarantined = delimited.read_labeled_pairs_text(spark, f"{scratch_dir}/pairs.txt")
    assert [tuple(r) for r in rows.collect()] == [(1, 2, 1.0)]
    assert len(quarantined.collect()) == len(lines) - 1


@pytest.mark.parametrize(
    "split, value, expected",
    [
        (tokenize, "ΟΔΟΣ Σ", ["οδοσ", "σ"]),
        (tokenize, "a  ", ["a", " "]),
        (tokenize, "a \n", ["a"]),
        (author_items, "A,\n", ["A", "\n"]),
        (author_items, "A,,", ["A"]),
    ],
)
def test_line_terminators_and_final_letters(spark, split, value, expected):
    row = spark.createDataFrame([(value,)], "v string").select(split(F.col("v"))).first()
    assert row[0] == expected
