"""Delimited text readers: declared types, nulls versus empty strings, quarantine."""

from citelink.sources import delimited


def _write(path, text):
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_papers_text_quoting_and_quarantine(spark, scratch_dir):
    path = f"{scratch_dir}/papers.csv"
    # Made-up rows: quoted commas, doubled quotes, a line break, an empty string,
    # a null, a 33-bit id, and two lines with the wrong number of fields.
    _write(
        path,
        '1,2000,"A, ""quoted"" title",Ann,,""\n'
        '8589934593,,"two\nlines", Bob ,J,\tx \n'
        "3,1999,short,line\n"
        "4,1998,a,b,c,d,extra\n",
    )
    rows, bad = delimited.read_papers_text(spark, path)
    got = sorted(rows.collect())
    assert [tuple(r) for r in got] == [
        (1, 2000, 'A, "quoted" title', "Ann", None, ""),
        (8589934593, None, "two\nlines", " Bob ", "J", "\tx "),
    ]
    assert len(bad.collect()) == 2


def test_pairs_and_edges(spark, scratch_dir):
    _write(f"{scratch_dir}/pairs.txt", "1 2 1\n8589934593 3 0\n4 5\nx 1 1\n")
    rows, bad = delimited.read_labeled_pairs_text(spark, f"{scratch_dir}/pairs.txt")
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 2, 1.0), (8589934593, 3, 0.0)]
    assert len(bad.collect()) == 2
    _write(f"{scratch_dir}/edges.txt", "# comment\n# FromNodeId\tToNodeId\n1\t2\n3\t4\n")
    edges, bad = delimited.read_citation_edges_text(spark, f"{scratch_dir}/edges.txt")
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2, 1.0), (3, 4, 1.0)]
    assert len(bad.collect()) == 0
