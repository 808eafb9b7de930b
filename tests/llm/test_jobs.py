"""Corpus jobs over small folders written here."""

import hashlib
import re
from collections import Counter

from citelink.llm import corpus_jobs
from citelink.llm.scratch import sample_per_class

FORMS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def test_document_secrets_equal_plain_matching(documents, scratch_dir):
    # Made-up credentials.
    texts = [
        None,
        "",
        "é😀 Password: hunter22 and token=abc",
        "AKIA" + "B7" * 10 + " AKIASHORT " + "0af9" * 8,
        "secret = '" + "ab12" * 7 + "'\napi_key=xyz.123",
        "plain words only " * 50,
    ]
    rows = list(enumerate(texts)) + [(5, texts[5])]
    docs = documents(rows)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_jobs.document_secrets(docs.sparkSession, scratch_dir).collect()
    assert len(found) == len(rows)
    for row in found:
        spans = []
        for place, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
            matches = re.finditer(pattern, texts[row["doc_id"]] or "")
            spans += [(m.start(), place, kind, m.end()) for m in matches if len(m.group(group)) >= least]
        listed = ",".join(f"{kind}:{start}:{stop}" for start, _, kind, stop in sorted(spans))
        counts = Counter(kind for _, _, kind, _ in spans)
        assert [row[f"n_{kind}"] for kind in FORMS] == [counts[kind] for kind in FORMS]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row["spans"].split(","))


def test_samples_are_bounded_distinct_and_stable(spark):
    rows = [(i, "large") for i in range(20_000)] + [(i, "small") for i in range(30)] * 2 + [(None, "large"), (1, None)]
    table = spark.createDataFrame(rows, "doc_id long, label string")
    first = sample_per_class(table, "label", 500).collect()
    assert Counter(r["label"] for r in first) == {"large": 500, "small": 30}
    assert len(set(first)) == len(first)
    assert set(first) == set(sample_per_class(table.repartition(7), "label", 500).collect())
