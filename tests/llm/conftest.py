import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a small documents table from (doc_id, text) pairs."""

    def build(rows):
        return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], DOCUMENTS)

    return build
