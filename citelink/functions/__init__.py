"""Column expressions: author lists, tokens, hash buckets and bag overlap.

All are built from pyspark.sql.functions, so they run in the JVM and stay
inside whole-stage code generation where Spark allows it.
"""

from citelink.functions.arrays import bag_overlap, distinct_size, value_counts
from citelink.functions.authors import author_items, trimmed_author_items
from citelink.functions.text import token_bucket, tokenize

__all__ = [
    "author_items",
    "bag_overlap",
    "distinct_size",
    "token_bucket",
    "tokenize",
    "trimmed_author_items",
    "value_counts",
]
