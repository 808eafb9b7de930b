"""Abstract tokens and their hash buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citelink.functions.arrays import with_value

# The six ASCII white-space characters that separate tokens: space, tab,
# newline, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\u000B\f\r"

DEFAULT_NUM_FEATURES = 20000


def tokenize(text: Column) -> Column:
    """Lower-case and cut at every single white-space character.

    Null counts as ''. Leading and repeated white space give empty tokens, which
    are kept; empty tokens at the end are removed. So '' gives [''], white space
    only gives [] and ' a  b.' gives ['', 'a', '', 'b.'].
    """
    # lower() turns a capital sigma at the end of a word into another letter than elsewhere.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u03a3"), F.lit("\u03c3")))
    # Cutting at one fixed character takes half the time of cutting at a pattern.
    for other in WHITESPACE[1:]:
        lowered = F.replace(lowered, F.lit(other), F.lit(" "))

    def cut(low: Column) -> Column:
        return with_value(F.rtrim(low), lambda stripped: F.when(
            (stripped == "") & (low != ""), F.array().cast("array<string>")
        ).otherwise(F.split(stripped, " ", -1)))

    return with_value(lowered, cut)


def token_bucket(token: Column, num_features: int = DEFAULT_NUM_FEATURES) -> Column:
    """Hash bucket of a token: Murmur3 (seed 42) of its UTF-8 bytes, modulo num_features.

    Spark's hash() mixes each trailing byte as a block of its own, which gives
    the same buckets as the classic hashing term-frequency transformer.
    """
    return F.pmod(F.hash(token), F.lit(num_features)).cast("int")
