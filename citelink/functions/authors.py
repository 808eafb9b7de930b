"""Author lists cut from one comma-joined string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def author_items(authors: Column) -> Column:
    """Cut at every comma, keeping empty and untrimmed items except trailing empty ones.

    'A. Ko,B. Li,' gives two items, ',,' gives none, '' gives one empty item and
    'A. Ko, B. Li' gives 'A. Ko' and ' B. Li'. Null stays null.
    """
    stripped = F.regexp_replace(authors, r",+\z", "")
    return (
        F.when(authors.isNull(), F.lit(None).cast("array<string>"))
        .when((stripped == "") & (authors != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def trimmed_author_items(authors: Column) -> Column:
    """Cut at every comma, strip white space around each name and drop empty names."""
    items = F.transform(F.split(authors, ",", -1), lambda x: F.regexp_replace(x, r"^\s+|\s+\z", ""))
    return F.when(authors.isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.filter(items, lambda x: x != "")
    )
