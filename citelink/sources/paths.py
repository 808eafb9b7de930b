"""Paths as Spark reads and reports them."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame


def literal(path: str) -> str:
    """A path for Spark's readers that stands for itself, whatever characters it holds.

    Readers take [ ] { } * ? for patterns; writers take them as they are.
    """
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def input_files(df: DataFrame) -> list[str]:
    """The files behind a DataFrame as plain paths, where Spark reports percent-encoded addresses."""
    return [re.sub("^file:///", "file:/", unquote(path)) for path in df.inputFiles()]
