"""Python steps on the executors: this package for their workers, and rows with any column names."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

import citelink

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors, once per Spark application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = os.path.dirname(os.path.abspath(citelink.__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="citelink-package-"), "citelink")
        context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(root), "citelink"))
        _shipped.add(context.applicationId)


def map_rows(rows: DataFrame, run, schema: StructType) -> DataFrame:
    """rows.mapInArrow(run, schema) for columns of any name; Spark's own takes a dot for a nested field."""
    if not any("." in name for name in rows.columns):
        return rows.mapInArrow(run, schema)
    names = rows.columns
    plain = StructType([StructField(f"c{i}", field.dataType) for i, field in enumerate(schema)])

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batch.rename_columns(names) for batch in batches):
            yield batch.rename_columns(plain.names)

    return rows.toDF(*[f"c{i}" for i in range(len(names))]).mapInArrow(renamed, plain).toDF(*schema.names)
