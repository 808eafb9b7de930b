"""Tables that follow a growing set of input files by merging only what is new.

A table holds one row per key and is split into parts by a hash of the key. New files are
reduced to one row per key first; then only the parts that hold these keys are merged and
written anew. The commit log says which version last wrote each part, and which files are
merged. A job stopped before its entry in the log leaves the table as it was, and a restart
does the same merge again.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.plans.store import VersionedTable, fingerprint
from citelink.sources.paths import literal

# A new table gets a part for this many bytes of its input, up to the given number of parts.
PART_BYTES = 8 << 20
MOST_PARTS = 1024


def _read_parts(table: VersionedTable, held: dict[str, int], schema) -> DataFrame:
    """The rows of some parts, each from the version that last wrote it."""
    paths = [literal(f"{table.path(version)}/part={part}") for part, version in held.items()]
    return table.spark.read.schema(schema).parquet(*paths) if paths else table.spark.createDataFrame([], schema)


def _write_parts(table: VersionedTable, version: int, rows: DataFrame, keys: list[str], parts: int) -> dict[str, int]:
    """Write rows as parts of a version; returns the parts that have rows."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    if parts > 1:
        # One or a few files per part, split by size.
        rows = rows.hint("rebalance", "part")
    rows.write.mode("overwrite").partitionBy("part").parquet(table.path(version))
    found = table.spark.read.schema(rows.schema).parquet(literal(table.path(version))).select("part").distinct()
    return {str(r["part"]): version for r in found.collect()}


def merge_new_files(
    spark: SparkSession,
    name: str,
    path: str,
    files: list[list],
    read: Callable[[SparkSession, str | list[str]], DataFrame],
    reduce: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    keys: list[str],
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Upsert the files of an input table that are not merged yet, and return the whole table.

    files are the present file versions of the input at path. reduce turns input rows into one
    row per key, and merge combines two such tables. If a merged file has changed or gone
    since, the table is built anew from the present files.
    """
    table = VersionedTable(spark, name, fingerprint("merged", path))
    log = sorted((int(r["version"]), r["note"]) for r in table.log())
    state = json.loads(log[-1][1]) if log else {"files": [], "held": {}}
    schema = reduce(read(spark, path)).schema
    if not log or files != state["files"]:
        version = log[-1][0] + 1 if log else 0
        known = state["files"]
        if not log or any(f not in files for f in known):
            parts = min(MOST_PARTS, 1 + sum(length for _, length, _ in files) // part_bytes)
            held = _write_parts(table, version, reduce(read(spark, path)), keys, parts)
        else:
            parts, held = state["parts"], state["held"]
            batch = table.write_part(version, "batch", reduce(read(spark, [f[0] for f in files if f not in known])))
            part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string")
            touched = {r[0] for r in batch.select(part).distinct().collect()}
            before = _read_parts(table, {p: v for p, v in held.items() if p in touched}, schema)
            held = held | _write_parts(table, version, merge(before, batch), keys, parts)
        state = {"files": files, "parts": parts, "held": held}
        table.mark_committed(version, json.dumps(state))
    return _read_parts(table, state["held"], schema)
