"""Written tables under the session's checkpoint folder.

A table is written once per fingerprint of its inputs and parameters: the
data goes to <table>/data and, only after that job finishes, a one-row marker
to <table>/commit. A restarted job finds the marker and reads the finished
table instead of computing it again; a job stopped before the marker simply
overwrites the partial data. Reading the written table back also cuts the
lineage, so later stages and retries after a lost executor start from files
in shared storage instead of recomputing the whole plan.

Versioned tables hold one folder per version and a commit log; each version is
derived from the previous committed one, so a merge replayed after a failure
rewrites the same version with the same rows.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from citelink.config import storage_root
from citelink.sources.paths import input_files, literal

FORMAT_VERSION = "1"


def fingerprint(*parts) -> str:
    """Stable short hash of the given values (paths, file lists, parameters)."""
    text = json.dumps([FORMAT_VERSION, *parts], sort_keys=True, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def file_versions(df: DataFrame) -> list[list]:
    """Path, length and modification time of each file behind a DataFrame; no content is read."""
    return FileVersions(df).of(df)


class FileVersions:
    """Present versions of the files behind several DataFrames, found with one look at storage."""

    def __init__(self, *frames: DataFrame):
        files = sorted({path for df in frames for path in input_files(df)})
        self._found = {}
        if files:
            found = frames[0].sparkSession.read.format("binaryFile").load([literal(path) for path in files])
            self._found = {r["path"]: [r["length"], str(r["modificationTime"])] for r in found.drop("content").collect()}

    def of(self, df: DataFrame) -> list[list]:
        return sorted([path, *self._found[path]] for path in set(input_files(df)))


def input_fingerprint(*frames: DataFrame, params=None, versions: FileVersions | None = None) -> str:
    """Fingerprint of the present versions of the files behind some DataFrames, plus parameters."""
    versions = versions or FileVersions(*frames)
    return fingerprint([versions.of(df) for df in frames], params)


def table_folder(spark: SparkSession, name: str, key: str) -> str:
    return f"{storage_root(spark)}/citelink/{name}/{key}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("key string").json(literal(path))
        return True
    except AnalysisException:
        return False


def is_committed(spark: SparkSession, folder: str) -> bool:
    return _exists(spark, f"{folder}/commit")


def write_marker(spark: SparkSession, path: str, **fields) -> None:
    spark.createDataFrame([tuple(str(v) for v in fields.values())], ", ".join(f"{k} string" for k in fields)).coalesce(
        1
    ).write.mode("overwrite").json(path)


def write_table(spark: SparkSession, df, name: str, key: str, partitions: int | None = None) -> DataFrame:
    """Write a table once for (name, key) and return the written table.

    df is a DataFrame or a function returning one; a function is only called
    when the table still has to be written, which skips analysing its plan.
    """
    folder = table_folder(spark, name, key)
    if not is_committed(spark, folder):
        df = df() if callable(df) else df
        out = df if partitions is None else df.repartition(partitions)
        out.write.mode("overwrite").parquet(f"{folder}/data")
        write_marker(spark, f"{folder}/commit", key=key)
    return spark.read.parquet(literal(f"{folder}/data"))


class VersionedTable:
    """A table rewritten as numbered versions, with a commit log of finished ones."""

    def __init__(self, spark: SparkSession, name: str, key: str):
        self.spark = spark
        self.folder = table_folder(spark, name, key)

    def log(self) -> list:
        """Rows of the commit log (version and any notes), one per finished version."""
        log = f"{self.folder}/log"
        if not _exists(self.spark, log):
            return []
        return self.spark.read.schema("version string, note string").option("recursiveFileLookup", "true").json(literal(log)).collect()

    def committed_versions(self) -> list[int]:
        return sorted({int(r["version"]) for r in self.log()})

    def latest(self, before: int | None = None) -> int | None:
        versions = [v for v in self.committed_versions() if before is None or v < before]
        return versions[-1] if versions else None

    def path(self, version: int, part: str = "data") -> str:
        return f"{self.folder}/v{version:010d}/{part}"

    def read(self, version: int, part: str = "data") -> DataFrame:
        return self.spark.read.parquet(literal(self.path(version, part)))

    def write_part(self, version: int, part: str, df: DataFrame) -> DataFrame:
        """Write one part of a version that is not finished yet, and read it back."""
        df.write.mode("overwrite").parquet(self.path(version, part))
        return self.read(version, part)

    def mark_committed(self, version: int, note: str = "") -> None:
        write_marker(self.spark, f"{self.folder}/log/{version:010d}", version=version, note=note)

    def commit(self, version: int, parts: dict, note: str = "") -> None:
        """Write every named part of one version, then log the version as finished."""
        for part, df in parts.items():
            df.write.mode("overwrite").parquet(self.path(version, part))
        self.mark_committed(version, note)


def empty_like(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


