"""Session settings and the shared folder that holds written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins from
# runtime sizes (broadcast when a shuffle side turns out small, split skewed
# partitions), and UTC keeps month boundaries of the citation feed stable.
# The RocksDB state store keeps the feed stream's per-edge state on local disk
# with changelog checkpoints, instead of in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName("citelink")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Folder for written tables and stream progress: the session's checkpoint folder.

    On a cluster this must be shared storage named by ``spark.checkpoint.dir``.
    Only a local-mode session without that setting gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    # The configured folder is stable across applications, so a restarted job
    # finds the tables an earlier run finished; getCheckpointDir() adds a
    # per-application suffix and is only the fallback.
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="citelink-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")
