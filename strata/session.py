"""Session helpers: recommended settings and a shared work folder for jobs.

Jobs that must cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir`` (which a cluster points at shared storage).  Only when the
session has none, as in local tests, a fresh private folder is created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on.  Adaptive execution coalesces small shuffle
#: partitions, splits skewed join partitions and turns joins whose measured side is
#: small into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON documents may repeat a key; the last occurrence wins, as in JSONB.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state (deduplication keys, daily aggregates) grows with the data;
    # RocksDB keeps it off the JVM heap and commits changelogs instead of snapshots.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of the state, for the metrics only, looks each key up again when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def build_local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A local session for development and tests (UI off, adaptive execution on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.  Only
    a local-mode session without either gets a new private temporary folder; on a
    cluster a missing setting is an error, since executors cannot share a folder
    that exists on one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; jobs cut lineage and "
            "write intermediate tables there"
        )
    local = tempfile.mkdtemp(prefix="strata-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return _join(root, f"runs/{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, rel: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + rel
    return os.path.join(root, rel)


def _hadoop_path(spark: SparkSession, path: str):
    """The Hadoop ``Path`` of ``path`` and the file system that serves it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def fs_path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.isDirectory(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Full paths of what lies directly in ``path``."""
    hpath, fs = _hadoop_path(spark, path)
    return [str(status.getPath()) for status in fs.listStatus(hpath)]


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has written itself."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def materialize(df):
    """Reliable checkpoint of ``df`` into the session's shared checkpoint folder.

    Cuts the lineage (recomputation after executor loss starts from the written
    copy) and evaluates ``df`` once for several consumers.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents) if missing; an existing folder is left as it is."""
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath)
    return path


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` with the Hadoop file system (atomic on HDFS)."""
    src, fs = _hadoop_path(spark, source)
    dst, _ = _hadoop_path(spark, target)
    return bool(fs.rename(src, dst))
