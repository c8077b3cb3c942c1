"""Session settings and the shared working folder.

Jobs that save models or write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``. On a local master with no such
setting a fresh temporary folder is used, so tests and laptops still work; on a
cluster the setting is required, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting for hot query strings) and UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tagwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tagwise-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


_RUN_ID = uuid.uuid4().hex[:12]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for this process's models and tables under the shared folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "tagwise-" + _RUN_ID, *parts])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table that several jobs read to the shared folder, and read it back."""
    path = work_path(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists in the file system that Spark takes for the path."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when the path is one file rather than a folder."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def content_tag(spark: SparkSession, *paths: str) -> str:
    """A short tag of files or folders that changes when they are written anew."""
    state = []
    for path in paths:
        hpath, fs = _hadoop_path(spark, path)
        summary = fs.getContentSummary(hpath)
        state.append((path, summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime()))
    return hashlib.sha1(repr(state).encode()).hexdigest()[:10]
