"""File-system helpers: existence checks and fresh work folders.

Jobs that stage data (checkpoints, per-batch results, test inputs) put it in
the shared folder named by ``spark.checkpoint.dir``, which every executor can
reach. Only when a session has no such setting, as in a local test, is a
local folder chosen and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (any Hadoop file system URI) exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def refuse_existing(spark: SparkSession, *paths: str | None) -> None:
    """Raise before any work if a destination folder already exists."""
    for path in paths:
        if path is not None and path_exists(spark, path):
            raise FileExistsError(f"destination already exists: {path}")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder, sorted."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, choosing one if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="sparsely-checkpoints-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
