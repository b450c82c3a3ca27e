"""Folder handling on the cluster's file system (HDFS, object stores or local).

Metadata operations (exists, rename, markers) go through Hadoop's FileSystem
API of the running session, so they work on whatever file system a path names.
No data passes through the driver. Nothing here deletes a folder.
"""

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move folder ``src`` to ``dst``; ``dst`` must not exist."""
    fs, s = _jvm_path(spark, src)
    _, d = _jvm_path(spark, dst)
    if fs.exists(d):
        return False
    parent = d.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one left by an earlier attempt)."""
    fs, p = _jvm_path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; the session needs a shared folder for job output")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path (not yet created) under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/urbanstat/{purpose}-{uuid.uuid4().hex}"
