"""Where jobs keep what they write: a folder under the cluster's checkpoint directory."""

from __future__ import annotations

import hashlib
import os
import tempfile

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local session without it gets a
    fresh private folder, set as its checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="vigistar-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def input_stamp(spark: SparkSession, paths: list[str]) -> str:
    """Size and modification time of each input, read through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            parts.append(f"{p}:absent")
            continue
        summary = fs.getContentSummary(hp)
        status = fs.getFileStatus(hp)
        parts.append(f"{fs.makeQualified(hp).toString()}:{summary.getLength()}:"
                     f"{summary.getFileCount()}:{status.getModificationTime()}")
    return "|".join(parts)


def workspace(spark: SparkSession, purpose: str, inputs: list[str]) -> str:
    """A folder for one purpose over given inputs, stable across sessions and releases.

    Its name depends on the names of the inputs alone, so what was stored for
    a table's path is found again after the table got new rows.
    """
    digest = hashlib.sha1("\n".join([purpose, *inputs]).encode()).hexdigest()[:16]
    return f"{checkpoint_base(spark)}/vigistar/{purpose}-{digest}"


def scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint directory for one run."""
    return f"{checkpoint_base(spark)}/vigistar/runs/{purpose}-{os.getpid()}-{os.urandom(6).hex()}"


def claim_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder unless the new name is taken, and say whether that worked.

    One atomic step on file systems with atomic renames, so of several
    writers that want the same name exactly one gets it.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = hadoop.Path(target)
    path = path.getFileSystem(conf).makeQualified(path)
    files = hadoop.FileContext.getFileContext(path.toUri(), conf)
    files.mkdir(path.getParent(), hadoop.permission.FsPermission.getDirDefault(), True)
    keep_existing = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        files.rename(files.makeQualified(hadoop.Path(source)), path, keep_existing)
    except Py4JJavaError:
        if files.util().exists(path):
            return False
        raise
    return True
