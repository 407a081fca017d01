"""Where jobs keep the tables they store and the stages they cut lineage at.

The root is the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``), so every executor can reach it. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="sift-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


#: Folders that this process has named, and so may remove.
_ours: set[str] = set()


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the storage root."""
    path = f"{storage_root(spark)}/sift/{name}-{uuid.uuid4().hex[:12]}"
    _ours.add(path)
    return path


def remove_location(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_location`` named in this process."""
    if path not in _ours:
        raise ValueError(f"{path} was not made by this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _ours.remove(path)
