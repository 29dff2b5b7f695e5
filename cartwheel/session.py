"""Session settings and the shared storage folder.

Jobs that persist tables (cleaned inputs, feature snapshots, models, scores,
stream state) write below one shared folder. On a cluster that folder is the
one named by ``spark.checkpoint.dir``, which every executor can reach; it is
read from the running session and never replaced by a machine-local path.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed partitions at run time; timestamps carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "cartwheel", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: jobs must not fall back to a folder
    that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables that jobs write."""
    return "/".join([checkpoint_root(spark), "cartwheel", *parts])


def fresh_storage_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder (one per call)."""
    return storage_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so that any file system works."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The files of a table, one file or a folder of part files, each with a stamp that changes when it is written anew."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {f.getPath().getName(): f"{f.getLen()} {f.getModificationTime()}" for f in files}


def table_version(spark: SparkSession, path: str) -> str:
    """A name for the present content of a table: it changes when its files do."""
    known = sorted(f"{name} {stamp}" for name, stamp in table_files(spark, path).items())
    return hashlib.sha1("\n".join(known).encode()).hexdigest()[:12]


def at_once(*steps: Callable[[], T]) -> list[T]:
    """Run independent steps at the same time, so that small jobs share the cores; their results in order.

    Steps are threads of the driver program that start Spark jobs. The first error is raised once all have ended."""
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inherit(step)) for step in steps]]


def on_disk(rows: DataFrame) -> DataFrame:
    """The rows, computed now and kept on the executors' disks until ``unpersist``.

    Unlike a checkpoint they keep their partitioning, so that grouping or joining by the same keys moves no rows."""
    kept = rows.persist(StorageLevel.DISK_ONLY)
    kept.count()
    return kept


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local tools can open the path."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = [
    "RECOMMENDED_CONF",
    "build_session",
    "checkpoint_root",
    "storage_path",
    "fresh_storage_path",
    "path_exists",
    "table_files",
    "table_version",
    "at_once",
    "on_disk",
    "local_path",
]
