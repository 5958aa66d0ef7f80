"""Small helpers over the job output folders: completeness markers and
listing, through Hadoop's file system API so they work on any shared store
(HDFS, object stores, local disks) that the session can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created itself in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
