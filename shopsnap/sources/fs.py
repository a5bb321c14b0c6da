"""Hadoop FileSystem calls for paths on any URI scheme (local, HDFS, s3a)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run (staging only)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority included)."""
    fsys, p = _fs_path(spark, path)
    return str(fsys.makeQualified(p).toString())


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False when it exists already."""
    fs, p = _fs_path(spark, path)
    return bool(fs.createNewFile(p))


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none when it does not exist."""
    fs, p = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()
