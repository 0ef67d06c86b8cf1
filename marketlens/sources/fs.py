"""File-system checks through Spark's Hadoop configuration, so they work for
any storage the cluster reads (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def absolute(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and every folder above it."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder tree. Callers pass only folders they created in the
    same run (stage folders named with a fresh id)."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
