"""Small filesystem helpers over Hadoop's FileSystem API (works for any cluster store)."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def location_key(spark: SparkSession, path: str) -> str:
    """A digest that names a table: its location and its oldest file.

    Stable while new files land in it; a table written anew at the same place gets another.
    """
    fs, p = _fs_and_path(spark, path)
    files = [s for s in (fs.listStatus(p) if fs.exists(p) else []) if s.isFile()]
    shown = [(s.getModificationTime(), s.getPath().getName(), s.getLen()) for s in files
             if s.getPath().getName()[0] not in "._"]
    text = f"{fs.makeQualified(p).toString()}|{min(shown, default='')}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def modified(spark: SparkSession, path: str) -> int:
    fs, p = _fs_and_path(spark, path)
    return fs.getFileStatus(p).getModificationTime()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with its files; only for folders that this run has made."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
