"""Small file-system questions the jobs need answered before they plan:
does a table folder exist, and which version folders are completely written.

They go through Hadoop's FileSystem, so they work on any store Spark reads
(local disk, HDFS, object stores).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` committed (left ``_SUCCESS``)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one visible file below it."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it is missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path``; empty when it is missing."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears at once and whole; an existing one is an error."""
    fs, hpath = _fs_and_path(spark, path)
    _, draft = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        fs.delete(draft, False)
        raise FileExistsError(f"{path} was written by another run; try again")


def move_file(spark: SparkSession, path: str, target: str, modified_ms: int) -> None:
    """Move a file that the caller has written to ``target``, where it appears whole and with that time."""
    fs, hpath = _fs_and_path(spark, path)
    _, htarget = _fs_and_path(spark, target)
    fs.mkdirs(htarget.getParent())
    fs.setTimes(hpath, modified_ms, -1)
    if fs.exists(htarget) or not fs.rename(hpath, htarget):
        raise FileExistsError(f"cannot move {path} to {target}")


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Make the finished folder ``draft`` appear at ``path``, where nothing may be yet."""
    fs, hdraft = _fs_and_path(spark, draft)
    _, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath) or not fs.rename(hdraft, hpath):
        raise FileExistsError(f"{path} exists already; the new table is complete at {draft}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Make sure that a folder is there, so that a stream can start before its first file."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)
