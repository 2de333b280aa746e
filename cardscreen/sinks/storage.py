"""Small files on the cluster's storage, through Hadoop's file system interface, so that the same
calls work on HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def names(spark: SparkSession, folder: str) -> list[str]:
    """What lies in a folder, in ascending order, without hidden and temporary files; nothing if
    there is no such folder."""
    system, where = _open(spark, folder)
    if not system.exists(where):
        return []
    found = (entry.getPath().getName() for entry in system.listStatus(where))
    return sorted(name for name in found if name[0] not in "._")


def size(spark: SparkSession, folder: str) -> int:
    """Bytes in a folder and all below it."""
    system, where = _open(spark, folder)
    return system.getContentSummary(where).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A file's text; None if there is no such file."""
    system, where = _open(spark, path)
    if not system.exists(where):
        return None
    stream = system.open(where)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file whole: it appears under its name only when all of it is there."""
    system, where = _open(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(where.getParent(), f"_{uuid.uuid4().hex}")
    stream = system.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not system.rename(draft, where):
        raise FileExistsError(path)
