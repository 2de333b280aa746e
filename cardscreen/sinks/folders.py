"""Tables written as whole versions, which never delete.

A rerun job writes a new folder ``version=<time>-<id>`` beside the old one instead of overwriting
it. When all files of a version are in place, one more row in the table ``<folder>-finished`` says
so. Readers take the newest finished version: what a job left unfinished when it died is never read.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.sinks import storage

_FINISHED = "number LONG, name STRING"


def _finish(spark: SparkSession, folder: str, number: int, name: str) -> None:
    row = spark.createDataFrame([(number, name)], _FINISHED).coalesce(1)
    row.write.mode("append").parquet(f"{folder}-finished")


def _finished(spark: SparkSession, folder: str) -> DataFrame | None:
    """The finished writes under ``folder``; None if there are none yet."""
    try:
        return spark.read.schema(_FINISHED).parquet(f"{folder}-finished")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def finished_versions(spark: SparkSession, root: str) -> list[str]:
    """Marks of the finished versions under ``root``: a cheap way to see that there is a new one."""
    return storage.names(spark, f"{root}-finished")


def _save(df: DataFrame, path: str, fmt: str, partition_by: Sequence[str]) -> None:
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write a whole new version of a table under ``root``; returns its folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    version = f"v{stamp}-{uuid.uuid4().hex}"
    path = f"{root}/version={version}"
    _save(df, path, fmt, partition_by)
    _finish(df.sparkSession, root, 0, version)
    return path


def read_latest_version(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest finished version of a table written by :func:`write_version`."""
    finished = _finished(spark, root)
    if finished is None:
        raise FileNotFoundError(f"no finished version under {root}")
    newest = finished.agg(F.max("name")).first()[0]
    return spark.read.format(fmt).load(f"{root}/version={newest}")
