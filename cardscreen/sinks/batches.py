"""Outputs of a stream's micro-batches, readable however many there have been.

The rows of a micro-batch are one part, a folder ``part=<name>``. When all its files are in place,
a new list of parts is written under ``_lists``, which ends the write. Readers take the newest
list and open the folders it names, so nothing that a stopped batch left behind is read, and old
folders are never listed. A batch that runs again finds its list and writes nothing.

Each list but the first follows from the one before it: once the newest ``TOGETHER`` parts are of
one level, the next batch writes them together as one part of the next level. The number of parts
thus grows with the logarithm of the number of batches, and a row is rewritten as seldom. Parts
of ``LARGE`` bytes together stay apart, which bounds the work that one batch can meet. Nothing is
deleted: folders that no list names any more can be removed once their readers are done.

A folder belongs to one stream and its checkpoint, and batch ids never fall.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardscreen.sinks import storage

TOGETHER = 32
LARGE = 64 << 30
FILE = 256 << 20
BATCH = "batch_id"


class Part(NamedTuple):
    name: str
    level: int
    size: int


def numbered(root: str, batch_id: int) -> str:
    """A path for a batch's own small file: no folder on the way holds more than 1,000 entries."""
    digits = f"{batch_id:012d}"
    return "/".join([root, *(digits[i : i + 3] for i in range(0, 12, 3))])


def _newest(spark: SparkSession, folder: str, depth: int = 4) -> str | None:
    """The highest numbered file below ``folder``, as the digits of its path."""
    for name in reversed(storage.names(spark, folder)):
        rest = _newest(spark, f"{folder}/{name}", depth - 1) if depth > 1 else ""
        if rest is not None:
            return name + rest
    return None


def _listed(spark: SparkSession, folder: str) -> tuple[int, list[Part]]:
    """The last finished batch (-1: none) and the parts that hold the rows of all batches."""
    newest = _newest(spark, f"{folder}/_lists")
    if newest is None:
        return -1, []
    text = storage.read_text(spark, numbered(f"{folder}/_lists", int(newest)))
    return int(newest), [Part(*part) for part in json.loads(text)]


def _read(spark: SparkSession, folder: str, parts: Sequence[Part], schema: StructType | None = None) -> DataFrame:
    reader = spark.read.option("basePath", folder)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{folder}/part={part.name}" for part in parts]).drop("part")


def _write(df: DataFrame, folder: str, level: int, partition_by: Sequence[str]) -> list[Part]:
    """Write rows as one part; none if there are no rows to write."""
    name = f"p{uuid.uuid4().hex}"
    path = f"{folder}/part={name}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    size = storage.size(df.sparkSession, path)
    return [Part(name, level, size)] if size else []


def write_batch(
    df: DataFrame,
    folder: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Add the rows of a micro-batch, tagged with ``batch_id``. Returns False, and writes nothing,
    if they are there already. The rows are computed all the same, for the stream's state
    advances with them.

    ``combine`` is applied to rows of several batches when they are written together: partial
    counts can be added up there.
    """
    spark = df.sparkSession
    last, parts = _listed(spark, folder)
    if batch_id <= last:
        df.select(F.lit(None)).write.format("noop").mode("overwrite").save()
        return False
    tagged = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    while len(parts) >= TOGETHER:
        newest, size = parts[-TOGETHER:], sum(part.size for part in parts[-TOGETHER:])
        if len({part.level for part in newest}) > 1 or size >= LARGE:
            break
        rows = _read(spark, folder, newest, tagged.schema)
        if combine is not None:
            rows = combine(rows).withColumn(BATCH, F.lit(last).cast("long"))
        together = _write(rows.coalesce(1 + size // FILE), folder, newest[0].level + 1, partition_by)
        parts = parts[:-TOGETHER] + together
    parts += _write(tagged, folder, 0, partition_by)
    storage.write_text(spark, numbered(f"{folder}/_lists", batch_id), json.dumps(parts))
    return True


def read_batches(
    spark: SparkSession, folder: str, keep_batch_id: bool = False, empty: StructType | None = None
) -> DataFrame:
    """The rows of all finished micro-batches under ``folder``.

    If there are none yet, ``empty`` (a schema) gives an empty table instead of an error.
    """
    parts = _listed(spark, folder)[1]
    if not parts:
        if empty is None:
            raise FileNotFoundError(f"no rows of a finished batch under {folder}")
        return spark.createDataFrame([], empty)
    rows = _read(spark, folder, parts)
    return rows if keep_batch_id else rows.drop(BATCH)


def read_last_batch(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows that the last finished micro-batch added."""
    last, parts = _listed(spark, folder)
    tagged = StructType([*schema.fields, StructField(BATCH, LongType())])
    rows = _read(spark, folder, parts[-1:], tagged) if parts else spark.createDataFrame([], tagged)
    return rows.where(F.col(BATCH) == last).drop(BATCH)
