"""Lookup tables from CSV files: columns in table order, quotes doubled inside
quoted fields, with or without a header line. An empty field is NULL.

Fields may hold line breaks, so each file is read by one task: many files, not
large ones, let a cluster read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen.operators.ingest import FIELD_COUNT, Ingested
from cardscreen.schemas import TABLE_SCHEMAS
from cardscreen.sinks.encoders import csv_field

NOT_AN_INTEGER = "not_an_integer"
_RAW = "_raw_record"


def read_csv_table(spark: SparkSession, path: str, table: str, header: bool = False) -> Ingested:
    """One lookup table from the CSV files under ``path``.

    Records with another number of fields, or with an id that is no integer,
    go to the rejects with file, raw record and reason.
    """
    schema = TABLE_SCHEMAS[table]
    text = T.StructType([T.StructField(f, T.StringType()) for f in [*schema.names, _RAW]])
    rows = (
        spark.read.schema(text)
        .option("header", header)
        .option("columnNameOfCorruptRecord", _RAW)
        .option("columnPruning", False)  # else fields are not counted when few columns are asked for
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("emptyValue", "")
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("file_name"))
    )
    ids = [f.name for f in schema.fields if isinstance(f.dataType, T.LongType)]
    is_integer = F.lit(True)
    for name in ids:
        is_integer &= F.coalesce(F.col(name).rlike(r"^[+-]?[0-9]+\z") & F.col(name).try_cast("long").isNotNull(), F.lit(False))
    reason = F.when(F.col(_RAW).isNotNull(), F.lit(FIELD_COUNT)).when(~is_integer, F.lit(NOT_AN_INTEGER))
    checked = rows.withColumn("reason", reason)
    values = [F.when(F.col(f.name) != "", F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    as_read = F.concat_ws(",", *[csv_field(name) for name in schema.names])
    return Ingested(
        checked.where(F.col("reason").isNull()).select(*values),
        checked.where(F.col("reason").isNotNull()).select(
            "file_name", F.coalesce(_RAW, as_read).alias("value"), "reason"
        ),
    )
