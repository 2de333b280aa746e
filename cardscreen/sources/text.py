"""Text and delimited-file scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def split_lines(lines: DataFrame, keep: Sequence[str] = (), column: str = "value") -> DataFrame:
    """Each line split at every comma, keeping empty and trailing fields and
    recognising no quotes; ``fields[i]`` is field i (NULL past the end)."""
    fields = F.split(F.coalesce(F.col(column), F.lit("")), ",", -1)
    return lines.select(*keep, fields.alias("fields"), F.size(fields).alias("n_fields"))


def skip_header(lines: DataFrame) -> DataFrame:
    """Every line except line 1 of its file, whatever line 1 holds."""
    return lines.where(F.col("line_no") != 1).select("file_name", "line_no", "value")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (file_name, line_no, value) rows, numbered from 1 within
    each file. Only a line feed ends a line.

    Files may be split over tasks: lines are numbered within each split, and
    the line counts of the splits before it are added. Files in folders named
    ``file_name=<name>`` (see :func:`write_files`) carry that name.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_order"),
        "value",
    )
    splits = lines.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_path", "_start").orderBy("_order"))
    return (
        lines.withColumn("_within", within)
        .join(splits, ["_path", "_start"])
        .select(_file_name("_path").alias("file_name"), (F.col("_before") + F.col("_within")).alias("line_no"), "value")
    )


def _file_name(path: str) -> Column:
    """The name in a ``file_name=<name>`` folder, else the file's own name."""
    folder = F.regexp_extract(path, "/file_name=([^/]*)/[^/]*$", 1)
    own = F.url_decode(F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B")))
    # A folder name is escaped twice: as a partition value and as part of a path.
    plus_kept = F.replace(folder, F.lit("+"), F.lit("%252B"))
    return F.when(folder != "", F.url_decode(F.url_decode(plus_kept))).otherwise(own)


def write_files(lines: DataFrame, folder: str) -> None:
    """Write (file_name, line_no, value) rows as text files, one folder per
    file name, lines in line order.

    Rows are clustered by file name so each file's lines are written by one
    task, sorted by line number.
    """
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "value")
        .write.mode("errorifexists")
        .partitionBy("file_name")
        .text(folder)
    )


def read_csv_infer(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read CSV files with a header line, a chosen delimiter and inferred
    column types (an extra pass over the data infers the types).

    A line with another number of fields than the header is kept whole in
    ``raw_line``, which is NULL for all others.
    """
    inferred = spark.read.csv(path, header=True, sep=delimiter, inferSchema=True)
    schema = inferred.schema.add("raw_line", "string")
    reader = spark.read.schema(schema).option("columnNameOfCorruptRecord", "raw_line").option("columnPruning", False)
    return reader.csv(path, header=True, sep=delimiter)
