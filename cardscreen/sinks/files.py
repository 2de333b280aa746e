"""File and topic outputs.

The scored CSV is written as text lines built by :func:`scored_line`, so the
quoting is exactly that of the delimited export (a field is quoted only when
it holds a comma, a quote, CR or LF; spaces are kept). It is read back with
Spark's CSV reader in multi-line mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscreen.schemas import TRANSACTION_FIELDS
from cardscreen.sinks.encoders import scored_line

SCORED_CSV_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in TRANSACTION_FIELDS]
    + [T.StructField("score", T.IntegerType()), T.StructField("is_valid", T.BooleanType())]
)


def write_scored_csv(scored: DataFrame, path: str, mode: str = "append") -> None:
    """Append scored transactions (19 fields, score, is_valid) as CSV files.

    Each run adds new part files; files of earlier runs are not touched.
    """
    scored.select(scored_line().alias("value")).write.mode(mode).text(path)


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read scored CSV files back with the 21-column schema; empty fields come
    back as ''."""
    raw = (
        spark.read.schema(SCORED_CSV_SCHEMA)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("lineSep", "\n")  # else a file whose first line break is a CR inside a field fails
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(*[F.coalesce(F.col(f), F.lit("")).alias(f) for f in TRANSACTION_FIELDS], "score", "is_valid")


def write_topic(
    records: DataFrame,
    topic: str,
    bootstrap_servers: str,
    options: dict[str, str] | None = None,
) -> None:
    """Publish a ``value`` (and optional ``key``) column to a Kafka topic, each
    record acknowledged by all in-sync replicas (``acks=all``).

    Needs the Spark Kafka connector on the classpath.
    """
    writer = (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def write_records(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write a ``value`` column as Parquet, the file stand-in for a topic: a
    value with line breaks stays one record."""
    records.select("value").write.mode(mode).parquet(path)


def show_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Print the leading ``n`` rows to the console and return them as a
    DataFrame; the rows are computed once and never logged elsewhere."""
    head = df.sparkSession.createDataFrame(df.take(n), df.schema)
    head.show(n, truncate=False)
    return head
