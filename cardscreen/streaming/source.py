"""Streaming sources of payment messages.

Kafka gives the message coordinates and value directly. For files (Parquet
exports of a topic, or tests) the same five columns are read with the message
schema. Either way the stream has ``topic, kafka_partition, msg_offset,
msg_ts, value``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.schemas import MESSAGES
from cardscreen.sources.tables import table_path


def parse_topics(topics: str | Sequence[str]) -> list[str]:
    """Topic list from ``"a, b"`` or a sequence; spaces around names dropped."""
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t.strip() for t in items if t.strip()]


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Sequence[str],
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics; needs the Spark Kafka connector."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(parse_topics(topics)))
        .option("startingOffsets", "earliest")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )


def file_messages(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Message files (Parquet, message schema) read as a stream; each new file
    is picked up once."""
    reader = spark.readStream.schema(MESSAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``messages`` table of a data folder as a stream, whether it is one
    file or a folder of files."""
    path = table_path(data_dir, "messages")
    if os.path.isfile(path):
        return file_messages(spark, data_dir, os.path.basename(path), max_files_per_trigger)
    return file_messages(spark, path, None, max_files_per_trigger)


def subscribe(stream: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    """Keep records of the listed topics (exact, case-sensitive names)."""
    return stream.where(F.col("topic").isin(parse_topics(topics)))
