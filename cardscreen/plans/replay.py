"""Jobs over load-test replay files (comma lines with a header per file)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.operators import ingest as I
from cardscreen.operators import scoring as S
from cardscreen.schemas import PAYMENTS_TOPIC
from cardscreen.session import work_dir
from cardscreen.sinks import encoders as E
from cardscreen.sinks.encoders import csv_field
from cardscreen.sinks.folders import write_version
from cardscreen.sources import text as TX
from cardscreen.sources.tables import read_table

LINE_KEY = ["file_name", "line_no"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replay_lines")


def scan_delimited_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split at commas, fields exposed by position."""
    return TX.split_lines(_lines(spark, data_dir), keep=LINE_KEY)


def scan_skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line except line 1 of its file."""
    return TX.skip_header(_lines(spark, data_dir))


def ingest_delimited(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Replay lines of 19 or 12 fields as transactions.

    They are written to ``<output>/accepted``, and lines of any other shape to
    ``<output>/rejects`` with file, line number, raw line and reason, each as a
    new version beside earlier runs. Returns the accepted side read back.
    """
    out = output or work_dir(spark, "replay_ingest")
    parsed = I.ingest_delimited(_lines(spark, data_dir))
    write_version(parsed.rejects, f"{out}/rejects")
    path = write_version(parsed.accepted, f"{out}/accepted")
    return spark.read.schema(parsed.accepted.schema).parquet(path)


def score_replay_file(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date | str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score replay-file transactions; quarantine bad lines; write both.

    Scored rows go to ``<output>/scored`` as CSV (file, line, score, verdict,
    failed check) and rejected lines to ``<output>/rejects`` as Parquet, each
    as a new version beside earlier runs. Returns the scored CSV read back.
    """
    out = output or work_dir(spark, "replay_scores")
    parsed = I.ingest_delimited(_lines(spark, data_dir))
    scored = S.score_transactions(parsed.accepted, as_of).select(*LINE_KEY, "score", "is_valid", "fail_reason")
    lines = scored.select(
        F.concat_ws(
            ",",
            csv_field("file_name"),
            F.col("line_no").cast("string"),
            F.col("score").cast("string"),
            F.col("is_valid").cast("string"),
            F.coalesce(F.col("fail_reason"), F.lit("")),
        ).alias("value")
    )
    scored_path = write_version(lines, f"{out}/scored", fmt="text")
    write_version(parsed.rejects, f"{out}/rejects")
    return (
        spark.read.schema("file_name STRING, line_no BIGINT, score INT, is_valid BOOLEAN, fail_reason STRING")
        .option("quote", '"')
        .option("escape", '"')
        .csv(scored_path)
    )


def scan_csv_infer(spark: SparkSession, data_dir: str, delimiter: str = ",") -> DataFrame:
    """Exploration scan: write the replay lines back out as one CSV file per
    replay file, then read them with header and inferred column types.

    Returns the inferred table; the replay file name comes back as the
    partition column ``file_name``.
    """
    folder = work_dir(spark, "replay_csv")
    TX.write_files(_lines(spark, data_dir), folder)
    return TX.read_csv_infer(spark, folder, delimiter)


def replay_load_test(
    spark: SparkSession, replay_dir: str, as_of: _dt.date | str | None = None, output: str | None = None
) -> DataFrame:
    """Publish the lines of replay files as payment messages, score what
    arrives and account for every line of each file.

    Files of one folder are read from disk. Under ``output`` (default: a fresh
    folder under the shared checkpoint folder), ``topic`` stands in for the
    payments topic, each message with the file and line it came from, and
    ``rejects`` holds the lines of any other shape with the reason.
    """
    out = output or work_dir(spark, "replay_load_test")
    lines = TX.read_lines(spark, replay_dir)
    lines = spark.read.schema(lines.schema).parquet(write_version(lines, f"{out}/lines"))
    parsed = I.ingest_delimited(lines)
    rejects = spark.read.schema(parsed.rejects.schema).parquet(write_version(parsed.rejects, f"{out}/rejects"))
    messages = E.publish_json(parsed.accepted, keep=LINE_KEY).select(
        F.lit(PAYMENTS_TOPIC).alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        *LINE_KEY,
        "value",
    )
    topic = spark.read.schema(messages.schema).parquet(write_version(messages, f"{out}/topic"))
    arrived = I.ingest_json(topic, dedup=False, carry=LINE_KEY).accepted
    verdicts = S.score_transactions(arrived, as_of).groupBy("file_name").agg(
        F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("invalid")
    )
    counts = {"lines": lines, "rejected": rejects, "sent": topic}
    account = verdicts
    for name, rows in counts.items():
        account = account.join(rows.groupBy("file_name").agg(F.count(F.lit(1)).alias(name)), "file_name", "full")
    account = account.na.fill(0)
    blank = F.col("lines") - 1 - F.col("rejected") - F.col("sent")
    return account.select("file_name", "lines", blank.alias("blank"), "rejected", "sent", "valid", "invalid")
