"""Jobs that encode, write, publish or show scored transactions, and the
exploration views over parsed transactions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from cardscreen.operators import explore as X
from cardscreen.operators import ingest as I
from cardscreen.operators import scoring as S
from cardscreen.operators.cleaning import normalize_phones
from cardscreen.schemas import MESSAGE_KEY, TRANSACTION_FIELDS
from cardscreen.session import work_dir
from cardscreen.sinks import encoders as E
from cardscreen.sinks import files as FS
from cardscreen.sources.tables import read_table

KEY = list(MESSAGE_KEY)


def scored_messages(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """What the live scorer appends: coordinates, the 19 fields (phone without
    dashes), score, verdict and failed check, one row per accepted record."""
    txns = I.ingest_json(read_table(spark, data_dir, "messages")).accepted
    return S.score_transactions(normalize_phones(txns), as_of).select(
        *KEY, *TRANSACTION_FIELDS, "score", "is_valid", "fail_reason"
    )


def export_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed transaction as one comma line, quoted where needed."""
    return E.export_delimited(I.ingest_json(read_table(spark, data_dir, "messages")).accepted, keep=KEY)


def publish_json(
    spark: SparkSession,
    data_dir: str,
    bootstrap_servers: str | None = None,
    topic: str = "payments",
    output: str | None = None,
) -> DataFrame:
    """Encode each parsed transaction as an unkeyed JSON payment message and
    publish it: to the Kafka topic when ``bootstrap_servers`` is given (the
    value column only), otherwise appended to a folder standing in for the
    topic (with the source coordinates). Returns the messages."""
    messages = E.publish_json(I.ingest_json(read_table(spark, data_dir, "messages")).accepted, keep=KEY)
    if bootstrap_servers:
        FS.write_topic(messages.select("value"), topic, bootstrap_servers)
        return messages
    path = output or work_dir(spark, "published_json")
    messages.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def sink_scored_csv(
    spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, output: str | None = None
) -> DataFrame:
    """Append every scored transaction to CSV files and read them back.

    ``output`` defaults to a fresh folder under the shared checkpoint folder;
    an existing folder gets new files beside the old ones.
    """
    path = output or work_dir(spark, "scored_csv")
    FS.write_scored_csv(scored_messages(spark, data_dir, as_of), path, mode="append")
    return FS.read_scored_csv(spark, path)


def sink_topic_rows(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date | str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "payments_scored",
    output: str | None = None,
) -> DataFrame:
    """Publish every scored row as ``[v1,...,v21]`` text.

    With ``bootstrap_servers`` the rows go to the Kafka topic with
    ``acks=all``; otherwise to Parquet files standing in for the topic. Returns
    the published records (read back from the files when files are used).
    """
    records = E.topic_rows(scored_messages(spark, data_dir, as_of))
    if bootstrap_servers:
        FS.write_topic(records, topic, bootstrap_servers)
        return records
    path = output or work_dir(spark, "topic_rows")
    FS.write_records(records, path, mode="append")
    return spark.read.schema("value STRING").parquet(path)


def _redacted(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None, *columns: str) -> DataFrame:
    """Key, last card digits and ``columns`` of each verdict; copies are dropped from these alone."""
    txns = I.ingest_json(read_table(spark, data_dir, "messages"), dedup=False).accepted
    return I.drop_copies(E.redact(S.score_transactions(txns, as_of)).select(*KEY, "card", *columns))


def redact_scored(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Scored rows with the card cut to its last four digits and no CVV."""
    return _redacted(spark, data_dir, as_of, "cvv", "score", "is_valid")


def sink_console(spark: SparkSession, data_dir: str, as_of: _dt.date | str | None = None, n: int = 20) -> DataFrame:
    """Print the first ``n`` redacted verdicts (in coordinate order) to the
    console and return them."""
    rows = _redacted(spark, data_dir, as_of, "score", "is_valid", "fail_reason")
    return FS.show_rows(rows.orderBy(*KEY), n)


def project_match_flag(
    spark: SparkSession, data_dir: str, column: str = "billing_country", literal: str | None = "US"
) -> DataFrame:
    """One transaction column and whether it equals a literal exactly."""
    if column not in TRANSACTION_FIELDS:
        raise ValueError(f"{column!r} is not a transaction column")
    txns = I.ingest_json(read_table(spark, data_dir, "messages"), dedup=False).accepted
    return I.drop_copies(X.project_match_flag(txns, column, literal, keep=KEY))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = I.ingest_json(read_table(spark, data_dir, "messages"), dedup=False).accepted
    return txns.select(*KEY, "card", "name_on_card")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` parsed transactions by coordinates."""
    return X.preview_rows(I.drop_copies(_names(spark, data_dir)), KEY, n)


def slice_rows(spark: SparkSession, data_dir: str, i: int = 0, n: int = 1) -> DataFrame:
    """Parsed transactions at positions i..i+n-1 by coordinates."""
    return X.slice_rows(_names(spark, data_dir), KEY, i, n)
