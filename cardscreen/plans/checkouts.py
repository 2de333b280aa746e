"""Jobs over checkout form submissions: clean-up, form checks, publishing as
payment messages, and the whole path from form to verdict."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.operators import cleaning as CL
from cardscreen.operators import ingest as I
from cardscreen.operators import scoring as S
from cardscreen.schemas import PAYMENTS_TOPIC
from cardscreen.session import work_dir
from cardscreen.sinks import encoders as E
from cardscreen.sinks.files import write_topic
from cardscreen.sources.tables import read_table

SHIPPING = ["shipping_address", "shipping_address2", "shipping_city", "shipping_country", "shipping_state", "shipping_zip"]


def _checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout submissions, one row per checkout_id (stored copies dropped)."""
    return I.drop_copies(read_table(spark, data_dir, "checkouts"))


def normalize_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed form fields and the billing name built from first and last name."""
    return CL.normalize_checkout(_checkouts(spark, data_dir))


def default_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping address after applying the same-as-billing flag."""
    cleaned = CL.normalize_checkout(read_table(spark, data_dir, "checkouts"))
    return I.drop_copies(CL.default_shipping(cleaned).select("checkout_id", *SHIPPING))


def audit_form_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw phone, email and expiry against the checkout form's patterns."""
    return I.drop_copies(CL.audit_form_formats(read_table(spark, data_dir, "checkouts")))


def checkout_messages(checkouts: DataFrame) -> DataFrame:
    """What the web endpoint publishes: submissions passing the form checks,
    cleaned, with shipping defaulted, as JSON payment messages."""
    sent = checkouts.where(CL.form_ok())
    return E.publish_json(CL.default_shipping(CL.normalize_checkout(sent)), keep=["checkout_id"])


def publish_checkouts(
    spark: SparkSession,
    data_dir: str,
    bootstrap_servers: str | None = None,
    topic: str = "payments",
    topic_dir: str | None = None,
) -> DataFrame:
    """Send each checkout whose raw fields pass the form checks as one JSON
    payment message: to the Kafka topic when ``bootstrap_servers`` is given,
    otherwise appended to a folder standing in for the topic. Returns the
    messages with their checkout ids."""
    messages = checkout_messages(_checkouts(spark, data_dir))
    if bootstrap_servers:
        write_topic(messages.select("value"), topic, bootstrap_servers)
        return messages
    path = topic_dir or work_dir(spark, "checkout_messages")
    messages.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def score_checkouts(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date | str | None = None,
    topic_dir: str | None = None,
) -> DataFrame:
    """Form to verdict: publish each sent checkout as a message, then read
    what the topic holds, ingest it as the stream scorer does and score it.

    ``topic_dir`` is the folder standing in for the payments topic (default:
    a fresh folder under the shared checkpoint folder); messages are appended
    to it, and everything it holds is scored. The checkout id rides along as
    the message's offset.
    """
    path = topic_dir or work_dir(spark, "checkout_topic")
    messages = checkout_messages(_checkouts(spark, data_dir)).select(
        F.lit(PAYMENTS_TOPIC).alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.col("checkout_id").alias("msg_offset"),
        "value",
    )
    messages.write.mode("append").parquet(path)
    delivered = spark.read.parquet(path)
    txns = I.ingest_json(delivered, dedup=False).accepted
    return S.score_transactions(txns, as_of).select(
        F.col("msg_offset").alias("checkout_id"), "score", "is_valid", "fail_reason"
    )

