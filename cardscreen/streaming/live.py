"""The live service: screens both payment topics against the stored card profiles.

    python -m cardscreen.streaming.live OUTPUT --profiles DATA_DIR --bootstrap-servers broker:9092
    python -m cardscreen.streaming.live OUTPUT --profiles DATA_DIR --messages DATA_DIR

It runs until it is stopped, and goes on where it was when it is started again
with the same OUTPUT. Verdicts and rejected messages are one table under
``OUTPUT/screened``, partitioned by outcome (``read_verdicts``,
``read_rejects``). Card profiles are built from the lookup tables at the first
start and kept under ``OUTPUT/card_profiles``. ``materialize_card_profiles``
writes a new version there, which counts from the next micro-batch on.

With ``--reply-topic`` every message is also answered there, exactly once, with
its verdict or the reason why it was rejected.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from cardscreen.operators import profiles as PR
from cardscreen.operators import screening as SC
from cardscreen.operators.ingest import ACCEPTED
from cardscreen.plans.cards import materialize_card_profiles
from cardscreen.schemas import MESSAGE_KEY
from cardscreen.session import build_session, work_dir
from cardscreen.sinks.folders import finished_versions, read_latest_version, write_version
from cardscreen.streaming import jobs as J
from cardscreen.streaming.publishing import FolderTopic, KafkaTopic, Topic
from cardscreen.streaming.source import kafka_messages, subscribe, table_messages

ANSWER = "topic STRING, kafka_partition INT, msg_offset BIGINT, score INT, is_valid BOOLEAN, reason STRING"

log = logging.getLogger("cardscreen.live")


class MessageCounts(StreamingQueryListener):
    """Logs how many messages each micro-batch held."""

    def onQueryStarted(self, event) -> None:
        log.info("screening started, run %s", event.runId)

    def onQueryProgress(self, event) -> None:
        counted = event.progress.observedMetrics.get(J.BATCH_COUNT_METRIC)
        if counted is not None:
            log.info("batch %s: %s messages", event.progress.batchId, counted.messages)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        log.info("screening stopped, run %s", event.runId)


class CardLookup:
    """One profile per card number, from the newest stored version of the card profiles.

    A new version is taken up between micro-batches. Its lookup is written once, so that each
    batch only reads it.
    """

    def __init__(self, spark: SparkSession, profiles: str, output: str):
        self.spark, self.profiles, self.output = spark, profiles, output
        self.versions: list[str] = []
        self.by_card: DataFrame | None = None

    def current(self) -> DataFrame:
        versions = finished_versions(self.spark, self.profiles)
        if self.by_card is None or versions != self.versions:
            by_card = PR.profiles_by_card_number(read_latest_version(self.spark, self.profiles))
            self.by_card = self.spark.read.parquet(write_version(PR.keyed_lookup(by_card), f"{self.output}/by_card"))
            self.versions = versions
        return self.by_card


def ensure_profiles(spark: SparkSession, data_dir: str, root: str) -> str:
    """Store the card profiles under ``root``, built from the lookup tables of ``data_dir``, unless
    there are some; returns ``root``."""
    if not finished_versions(spark, root):
        materialize_card_profiles(spark, data_dir, root)
    return root


def start_live_service(
    stream: DataFrame, profiles: str, output: str, trigger: str | None = "2 seconds", replies: Topic | None = None
) -> StreamingQuery:
    """Start screening ``stream`` against the card profiles stored under ``profiles``.

    Each micro-batch is parsed once and written once, both outcomes together. With ``replies``,
    every message is answered on that topic as well.
    """
    lookup = CardLookup(stream.sparkSession, profiles, output)
    write = J.screening_writer(output, lambda batch: SC.screen_messages(batch, lookup.current()), replies, answers)
    return J.start_batches(J.distinct_records(J.count_batches(subscribe(stream, SC.TOPICS))), output, write, trigger)


def answers(screened: DataFrame) -> DataFrame:
    """The reply to each screened message, as JSON that names the message by its coordinates."""
    accepted = F.col("outcome") == ACCEPTED
    reply = F.struct(
        *MESSAGE_KEY,
        F.when(accepted, F.col("score")).otherwise(F.lit(0)).alias("score"),
        F.when(accepted, F.col("is_valid")).otherwise(F.lit(False)).alias("is_valid"),
        F.when(accepted, F.col("fail_reason")).otherwise(F.col("outcome")).alias("reason"),
    )
    return screened.select(J.record_id().alias("record"), F.to_json(reply).alias("value"))


def read_answers(published: DataFrame) -> DataFrame:
    """Published replies as columns."""
    return published.select(F.from_json("value", ANSWER).alias("reply")).select("reply.*")


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """All verdicts that the service has written to ``output``."""
    return J.read_scored(spark, output, extended=True)


def read_rejects(spark: SparkSession, output: str) -> DataFrame:
    """All rejected messages, with raw value and reason."""
    return J.read_rejects(spark, output, extended=True)


def live_service(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the service over the messages table until all are screened; the
    verdicts of both topics."""
    out = run_dir or work_dir(spark, "live_service")
    profiles = ensure_profiles(spark, data_dir, f"{out}/card_profiles")
    J.run_to_end(start_live_service(table_messages(spark, data_dir), profiles, out, trigger=None))
    return read_verdicts(spark, out)


def answer_payments(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the service over the messages table and answer every message; the replies."""
    out = run_dir or work_dir(spark, "answer_payments")
    profiles = ensure_profiles(spark, data_dir, f"{out}/card_profiles")
    topic = FolderTopic(f"{out}/replies")
    J.run_to_end(start_live_service(table_messages(spark, data_dir), profiles, out, None, topic))
    return read_answers(topic.read(spark))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardscreen.streaming.live", description="Screen payment messages as they arrive.")
    parser.add_argument("output", help="folder for verdicts, rejects, profiles and the checkpoint")
    parser.add_argument("--profiles", required=True, help="folder holding the six card lookup tables")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap-servers", help="Kafka brokers to follow")
    source.add_argument("--messages", help="folder whose messages table is followed instead of Kafka")
    parser.add_argument("--trigger", default="2 seconds", help="time between micro-batches")
    parser.add_argument("--reply-topic", help="Kafka topic on which every message is answered")
    args = parser.parse_args(argv)
    if args.reply_topic and not args.bootstrap_servers:
        parser.error("--reply-topic needs --bootstrap-servers")
    logging.basicConfig(level=logging.INFO)
    spark = build_session("cardscreen-live")
    spark.streams.addListener(MessageCounts())
    if args.bootstrap_servers:
        stream = kafka_messages(spark, args.bootstrap_servers, SC.TOPICS)
    else:
        stream = table_messages(spark, args.messages)
    profiles = ensure_profiles(spark, args.profiles, f"{args.output}/card_profiles")
    replies = KafkaTopic(args.bootstrap_servers, args.reply_topic) if args.reply_topic else None
    query = start_live_service(stream, profiles, args.output, args.trigger, replies)
    try:
        J.run_to_end(query)
    except KeyboardInterrupt:
        query.stop()


if __name__ == "__main__":
    main()
