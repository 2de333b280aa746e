"""Publishing the rows of a stream once each, although a topic takes what it is given.

A stream first stores what it has to say in its own output (:mod:`cardscreen.sinks.batches`), then
publishes the stored rows. Before a batch publishes anything, the time is written down under
``_published``. A batch that finds this note has run before, so it reads what has reached the
topic since then and publishes only what is missing.

Every record carries its id in the header ``record``. Should a producer's task fail and run again
within a batch, a reader can tell the second copy by it.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.sinks import storage
from cardscreen.sinks.batches import numbered
from cardscreen.sinks.files import write_topic

CLOCK_SKEW = _dt.timedelta(minutes=10)
HEADER = "record"
RECORDS = "record STRING, value STRING"


class KafkaTopic(NamedTuple):
    """A topic of a Kafka cluster; needs the Spark Kafka connector."""

    bootstrap_servers: str
    name: str

    def append(self, records: DataFrame) -> None:
        """Publish ``record, value`` rows, each acknowledged by all in-sync replicas."""
        headers = F.array(F.struct(F.lit(HEADER).alias("key"), F.encode("record", "UTF-8").alias("value")))
        write_topic(records.select("value", headers.alias("headers")), self.name, self.bootstrap_servers)

    def published_since(self, spark: SparkSession, moment: _dt.datetime) -> DataFrame:
        """The ids (``record``) of what the topic has taken since ``moment``."""
        rows = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", self.name)
            .option("startingTimestamp", str(int(moment.timestamp() * 1000)))
            .option("startingOffsetsByTimestampStrategy", "latest")
            .option("includeHeaders", "true")
            .load()
        )
        ids = F.filter("headers", lambda header: header["key"] == HEADER)
        return rows.select(F.decode(F.get(ids, F.lit(0))["value"], "UTF-8").alias("record"))


class FolderTopic(NamedTuple):
    """A folder of Parquet files in place of a topic."""

    path: str

    def append(self, records: DataFrame) -> None:
        records.select("record", "value").write.mode("append").parquet(self.path)

    def published_since(self, spark: SparkSession, moment: _dt.datetime) -> DataFrame:
        return self.read(spark, moment).select("record")

    def read(self, spark: SparkSession, since: _dt.datetime = _dt.datetime.fromtimestamp(0, _dt.timezone.utc)) -> DataFrame:
        """The published ``record, value`` rows in files written after ``since``."""
        if not storage.names(spark, self.path):
            return spark.createDataFrame([], RECORDS)
        after = since.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
        return spark.read.schema(RECORDS).option("timeZone", "UTC").option("modifiedAfter", after).parquet(self.path)


Topic = KafkaTopic | FolderTopic


def publish_once(topic: Topic, output: str, batch_id: int, records: DataFrame) -> None:
    """Publish a batch's stored ``record, value`` rows, but for those that an earlier run of the
    batch has published."""
    spark = records.sparkSession
    note = numbered(f"{output}/_published", batch_id)
    begun = storage.read_text(spark, note)
    if begun is None:
        storage.write_text(spark, note, _dt.datetime.now(_dt.timezone.utc).isoformat())
    else:
        since = _dt.datetime.fromisoformat(begun) - CLOCK_SKEW
        records = records.join(topic.published_since(spark, since), "record", "left_anti")
    topic.append(records)
