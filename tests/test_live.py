"""The live service keeps every message once, over micro-batches, restarts and redeliveries."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardscreen.operators import profiles as PR
from cardscreen.operators import screening as SC
from cardscreen.plans import cards
from cardscreen.plans.cards import card_profiles
from cardscreen.schemas import MESSAGE_KEY
from cardscreen.sinks.batches import read_batches
from cardscreen.sinks.folders import write_version
from cardscreen.streaming import jobs as J
from cardscreen.streaming import live
from cardscreen.streaming.publishing import FolderTopic
from cardscreen.streaming.source import file_messages, table_messages
from tests.helpers import normalize

KEY = list(MESSAGE_KEY)


def test_restart_adds_new_messages_only_and_reuses_the_profiles(spark, small_dir, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    table = pq.read_table(f"{small_dir}/messages.parquet")
    half = table.num_rows // 2

    def run(name: str, rows: pa.Table) -> None:
        pq.write_table(rows, f"{src}/{name}.parquet")
        profiles = live.ensure_profiles(spark, small_dir, f"{out}/card_profiles")
        J.run_to_end(live.start_live_service(file_messages(spark, src), profiles, out, trigger=None))

    run("first", table.slice(0, half))
    run("second", pa.concat_tables([table.slice(half), table.slice(0, 50)]))  # with redelivered messages

    messages = spark.read.parquet(f"{small_dir}/messages.parquet")
    by_card = PR.profiles_by_card_number(card_profiles(spark, small_dir))
    batch = SC.screen_messages(messages, by_card).distinct()
    assert normalize(live.read_verdicts(spark, out).collect()) == normalize(SC.accepted_verdicts(batch).collect())
    rejects = live.read_rejects(spark, out).collect()
    assert rejects and normalize(rejects) == normalize(SC.rejected_messages(batch).collect())
    assert len(os.listdir(f"{out}/card_profiles")) == 1


def _follow(spark, small_dir, src, out, topic=None):
    profiles = live.ensure_profiles(spark, small_dir, f"{out}/card_profiles")
    stream = file_messages(spark, src, max_files_per_trigger=1)
    return live.start_live_service(stream, profiles, out, trigger=None, replies=topic)


def test_profiles_stored_while_it_runs_count_from_the_next_batch(spark, small_dir, scratch, monkeypatch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    table = pq.read_table(f"{small_dir}/messages.parquet")
    for i in range(2):
        pq.write_table(table.slice(i * 100, 100), f"{src}/m{i}.parquet")
    published = J.write_batch

    def store_then_empty_the_profiles(df, folder, batch_id, *args):
        done = published(df, folder, batch_id, *args)
        if batch_id == 0:  # nobody is on file any more
            write_version(spark.read.parquet(f"{out}/card_profiles").drop("version").limit(0), f"{out}/card_profiles")
        return done

    monkeypatch.setattr(J, "write_batch", store_then_empty_the_profiles)
    J.run_to_end(_follow(spark, small_dir, src, out))
    screened = read_batches(spark, f"{out}/screened", keep_batch_id=True)
    known = {r.batch_id: r.n for r in screened.groupBy("batch_id").agg(F.count_if("card_known").alias("n")).collect()}
    assert known[0] > 0 and known[1] == 0


class FailingTopic(FolderTopic):
    """Takes a part of the first batch, then breaks down once."""

    broken = False

    def append(self, records):
        if not FailingTopic.broken:
            FailingTopic.broken = True
            super().append(records.where("crc32(record) % 3 = 0"))
            raise RuntimeError("the broker is gone")
        super().append(records)


def test_each_message_is_answered_once_after_a_half_published_batch(spark, small_dir, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    table = pq.read_table(f"{small_dir}/messages.parquet")
    pq.write_table(table.slice(0, 300), f"{src}/m0.parquet")
    topic = FailingTopic(f"{out}/replies")
    with pytest.raises(StreamingQueryException, match="the broker is gone"):
        J.run_to_end(_follow(spark, small_dir, src, out, topic))
    half = topic.read(spark).count()
    pq.write_table(table.slice(250), f"{src}/m1.parquet")  # with redelivered messages
    J.run_to_end(_follow(spark, small_dir, src, out, topic))

    got = live.read_answers(topic.read(spark))
    records = spark.read.parquet(f"{small_dir}/messages.parquet").select(*KEY).distinct().count()
    assert 0 < half < 300 and got.count() == got.select(*KEY).distinct().count() == records
    verdicts = live.read_verdicts(spark, out).select(*KEY, "score", "is_valid", "fail_reason")
    rejects = live.read_rejects(spark, out).selectExpr(*KEY, "0", "false", "reason")
    assert normalize(got.collect()) == normalize(verdicts.union(rejects).collect())


def test_seen_messages_are_remembered_as_bits(spark, small_dir, scratch):
    profiles = live.ensure_profiles(spark, small_dir, f"{scratch}/card_profiles")
    query = live.start_live_service(table_messages(spark, small_dir), profiles, scratch, trigger=None)
    J.run_to_end(query)
    rows = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    messages = spark.read.parquet(f"{small_dir}/messages.parquet")
    assert rows == messages.selectExpr("topic", "kafka_partition", "msg_offset div 32768").distinct().count() < 20


def test_nothing_written_yet_reads_as_empty(spark, scratch):
    assert live.read_verdicts(spark, scratch).count() == 0


def test_stored_profiles_give_the_same_rows_as_the_lookup_tables(spark, small_dir, scratch):
    cards.materialize_card_profiles(spark, small_dir, f"{scratch}/profiles")
    for job in (cards.score_extended, cards.enrich_transactions, cards.match_known_addresses):
        stored = job(spark, small_dir, profiles=f"{scratch}/profiles")
        assert normalize(stored.collect()) == normalize(job(spark, small_dir).collect())


def test_a_restarted_run_keeps_its_date(spark, scratch):
    first = dt.date(2026, 11, 1)
    assert J.run_date(spark, scratch, first) == first
    assert J.run_date(spark, scratch, None) == first
    assert J.run_date(spark, scratch, "2026-12-01") == J.run_date(spark, scratch, None) == dt.date(2026, 12, 1)
