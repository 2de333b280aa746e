"""Streams give the batch result however the input is cut into micro-batches,
and a restart from the checkpoint adds no duplicate and loses nothing."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardscreen.operators import ingest as I
from cardscreen.operators import scoring as S
from cardscreen.sources.tables import read_table
from cardscreen.streaming import jobs as J
from cardscreen.streaming.source import file_messages
from tests.helpers import normalize

AS_OF = dt.date(2026, 11, 1)
ARROW_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("kafka_partition", pa.int32()),
        ("msg_offset", pa.int64()),
        ("msg_ts", pa.timestamp("us", tz="UTC")),
        ("value", pa.string()),
    ]
)


@pytest.fixture(scope="module")
def message_rows(spark, data_root):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "messages").orderBy(
        "topic", "kafka_partition", "msg_offset"
    )
    return rows.toPandas()


def _write_part(frame, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(frame, schema=ARROW_SCHEMA, preserve_index=False), os.path.join(folder, name))


def _batch_scores(spark, folder):
    msgs = spark.read.parquet(folder)
    txns = I.ingest_json(msgs).accepted
    return normalize(S.score_transactions(txns, AS_OF).select(*J.KEY, *J.VERDICT).collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, message_rows, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    n = len(message_rows)
    _write_part(message_rows.iloc[: n // 3], src, "m1.parquet")
    _write_part(message_rows.iloc[n // 3 : 2 * n // 3], src, "m2.parquet")
    query = J.start_scoring(file_messages(spark, src, max_files_per_trigger=1), out, AS_OF, trigger=None)
    J.run_to_end(query)
    counted = [p["observedMetrics"][J.BATCH_COUNT_METRIC]["messages"] for p in query.recentProgress
               if J.BATCH_COUNT_METRIC in p.get("observedMetrics", {})]
    first_two = message_rows.iloc[: 2 * n // 3]
    assert sum(counted) == int((first_two.topic == "payments").sum()) and len(counted) == 2
    # restart: a new file with the rest plus redelivered copies of earlier records
    again = message_rows.iloc[2 * n // 3 :]
    copies = message_rows.iloc[: n // 10]
    _write_part(again._append(copies), src, "m3.parquet")
    J.run_to_end(J.start_scoring(file_messages(spark, src, max_files_per_trigger=1), out, AS_OF, trigger=None))
    streamed = J.read_scored(spark, out)
    assert streamed.groupBy(*J.KEY).count().where("count > 1").count() == 0
    assert normalize(streamed.select(*J.KEY, *J.VERDICT).collect()) == _batch_scores(spark, src)
    rejects = J.read_rejects(spark, out)
    assert rejects.count() > 0 and rejects.groupBy(*J.KEY).count().where("count > 1").count() == 0


def test_running_counts_survive_restart(spark, message_rows, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    n = len(message_rows)
    _write_part(message_rows.iloc[: n // 2], src, "m1.parquet")
    J.run_to_end(J.start_validity_counts(file_messages(spark, src), out, AS_OF, trigger=None))
    _write_part(message_rows.iloc[n // 2 :]._append(message_rows.iloc[:20]), src, "m2.parquet")
    J.run_to_end(J.start_validity_counts(file_messages(spark, src), out, AS_OF, trigger=None))
    got = {r.outcome: r.n for r in J.read_validity_counts(spark, out).collect()}
    payments = spark.read.parquet(src).where("topic = 'payments'").select(*J.KEY).distinct().count()
    assert sum(got.values()) == payments
    parsed = I.ingest_json(spark.read.parquet(src))
    assert got["rejected"] == parsed.rejects.count()
    valid = S.score_transactions(parsed.accepted, AS_OF).where("is_valid").count()
    assert got.get("valid", 0) == valid


def test_windowed_counts_keep_late_records(spark, message_rows, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    n = len(message_rows)
    late = message_rows.iloc[n // 2 :]
    early = message_rows.iloc[: n // 2]
    # records of later hours first, then records from earlier hours
    _write_part(late, src, "m1.parquet")
    J.run_to_end(J.start_windowed_counts(file_messages(spark, src), out, AS_OF, trigger=None))
    _write_part(early, src, "m2.parquet")
    J.run_to_end(J.start_windowed_counts(file_messages(spark, src), out, AS_OF, trigger=None))
    counts = J.read_windowed_counts(spark, out)
    total = counts.select(F.sum(F.col("n_valid") + F.col("n_invalid") + F.col("n_rejected"))).first()[0]
    payments = spark.read.parquet(src).where("topic = 'payments'").select(*J.KEY).distinct().count()
    assert total == payments
    assert counts.where((F.col("window_end") - F.col("window_start")) != F.expr("INTERVAL 1 HOUR")).count() == 0


def test_word_counts_split_on_single_spaces(spark):
    rows = spark.createDataFrame(
        [("a  b",), ("a b ",), ("",), ("   ",), (None,), ("A",)], "value STRING"
    )
    got = {r.word: r["count"] for r in J.word_counts(rows).collect()}
    assert got == {"a": 2, "b": 2, "": 2, "A": 1}


def test_sql_view_and_console_work_on_a_stream(spark, message_rows, scratch):
    src = f"{scratch}/src"
    _write_part(message_rows, src, "m1.parquet")
    J.transactions_view(file_messages(spark, src), "live_transactions")
    query = (
        spark.sql("SELECT topic, kafka_partition, msg_offset, card FROM live_transactions")
        .writeStream.format("memory")
        .queryName("view_rows")
        .option("checkpointLocation", f"{scratch}/view_ck")
        .trigger(availableNow=True)
        .start()
    )
    J.run_to_end(query)
    batch = I.ingest_json(spark.read.parquet(src)).accepted.count()
    assert spark.table("view_rows").count() == batch
    console = J.start_console(file_messages(spark, src), AS_OF, num_rows=3, trigger=None, checkpoint=f"{scratch}/console_ck")
    J.run_to_end(console)


def test_streams_over_a_table_without_payments(spark, message_rows, scratch):
    # only older-format messages: the payment scorers see no record at all
    folder = f"{scratch}/data"
    legacy = message_rows[message_rows.topic == "payments_v1"]
    _write_part(legacy, f"{folder}/messages.parquet", "part-0.parquet")
    assert J.stream_score(spark, folder, AS_OF).count() == 0
    assert J.stream_validity_counts(spark, folder, AS_OF).count() == 0
    assert J.windowed_verdict_counts(spark, folder, AS_OF).count() == 0
    assert J.stream_publish_verdicts(spark, folder, AS_OF).count() == 0
    assert J.batch_word_count(spark, folder).count() > 0


def test_burst_partials_over_batches_equal_the_batch_report(spark, message_rows, scratch):
    from cardscreen.operators import reports as R

    src, out = f"{scratch}/src", f"{scratch}/out"
    n = len(message_rows)
    _write_part(message_rows.iloc[: n // 2], src, "m1.parquet")
    _write_part(message_rows.iloc[n // 2 :], src, "m2.parquet")
    J.run_to_end(J.start_card_testing_bursts(file_messages(spark, src, max_files_per_trigger=1), out, AS_OF, trigger=None))
    # a restart with redelivered copies changes nothing
    _write_part(message_rows.iloc[: n // 4], src, "m3.parquet")
    J.run_to_end(J.start_card_testing_bursts(file_messages(spark, src, max_files_per_trigger=1), out, AS_OF, trigger=None))
    streamed = J.read_card_testing_bursts(spark, out, min_attempts=2)
    txns = I.ingest_json(spark.read.parquet(src), carry=("msg_ts",)).accepted
    batch = R.card_testing_bursts(S.score_transactions(txns, AS_OF), min_attempts=2)
    assert normalize(streamed.collect()) == normalize(batch.collect())
    assert batch.count() > 0


def test_attempt_partials_over_batches_equal_the_batch_summary(spark, message_rows, scratch):
    from cardscreen.operators import reports as R

    src, out = f"{scratch}/src", f"{scratch}/out"
    n = len(message_rows)
    for i, part in enumerate((message_rows.iloc[: n // 3], message_rows.iloc[n // 3 :], message_rows.iloc[: n // 5])):
        _write_part(part, src, f"m{i}.parquet")
    J.run_to_end(J.start_card_attempts(file_messages(spark, src, max_files_per_trigger=1), out, AS_OF, trigger=None))
    streamed = J.read_card_attempts(spark, out)
    txns = I.ingest_json(spark.read.parquet(src), carry=("msg_ts",)).accepted
    batch = R.card_attempt_summary(S.score_transactions(txns, AS_OF))
    assert normalize(streamed.collect()) == normalize(batch.collect())


def test_live_scorer_takes_a_rule_set(spark, message_rows, scratch):
    src = f"{scratch}/src"
    _write_part(message_rows, src, "m1.parquet")
    for rules in ("compat", "standard"):
        out = f"{scratch}/{rules}"
        J.run_to_end(J.start_scoring(file_messages(spark, src), out, AS_OF, trigger=None, rules=rules))
        streamed = J.read_scored(spark, out).select(*J.KEY, *J.VERDICT)
        batch = S.score_transactions(I.ingest_json(spark.read.parquet(src)).accepted, AS_OF, rules)
        assert normalize(streamed.collect()) == normalize(batch.select(*J.KEY, *J.VERDICT).collect())


def test_hourly_reject_counts_stream_equals_batch(spark, message_rows, scratch):
    from cardscreen.operators import reports as R

    src, out = f"{scratch}/src", f"{scratch}/out"
    n = len(message_rows)
    # later hours first, then the earlier ones, then redelivered copies
    _write_part(message_rows.iloc[n // 2 :], src, "m1.parquet")
    J.run_to_end(J.start_reject_reasons_by_hour(file_messages(spark, src), out, trigger=None))
    _write_part(message_rows.iloc[: n // 2]._append(message_rows.iloc[-30:]), src, "m2.parquet")
    J.run_to_end(J.start_reject_reasons_by_hour(file_messages(spark, src), out, trigger=None))
    streamed = J.read_reject_reasons_by_hour(spark, out)
    rejects = I.ingest_mixed_topics(spark.read.parquet(src), dedup=False, carry=("msg_ts",)).rejects
    assert normalize(streamed.collect()) == normalize(R.reject_reasons_by_hour(rejects).collect())


def test_enriched_stream_starts_again_in_its_folder(spark, small_dir, scratch):
    first = J.stream_score_enriched(spark, small_dir, "2026-11-15", run_dir=f"{scratch}/run").count()
    assert J.stream_score_enriched(spark, small_dir, "2026-11-15", run_dir=f"{scratch}/run").count() == first > 0


def test_message_counts_hold_one_row_per_micro_batch(spark, message_rows, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    for name, rows in {"m1": message_rows.iloc[:40], "m2": message_rows.iloc[40:50], "m3": message_rows.iloc[:7]}.items():
        _write_part(rows, src, f"{name}.parquet")
        J.run_to_end(J.start_batch_message_count(file_messages(spark, src), out, trigger=None))
    counts = J.read_batch_message_counts(spark, out).orderBy("batch").collect()
    assert [(r.batch, r.messages) for r in counts] == [(0, 40), (1, 10), (2, 7)]
