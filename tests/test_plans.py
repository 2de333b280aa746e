"""Physical plans: scoring stays one generated-code projection, scans read
only the columns they need, and profiles fold six tables in one shuffle."""

import os
import re

import pytest

from cardscreen.operators import ingest as I
from cardscreen.operators import scoring as S
from cardscreen.plans import cards, transactions
from cardscreen.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_one_projection_without_python(spark, small_dir):
    txns = I.ingest_json(read_table(spark, small_dir, "messages"), dedup=False).accepted
    plan = _plan(S.score_transactions(txns, "2026-11-01"))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scoring_job_shuffles_once_and_prunes_the_scan(spark, small_dir):
    plan = _plan(transactions.score_transactions(spark, small_dir, "2026-11-01"))
    assert plan.count("Exchange hashpartitioning") == 1
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "msg_ts" not in schema and "value" in schema
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,payments)]" in plan or "EqualTo(topic,payments)" in plan


def test_each_message_is_parsed_once(spark, small_dir):
    messages = read_table(spark, small_dir, "messages")
    jobs = [
        transactions.score_transactions(spark, small_dir, "2026-11-01"),
        cards.score_extended(spark, small_dir, "2026-11-01"),
        I.ingest_mixed_topics(messages).accepted,
        I.ingest_mixed_topics(messages).rejects,
        I.ingest_outcomes(messages),
    ]
    for job in jobs:
        assert _plan(job).count("from_json") == 1


def test_profiles_fold_six_tables_in_one_shuffle(spark, small_dir):
    plan = _plan(cards.card_profiles(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(card_id") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_count_card_records_does_not_build_the_join(spark, small_dir):
    n = cards.count_card_records(spark, small_dir).first().n
    assert n == cards.join_card_records(spark, small_dir).count()
    assert os.path.isdir(small_dir)


def test_profile_join_spreads_empty_cards_and_keeps_rows(spark):
    from cardscreen.operators import profiles as PR
    from tests.helpers import txn, txn_frame

    # made-up skew: half the rows have no card, a third share one hot card
    rows = [txn(card="") for _ in range(300)] + [txn(card="5555 5555 5555 4444") for _ in range(200)]
    rows += [txn(card=f"4000{i:012d}") for i in range(100)]
    txns = txn_frame(spark, rows)
    by_card = spark.createDataFrame(
        [("5555555555554444", 7, 700, 0, 0, 1), ("4000000000000001", 8, None, 1, 0, 0)],
        "_profile_card STRING, card_id BIGINT, credit INT, fraud_count BIGINT, criminal_count BIGINT, chargeback_count BIGINT",
    )
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = PR.join_profiles(txns, by_card)
        plan = _plan(joined)
        result = joined.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    join_line = next(line for line in plan.split("\n") if "SortMergeJoin" in line)
    assert "_txn_key" in join_line.split("LeftOuter")[0]
    assert len(result) == len(rows)
    known = [r for r in result if r.card_known]
    assert len(known) == 201 and {r.card_id for r in known} == {7, 8}
    assert all(r.fraud_count == 0 and r.credit is None for r in result if not r.card_known)


@pytest.mark.parametrize("stored", [False, True], ids=["built", "stored as streams read it"])
def test_hot_card_number_is_split_across_tasks(spark, scratch, stored):
    from cardscreen.operators import profiles as PR
    from cardscreen.sinks.folders import read_latest_version, write_version
    from tests.helpers import txn, txn_frame

    # made-up skew: one card number holds a third of all transactions
    rows = [txn(card="5555555555554444") for _ in range(3000)] + [txn(card=f"4000{i:012d}") for i in range(6000)]
    txns = txn_frame(spark, rows).repartition(8)
    by_card = spark.createDataFrame(
        [(f"4000{i:012d}", i, 700, 0, 0, 0) for i in range(6000)] + [("5555555555554444", 99999, 600, 0, 0, 0)],
        "_profile_card STRING, card_id BIGINT, credit INT, fraud_count BIGINT, criminal_count BIGINT, chargeback_count BIGINT",
    )
    if stored:
        write_version(PR.keyed_lookup(by_card), f"{scratch}/by_card")
        by_card = read_latest_version(spark, f"{scratch}/by_card")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = PR.join_profiles(txns, by_card)
        assert joined.where("card_known").count() == 9000
        rows_out = joined.collect()
        plan = _plan(joined)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(rows_out) == 9000
    assert "SortMergeJoin(skew=true)" in plan


def test_session_defaults_are_valid_settings(spark):
    from cardscreen.session import DEFAULT_CONF

    child = spark.newSession()
    for key, value in DEFAULT_CONF.items():
        child.conf.set(key, value)
        assert child.conf.get(key) == value
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) != "8192"


def test_history_penalties_and_record_count_take_one_shuffle(spark, small_dir):
    for df in (cards.history_penalties(spark, small_dir), cards.count_card_records(spark, small_dir)):
        plan = _plan(df)
        assert plan.count("Exchange hashpartitioning(card_id") == 1
        assert "Join" not in plan
