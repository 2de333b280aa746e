"""Purchase reports on small made-up rows, where each edge case can be read off, and the
quality of the fraud model."""

import datetime as dt
import os

from cardscreen.operators import purchases as P
from cardscreen.operators import reports as R
from cardscreen.operators import verification as V
from cardscreen.schemas import CARD_ISSUES
from cardscreen.sinks.folders import read_latest_version
from tests.helpers import normalize, txn, txn_frame

START = dt.datetime(2026, 10, 1, 23, 30)
DATED = "purchase_id BIGINT, card_number STRING, merchant_id BIGINT, amount_cents BIGINT, msg_ts TIMESTAMP"


def _dated(spark, rows):
    """Rows of (card, merchant, cents, time after the start)."""
    return spark.createDataFrame([(i, c, m, a, START + after) for i, (c, m, a, after) in enumerate(rows)], DATED)


def test_windows_include_both_ends_and_cross_midnight(spark):
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    rows = [
        ("a", 1, 100, 0 * hour),
        ("a", 1, 300, hour),            # exactly an hour later: both in the window
        ("a", 2, None, hour + tick),    # the first has just left the hour
        ("a", None, -50, 24 * hour),    # a refund, a day after the first
        ("a", 1, 10, 25 * hour + tick), # the purchase of one microsecond later is still within a day
        ("b", 1, 7, hour),
        ("a", 3, 40, 24 * 9 * hour),
        ("a", 3, 60, 24 * 9 * hour),    # the same instant
    ]
    got = normalize(P.velocity(_dated(spark, rows)).collect())
    assert got == normalize(
        [
            (0, 1, 100, 1, 100, 1, None),
            (1, 2, 400, 2, 400, 1, 100.0),
            (2, 2, 300, 3, 400, 2, 200.0),
            (3, 1, -50, 4, 350, 2, 200.0),
            (4, 1, 10, 3, -40, 2, 350 / 3),
            (5, 1, 7, 1, 7, 1, None),
            (6, 2, 100, 2, 100, 1, 90.0),
            (7, 2, 100, 2, 100, 1, 90.0),
        ]
    )


def test_a_card_is_exposed_only_strictly_before_its_first_fraud(spark):
    day = dt.timedelta(days=1)
    rows = [
        ("a", 1, 5, 0 * day),           # exactly 30 days before the fraud
        ("a", 2, 5, 30 * day),          # the fraud itself
        ("b", 1, 5, 0 * day),           # never defrauded
        ("c", 2, 5, 0 * day),           # too early
        ("c", None, 5, 31 * day),       # a fraud at no known merchant
    ]
    outcomes = spark.createDataFrame([(1, True), (4, True), (2, False), (0, None)], "purchase_id BIGINT, is_fraud BOOLEAN")
    assert normalize(P.compromised_merchants(_dated(spark, rows), outcomes).collect()) == [(1, 2, 1), (2, 2, 0)]


def test_thresholds_account_for_every_known_purchase(spark):
    key = ("payments", 0)
    purchases = spark.createDataFrame(
        [(i, *key, offset, cents) for i, (offset, cents) in enumerate([(0, 10), (0, None), (1, 30), (2, 40), (2, 5), (9, 1)])],
        "purchase_id BIGINT, topic STRING, kafka_partition INT, msg_offset BIGINT, amount_cents BIGINT",
    )
    outcomes = spark.createDataFrame(
        [(0, True), (1, False), (2, True), (3, False), (4, None), (5, True)], "purchase_id BIGINT, is_fraud BOOLEAN"
    )
    verdicts = spark.createDataFrame(
        [(*key, 0, 0), (*key, 1, 85), (*key, 2, 90)], "topic STRING, kafka_partition INT, msg_offset BIGINT, score INT"
    )
    got = normalize(P.verdict_performance(purchases, outcomes, verdicts).collect())
    assert got == [(0, 0, 2, 0, 2, 40), (85, 1, 1, 1, 1, 30), (90, 2, 0, 1, 1, 0)]


def test_addresses_are_compared_without_case_spacing_and_apartment(spark):
    rows = [
        txn(card="1", shipping_address="9  Elm St, Apt 4", shipping_zip="01234-5678"),
        txn(card="2 ", shipping_address=" 9 elm ST", shipping_zip="01234"),
        txn(card="3", shipping_address="  ", billing_address="9 Elm St", billing_zip=" 01234"),
        txn(card="3", shipping_address="9 Elm St", shipping_zip=""),
        txn(card="-", shipping_address="9 Elm St", shipping_zip="01234"),
    ]
    sent = txn_frame(spark, rows).withColumn("msg_ts", R.F.lit(START))
    got = R.drop_addresses(sent.union(sent)).drop("first_seen", "last_seen").collect()
    assert normalize(got) == [("9 elm st", "01234", 3, 3)]


def test_replaced_cvv_counts_only_while_no_issue_in_force_has_it(spark):
    day = dt.timedelta(days=1)
    issues = spark.createDataFrame(
        [
            (1, 10, "01/27", "111", START),
            (2, 10, "01/28", "222", START + day),
            (3, 10, "01/29", "333", None),
            (4, 11, "01/27", "444", START),
            (5, 11, "01/28", "444", None),
            (6, 10, "01/28", "", START),
        ],
        CARD_ISSUES,
    )
    cards = spark.createDataFrame([(10, "77"), (10, "77"), (11, "88"), (12, "")], "card_id BIGINT, card STRING")
    rows = [txn(card=c, cvv=v) for c, v in [("7-7", "111"), ("77", "222"), ("77", "333"), ("88", "444"), ("", "111"), ("77", "")]]
    tried = txn_frame(spark, rows).withColumn("msg_ts", R.F.lit(START))
    got = V.replaced_cvv_attempts(tried, cards, issues, ["msg_offset"]).collect()
    assert normalize(got) == [(0, 10, 1, START)]
