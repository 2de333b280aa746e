"""Known totals of a card-data recipe built from the shared order tables.

The test derives made-up cards, holders, histories and transactions from
``customer`` and ``orders`` with integer arithmetic only (card number =
prefix + key + nines' complement, so the prefix alone decides both
checksums), scores them with ``as_of = 2021-04-15`` and compares the outcome
counts with totals computed independently for the same recipe.
"""

import os

import pytest
from pyspark.sql import functions as F

from cardscreen.operators import scoring as S

AS_OF = "2021-04-15"

# (fail_reason or "-", score) -> transactions, per scale and rule set
TOTALS = {
    ("sf0.001", "compat"): {
        ("card", 0): 346, ("cvv", 0): 83, ("address", 0): 69, ("state", 0): 16, ("country", 0): 19,
        ("zip", 0): 94, ("expiry", 0): 66, ("-", 75): 1, ("-", 80): 26, ("-", 85): 142, ("-", 90): 366,
        ("-", 95): 272,
    },
    ("sf0.001", "standard"): {
        ("card", 0): 345, ("state", 0): 22, ("country", 0): 23, ("expiry", 0): 62, ("-", 75): 2,
        ("-", 80): 41, ("-", 85): 198, ("-", 90): 452, ("-", 95): 355,
    },
    ("sf0.01", "compat"): {
        ("card", 0): 3164, ("cvv", 0): 1189, ("address", 0): 993, ("state", 0): 175, ("country", 0): 168,
        ("zip", 0): 941, ("expiry", 0): 514, ("-", 75): 24, ("-", 80): 279, ("-", 85): 1513,
        ("-", 90): 3364, ("-", 95): 2676,
    },
    ("sf0.01", "standard"): {
        ("card", 0): 3138, ("state", 0): 218, ("country", 0): 202, ("expiry", 0): 575, ("-", 75): 29,
        ("-", 80): 387, ("-", 85): 2070, ("-", 90): 4662, ("-", 95): 3719,
    },
}

# extended score: (valid rows, sum of scores)
EXTENDED = {
    ("sf0.001", "compat"): (637, 69021),
    ("sf0.001", "standard"): (839, 89023),
    ("sf0.01", "compat"): (6289, 671301),
    ("sf0.01", "standard"): (8765, 925344),
}


def _lpad(c, n):
    return F.lpad(c.cast("string"), n, "0")


def recipe_transactions(spark, data_dir):
    """Made-up transactions of the recipe, one per order."""
    orders = spark.read.parquet(os.path.join(data_dir, "orders.parquet")).select("o_orderkey", "o_custkey")
    k, o = F.col("o_custkey"), F.col("o_orderkey")
    prefix = F.when(k % 10 == 7, "9007").when(k % 10 == 8, "9008").when(k % 10 == 9, "9000").otherwise("9999")
    number = F.concat(prefix, _lpad(k, 6), _lpad(F.lit(999999) - k, 6))
    expiry = F.concat(_lpad(k % 12 + 1, 2), F.lit("/"), _lpad((k % 7 + 2021) % 100, 2))
    street = F.concat((k + 100).cast("string"), F.lit(" Elm St"), F.when(k % 11 == 0, "").otherwise(" NE"))
    phone = F.concat((k % 800 + 200).cast("string"), F.lit("-555-"), _lpad(k % 10000, 4))
    return orders.select(
        o.alias("msg_offset"),
        k.alias("card_id"),
        F.when(o % 7 == 0, "").otherwise(F.concat(F.lit("User "), k.cast("string"))).alias("name_on_card"),
        F.when(o % 61 == 0, "n/a").otherwise(number).alias("card"),
        _lpad(k * 37 % 1000, 3).alias("cvv"),
        F.when(o % 67 == 0, "").otherwise(expiry).alias("expiration"),
        F.when(o % 5 == 0, "0").otherwise(phone).alias("phone"),
        F.when(o % 3 == 0, "").otherwise(F.concat(F.lit("user"), k.cast("string"), F.lit("@example.com"))).alias("email"),
        street.alias("billing_address"),
        F.when(o % 53 == 0, "").otherwise("OR").alias("billing_state"),
        F.when(o % 59 == 0, "").otherwise("US").alias("billing_country"),
        _lpad(k * 7919 % 100000, 5).alias("billing_zip"),
        F.when(o % 4 == 0, "CA").when(o % 4 == 1, "").otherwise("US").alias("shipping_country"),
        (F.lit(300) + k * 13 % 600).cast("int").alias("credit"),
        # per-order history events of the recipe, counted per card below
        ((k % 3 == 0) & (o % 2 == 0)).cast("long").alias("_chargeback"),
        ((k % 9 < 2) & (o % 3 == 0)).cast("long").alias("_criminal"),
        ((k % 13 == 0) & (o % 5 == 0)).cast("long").alias("_fraud"),
    )


@pytest.mark.parametrize("scale,rules", sorted(TOTALS))
def test_outcome_totals(spark, data_root, scale, rules):
    txns = recipe_transactions(spark, os.path.join(data_root, scale))
    scored = S.score_transactions(txns, AS_OF, rules)
    got = {(r.fail_reason or "-", r.score): r["count"] for r in scored.groupBy("fail_reason", "score").count().collect()}
    assert got == TOTALS[(scale, rules)]


@pytest.mark.parametrize("scale,rules", sorted(EXTENDED))
def test_extended_totals(spark, data_root, scale, rules):
    txns = recipe_transactions(spark, os.path.join(data_root, scale))
    history = txns.groupBy("card_id").agg(
        F.sum("_chargeback").alias("chargeback_count"),
        F.sum("_criminal").alias("criminal_count"),
        F.sum("_fraud").alias("fraud_count"),
    )
    enriched = txns.drop("_chargeback", "_criminal", "_fraud").join(history, "card_id").withColumn(
        "card_known", F.col("card") != "n/a"
    )
    scored = S.score_extended(enriched, AS_OF, rules)
    valid, total = scored.agg(F.count_if("is_valid"), F.sum("score")).first()
    assert (valid, total) == EXTENDED[(scale, rules)]


# rows of the recipe's history tables, the six-table join and the profiles
JOIN_TOTALS = {
    "sf0.001": {"chargeback": 265, "criminal": 111, "fraud": 23, "joined": 99, "profiles": 150},
    "sf0.01": {"chargeback": 2497, "criminal": 1191, "fraud": 242, "joined": 554, "profiles": 1500},
}


@pytest.mark.parametrize("scale", sorted(JOIN_TOTALS))
def test_join_and_profile_totals(spark, data_root, scale):
    from cardscreen.operators import profiles as PR
    from cardscreen.sources import lookups as L

    data_dir = os.path.join(data_root, scale)
    customers = spark.read.parquet(os.path.join(data_dir, "customer.parquet")).select(F.col("c_custkey").alias("k"))
    orders = spark.read.parquet(os.path.join(data_dir, "orders.parquet"))
    k, o = F.col("o_custkey"), F.col("o_orderkey")

    def history(cond):
        rows = orders.where(cond).select(o.alias("id"), k.alias("card_id"), F.lit("event").alias("detail"))
        return L.load_history(rows)

    # made-up lookup tables: one card, holder and address per customer
    lookups = L.Lookups(
        cards=customers.select(F.col("k").alias("card_id"), F.lit("x").alias("card"), F.lit("01/30").alias("expiration"),
                               F.lit("123").alias("cvv"), F.lit("12345").alias("zip")),
        cardholders=customers.select(F.col("k").alias("id"), F.col("k").alias("card_id"), F.lit("U").alias("first_name"),
                                     F.col("k").cast("string").alias("last_name"), F.lit("").alias("phone"),
                                     F.lit("").alias("email"), F.lit(700).alias("credit")),
        addresses=customers.select(F.col("k").alias("id"), F.col("k").alias("card_id"),
                                   *[F.lit("").alias(c) for c in ("ship_address", "ship_city", "ship_state", "ship_zip")],
                                   F.lit("US").alias("ship_country"), F.lit("1 Elm St").alias("bill_address"),
                                   F.lit("Salem").alias("bill_city"), F.lit("OR").alias("bill_state"),
                                   F.lit("12345").alias("bill_zip"), F.lit("US").alias("bill_country")),
        fraud_history=history((k % 13 == 0) & (o % 5 == 0)),
        criminal_history=history((k % 9 < 2) & (o % 3 == 0)),
        chargeback_history=history((k % 3 == 0) & (o % 2 == 0)),
    )
    want = JOIN_TOTALS[scale]
    assert lookups.chargeback_history.count() == want["chargeback"]
    assert lookups.criminal_history.count() == want["criminal"]
    assert lookups.fraud_history.count() == want["fraud"]
    assert PR.count_card_records(lookups).first().n == want["joined"]
    assert PR.join_card_records(lookups).count() == want["joined"]
    assert PR.card_profiles(lookups).count() == want["profiles"]


def test_sample_history_counts(spark):
    from cardscreen.operators import profiles as PR
    from cardscreen.sources import lookups as L

    # made-up events with these rows per card id; cards 0 to 29 are on file
    counts = {
        "fraud": {3: 2, 9: 2, 10: 1},
        "criminal": {3: 2, 4: 1, 9: 2, 10: 1},
        "chargeback": {0: 2, 1: 1, 2: 1, 6: 4, 10: 2, 11: 2, 16: 1, 29: 5},
    }

    def history(name):
        rows = [(i, card, "event") for card, n in counts[name].items() for i in range(n)]
        return L.load_history(spark.createDataFrame(rows, "id BIGINT, card_id BIGINT, detail STRING"))

    ids = spark.range(30).select(F.col("id").alias("card_id"))
    lookups = L.Lookups(
        cards=L.load_cards(ids.select("card_id", F.lit("1").alias("card"), F.lit("1/1/2030").alias("expiration"),
                                      F.lit("123").alias("cvv"), F.lit("12345").alias("zip"))),
        cardholders=ids.select(F.col("card_id").alias("id"), "card_id", *[F.lit("x").alias(c) for c in ("first_name", "last_name", "phone", "email")], F.lit(700).alias("credit")),
        addresses=ids.select(F.col("card_id").alias("id"), "card_id", *[F.lit("").alias(c) for c in (
            "ship_address", "ship_city", "ship_state", "ship_zip", "ship_country",
            "bill_address", "bill_city", "bill_state", "bill_zip", "bill_country")]),
        fraud_history=history("fraud"),
        criminal_history=history("criminal"),
        chargeback_history=history("chargeback"),
    )
    joined = PR.join_card_records(lookups).collect()
    assert len(joined) == 2 and {r.card_id for r in joined} == {10}
    assert PR.card_profiles(lookups).count() == 30
    assert {r.card_id for r in PR.repeat_chargebacks(lookups.chargeback_history, 3).collect()} == {6, 29}


def test_portfolio_jobs_take_a_rule_set(spark, small_dir):
    from cardscreen.plans import cards

    compat = cards.score_portfolio_summary(spark, small_dir, "2026-11-01")
    standard = cards.score_portfolio_summary(spark, small_dir, "2026-11-01", rules="standard")
    total = cards.card_profiles(spark, small_dir).count()
    assert compat.agg(F.sum("n")).first()[0] == total == standard.agg(F.sum("n")).first()[0]
    assert sorted(map(tuple, compat.collect()), key=str) != sorted(map(tuple, standard.collect()), key=str)


def test_reissued_card_attempts_use_only_replaced_expiries(spark):
    from cardscreen.operators import profiles as PR
    from cardscreen.sources import lookups as L
    from tests.helpers import txn, txn_frame

    # made-up card master: card 1 reissued (08/25 replaced by 08/28), card 2
    # exported twice with one expiry, card 3 with a NULL expiry on one row
    cards = L.load_cards(
        spark.createDataFrame(
            [
                (1, "4000-0000-0000-0001", "8/1/2025", "123", "12345"),
                (1, "4000 0000 0000 0001", "8/1/2028", "321", "12345"),
                (2, "4000000000000002", "01/27", "111", "12345"),
                (2, "4000000000000002", "01/27", "111", "12345"),
                (3, "4000000000000003", None, "222", "12345"),
                (3, "4000000000000003", "03/29", "222", "12345"),
            ],
            "card_id BIGINT, card STRING, expiration STRING, cvv STRING, zip STRING",
        )
    )
    txns = txn_frame(
        spark,
        [
            txn(card="4000000000000001", expiration="08/25"),  # replaced expiry: flagged
            txn(card="4000-0000-0000-0001", expiration="08/28"),  # current expiry
            txn(card="4000000000000002", expiration="01/27"),
            txn(card="4000000000000003", expiration="03/29"),
            txn(card="", expiration="08/25"),
        ],
    )
    got = PR.reissued_card_attempts(txns, cards, ["msg_offset"]).collect()
    assert [(r.msg_offset, r.card_id, r.expiration, r.latest_expiration) for r in got] == [(0, 1, "08/25", "08/28")]
