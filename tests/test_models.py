"""Identity links against a brute-force union-find; the classifier against
held-out cards; approximate reports against exact counts."""

import os
import random

import duckdb
from pyspark.sql import functions as F

from cardscreen.operators import classifier as M
from cardscreen.operators import identity as ID
from cardscreen.operators import reports as R
from cardscreen.plans import expected_sql, transactions
from cardscreen.schemas import CARDHOLDERS
from tests.helpers import txn, txn_frame


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, card, *_ in rows:
        parent.setdefault(card, card)
    owners = {}
    for _, card, _, _, phone, email, _ in rows:
        keys = []
        if email and email.strip(" "):
            keys.append("e" + email.strip(" ").lower())
        digits = "".join(ch for ch in (phone or "") if ch in "0123456789")
        if len(digits) >= 10:
            keys.append("p" + digits[-10:])
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(card)
                parent[max(a, b)] = min(a, b)
            else:
                owners[k] = card
    groups = {}
    for card in parent:
        groups.setdefault(find(card), []).append(card)
    return {card: (min(g), len(g)) for g in groups.values() for card in g}


def test_identity_links_match_union_find(spark):
    rng = random.Random(7)
    rows = []
    # made-up holders: a chain of shared phones, shared emails in mixed case,
    # short phones that link nothing, and empty or NULL contacts
    for i in range(60):
        card = 1000 + i
        phone = rng.choice(["503-555-0100", "+1 (503) 555-0100", "555-0101", None, f"971555{i:04d}"])
        email = rng.choice([f"u{i % 7}@x.org", f" U{i % 7}@X.org ", "", None, f"solo{i}@x.org"])
        rows.append((i, card, "A", "B", phone, email, "700"))
    holders = spark.createDataFrame(rows, CARDHOLDERS)
    got = {r.card_id: (r.component_id, r.component_size) for r in ID.connected_cards(holders).collect()}
    assert got == _brute_force(rows)


def test_classifier_beats_base_rate_on_held_out_cards(spark):
    rng = random.Random(3)
    # made-up card profiles whose fraud label follows their history
    rows = []
    for i in range(2000):
        chargebacks = rng.choice([0, 0, 0, 1, 2, 5])
        criminal = rng.choice([0, 0, 0, 1])
        risk = 0.05 + 0.3 * (chargebacks > 0) + 0.4 * criminal
        fraud = 1 if rng.random() < risk else 0
        rows.append((i, "5555555555554444", "06/30", "123", "12345", "Jo", "Doe", "5035550100", "a@b.c",
                     rng.choice([420, 600, 700, None]), "1 A St NE", "Salem", "OR", "12345", "US", "", "US",
                     fraud, criminal, chargebacks))
    schema = (
        "card_id BIGINT, card STRING, expiration STRING, cvv STRING, zip STRING, first_name STRING, "
        "last_name STRING, phone STRING, email STRING, credit INT, bill_address STRING, bill_city STRING, "
        "bill_state STRING, bill_zip STRING, bill_country STRING, ship_address STRING, ship_country STRING, "
        "fraud_count BIGINT, criminal_count BIGINT, chargeback_count BIGINT"
    )
    features = M.profile_features(spark.createDataFrame(rows, schema), "2026-01-01")
    train, test = features.randomSplit([0.7, 0.3], seed=11)
    model = M.fit(train)
    scored = M.fraud_propensity(model, test).join(test.select("card_id", "label"), "card_id")
    accuracy = scored.select(F.avg(((F.col("propensity") >= 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    base_rate = test.select(F.avg("label")).first()[0]
    assert accuracy > max(base_rate, 1 - base_rate) + 0.02
    learned = dict(M.weights(model))
    assert learned["has_criminal"] > 0 and learned["has_chargeback"] > 0


def test_distinct_card_estimates_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        got = {r.day: r.distinct_cards for r in transactions.approx_distinct_cards(spark, data_dir).collect()}
        con = duckdb.connect()
        con.sql(f"CREATE VIEW messages AS SELECT * FROM '{data_dir}/messages.parquet'")
        exact = dict(con.sql(expected_sql.APPROX_DISTINCT_CARDS).fetchall())
        assert set(got) == set(exact)
        assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_top_cards_law(spark):
    cards = ["1111"] * 30 + ["2222"] * 6 + ["3333"] * 1 + [""] * 10 + [f"9{i}" for i in range(53)]
    df = txn_frame(spark, [txn(card=c) for c in cards])
    copies = df.where("msg_offset = 36")  # of the one record with card 3333
    for records in (df, df.unionByName(copies).unionByName(copies)):
        got = {r.card: r.est_count for r in R.top_cards(records, share=0.05).collect()}
        assert got == {"1111": 30.0, "2222": 6.0}
    assert R.top_cards(df.limit(0)).count() == 0


def test_generated_transactions_are_seeded_and_broken_rows_fail(spark, small_dir):
    from cardscreen.operators import ingest as I
    from cardscreen.operators import scoring as S
    from cardscreen.plans import cards

    made = cards.generate_transactions(spark, small_dir, per_card=3, valid_share=0.6, seed=5)
    again = cards.generate_transactions(spark, small_dir, per_card=3, valid_share=0.6, seed=5)
    assert made.count() == 3 * cards.card_profiles(spark, small_dir).count()
    assert sorted(map(tuple, made.collect())) == sorted(map(tuple, again.collect()))
    assert made.select("txn_id").distinct().count() == made.count()
    # a row differing from its card's first row in a gate field was broken
    scored = S.score_transactions(made.withColumn("topic", F.lit("payments")), "2026-01-01")
    by_card = scored.groupBy("card_id").agg(F.countDistinct("score").alias("k"))
    assert by_card.where("k > 2").count() == 0
    assert I.drop_copies(made).count() == made.count()


def test_identity_links_settle_on_a_long_chain(spark):
    # made-up holders: card i shares a phone with card i+1, a 300-card chain
    rows = []
    for i in range(300):
        rows.append((2 * i, 5000 + i, "A", "B", f"503555{i:04d}", None, None))
        rows.append((2 * i + 1, 5000 + i, "A", "B", f"503555{i + 1:04d}", None, None))
    holders = spark.createDataFrame(rows, CARDHOLDERS)
    got = ID.connected_cards(holders).collect()
    assert {(r.component_id, r.component_size) for r in got} == {(5000, 300)}
