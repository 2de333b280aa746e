"""Golden and edge vectors of the gate and the points, under both rule sets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardscreen.operators import scoring as S
from tests.helpers import AS_OF, txn, txn_frame

# (changes to the base transaction, compat score, standard score, as_of)
GOLDEN = [
    # present name, card failing both checksums
    (dict(card="1234123412341234"), 0, 0),
    # empty name, phone '0', empty email, ships abroad
    (dict(name_on_card="", phone="0", email="", shipping_country="UAE"), 75, 75),
    # passes only the even-position checksum
    (dict(card="1234123412341232"), 95, 0),
    # nine-digit card, non-numeric zip, seven-digit phone
    (dict(card="123456789", billing_zip="ABCDE", phone="1234567", shipping_country="CA"), 0, 0),
    # the textbook test number passes only the standard checksum
    (dict(card="4111111111111111", phone="5035550100"), 0, 95),
]

EDGES = [
    (dict(card=""), 0, 0),
    (dict(card="555555555555444"), 0, 0),
    (dict(card="05555555555554444"), 95, 0),
    (dict(card="5555-5555-5555-4444"), 0, 95),
    (dict(card=None), 0, 0),
    (dict(cvv="100"), 95, 95),
    (dict(cvv="999"), 95, 95),
    (dict(cvv="99"), 0, 0),
    (dict(cvv="1000"), 0, 0),
    (dict(cvv="033"), 0, 95),
    (dict(billing_zip="06108"), 0, 95),
    (dict(cvv="0123"), 95, 0),
    (dict(cvv="abc"), 0, 0),
    (dict(billing_address="1 A St"), 0, 95),
    (dict(billing_address="1 A St ne"), 0, 95),
    (dict(billing_address="1 A B St NE"), 0, 95),
    (dict(billing_address=" A St NE"), 95, 0),
    (dict(billing_address="1 A St NE "), 95, 0),
    (dict(billing_state=""), 0, 0),
    (dict(billing_country=""), 0, 0),
    (dict(billing_state=None), 0, 0),
    (dict(expiration="06-21"), 95, 0),
    (dict(expiration=""), 0, 0),
    (dict(expiration="6/21"), 0, 0),
    (dict(expiration="13/25"), 0, 0),
    (dict(expiration="06/21\n"), 0, 0),
    (dict(phone="999999999"), 90, 90),
    (dict(phone="503-555-0100"), 95, 95),
    (dict(phone=""), 90, 90),
    (dict(phone=None), 90, 90),
    (dict(shipping_country=""), 95, 95),
    (dict(shipping_country="us"), 90, 90),
    (dict(email=None), 90, 90),
]


def _scores(spark, rows, as_of, rules):
    df = S.score_transactions(txn_frame(spark, rows), as_of, rules).orderBy("msg_offset")
    return [(r.score, r.is_valid, r.fail_reason) for r in df.collect()]


@pytest.mark.parametrize("rules,column", [("compat", 1), ("standard", 2)])
def test_golden_and_edge_vectors(spark, rules, column):
    cases = GOLDEN + EDGES
    rows = [txn(**c[0]) for c in cases]
    got = _scores(spark, rows, AS_OF, rules)
    for case, (score, valid, reason) in zip(cases, got):
        assert score == case[column], (case, rules, score, reason)
        assert valid == (score >= 80)
        assert (reason is None) == (score > 0), (case, reason)


@pytest.mark.parametrize(
    "as_of,compat,standard",
    [(dt.date(2021, 6, 1), 95, 95), (dt.date(2021, 6, 2), 0, 95), (dt.date(2021, 7, 1), 0, 0)],
)
def test_expiry_boundaries(spark, as_of, compat, standard):
    assert _scores(spark, [txn()], as_of, "compat")[0][0] == compat
    assert _scores(spark, [txn()], as_of, "standard")[0][0] == standard


def test_first_failed_check_is_named_in_gate_order(spark):
    row = txn(cvv="1", billing_zip="1", expiration="")
    assert _scores(spark, [row], AS_OF, "compat")[0][2] == "cvv"
    row = txn(billing_state="", billing_country="")
    assert _scores(spark, [row], AS_OF, "compat")[0][2] == "state"


# credit, (chargebacks, criminal, fraud), compat, standard
EXTENDED = [
    (349, (0, 0, 0), 95, 95),
    (350, (0, 0, 0), 96, 96),
    (400, (0, 0, 0), 97, 97),
    (450, (0, 0, 0), 98, 98),
    (500, (0, 0, 0), 99, 99),
    (550, (0, 0, 0), 100, 100),
    (850, (0, 0, 0), 100, 100),
    (851, (0, 0, 0), 99, 95),
    (None, (0, 0, 0), 95, 95),
    (700, (1, 0, 0), 90, 90),
    (700, (2, 1, 0), 80, 80),
    (700, (0, 0, 1), 50, 50),
    (500, (1, 1, 3), 39, 39),
]


@pytest.mark.parametrize("rules,column", [("compat", 2), ("standard", 3)])
def test_extended_score(spark, rules, column):
    base = txn_frame(spark, [txn() for _ in EXTENDED])
    extra = spark.createDataFrame(
        [(i, True, c, h[0], h[1], h[2]) for i, (c, h, _, _) in enumerate(EXTENDED)],
        "msg_offset BIGINT, card_known BOOLEAN, credit INT, chargeback_count BIGINT, criminal_count BIGINT, fraud_count BIGINT",
    )
    scored = S.score_extended(base.join(extra, "msg_offset"), AS_OF, rules).orderBy("msg_offset").collect()
    assert [r.score for r in scored] == [case[column] for case in EXTENDED]


def test_unknown_card_gets_no_profile_points(spark):
    base = txn_frame(spark, [txn()]).withColumns(
        {
            "card_known": F.lit(False),
            "credit": F.lit(None).cast("int"),
            "chargeback_count": F.lit(0),
            "criminal_count": F.lit(0),
            "fraud_count": F.lit(0),
        }
    )
    assert S.score_extended(base, AS_OF).first().score == 95
