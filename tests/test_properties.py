"""Property tests: Spark's checks against a plain-Python statement of the
rules on random transactions, and invariants of the score."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardscreen.functions import checks as C
from cardscreen.operators import scoring as S
from cardscreen.schemas import TRANSACTION_FIELDS
from tests.helpers import BASE, txn_frame

AS_OF = dt.date(2024, 3, 15)
SCORES = {0, 75, 80, 85, 90, 95}


def digit_sum_ok(digits: str, double_even: bool) -> bool:
    total = 0
    for i, ch in enumerate(digits, start=1):
        d = int(ch)
        if (i % 2 == 0) == double_even:
            d *= 2
        total += d // 10 + d % 10
    return total % 10 == 0


def py_card_ok(card, rules):
    card = card or ""
    if rules == "compat":
        return bool(re.fullmatch(r"\+?0*[1-9][0-9]{15}", card)) and digit_sum_ok(card[-16:], True)
    stripped = re.sub(r"[ \t\n\r\f\x0b-]", "", card)
    return bool(re.fullmatch(r"[0-9]{16}", stripped)) and digit_sum_ok(stripped, False)


def py_expiry_ok(exp, rules):
    exp = exp or ""
    pattern = r"(0[1-9]|1[0-2]).[0-9]{2}" if rules == "compat" else r"(0[1-9]|1[0-2])/[0-9]{2}"
    if not re.fullmatch(pattern, exp, flags=re.S):
        return False
    year, month = 2000 + int(exp[3:5]), int(exp[0:2])
    first = dt.date(year, month, 1)
    if rules == "compat":
        return first >= AS_OF
    following = dt.date(year + (month == 12), month % 12 + 1, 1)
    return following - dt.timedelta(days=1) >= AS_OF


digit = st.sampled_from("0123456789")
cards = st.one_of(
    st.text(digit, min_size=15, max_size=17),
    st.builds(lambda a, b: a + "-" + b, st.text(digit, min_size=8, max_size=8), st.text(digit, min_size=8, max_size=8)),
    st.builds(lambda a: "+0" + a, st.text(digit, min_size=16, max_size=16)),
    st.text(st.sampled_from("0123456789 -x\t"), max_size=20),
    st.none(),
)
expiries = st.one_of(
    st.builds(lambda m, sep, y: f"{m:02d}{sep}{y:02d}", st.integers(0, 13), st.sampled_from("/-.x\n"), st.integers(0, 99)),
    st.text(st.sampled_from("0123456789/ "), max_size=6),
    st.none(),
)
short_text = st.one_of(st.text(st.sampled_from("0123456789 +-aZ"), max_size=12), st.none())
rows = st.lists(
    st.fixed_dictionaries(
        {"card": cards, "expiration": expiries, "cvv": short_text, "billing_zip": short_text, "phone": short_text,
         "billing_country": st.sampled_from(["US", "", None, "us"]),
         "shipping_country": st.sampled_from(["US", "", None, "CA", "us"])}
    ),
    min_size=1,
    max_size=120,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows)
def test_checks_match_plain_python(spark, batch):
    full = [{**BASE, **r} for r in batch]
    df = txn_frame(spark, full)
    got = df.select(
        "msg_offset",
        *[C.card_ok("card", r).alias(f"card_{r}") for r in ("compat", "standard")],
        *[C.expiry_ok("expiration", AS_OF, r).alias(f"exp_{r}") for r in ("compat", "standard")],
    ).orderBy("msg_offset").collect()
    for row, r in zip(full, got):
        assert r.card_compat == py_card_ok(row["card"], "compat"), row["card"]
        assert r.card_standard == py_card_ok(row["card"], "standard"), row["card"]
        assert r.exp_compat == py_expiry_ok(row["expiration"], "compat"), row["expiration"]
        assert r.exp_standard == py_expiry_ok(row["expiration"], "standard"), row["expiration"]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows)
def test_score_invariants(spark, batch):
    df = txn_frame(spark, [{**BASE, **r} for r in batch])
    for rules in ("compat", "standard"):
        one = S.score_transactions(df.coalesce(1), AS_OF, rules).select("msg_offset", "score", "is_valid", "fail_reason")
        many = S.score_transactions(df.repartition(5), AS_OF, rules).select("msg_offset", "score", "is_valid", "fail_reason")
        a, b = sorted(map(tuple, one.collect())), sorted(map(tuple, many.collect()))
        assert a == b and len(a) == len(batch)
        for _, score, valid, reason in a:
            assert score in SCORES and valid == (score >= 80)
            assert (reason is None) == (score != 0)
    assert set(TRANSACTION_FIELDS) <= set(df.columns)
