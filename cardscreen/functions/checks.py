"""Column expressions for the gate checks, the points and the score.

Each builder takes column names or Columns and a rule set and returns a
non-NULL boolean or integer Column. They are pure projections: applied to a
table or a stream they add no shuffle and no Python evaluation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardscreen.functions.text import col_of, full_match, nz, remove_dashes, strip_card_separators
from cardscreen.rules import CREDIT_BANDS, GATE_CHECKS, RuleSet, resolve_as_of, rule_set


def luhn(c: Column) -> Column:
    """Spark's built-in mod-10 check (doubles every second digit from the right)."""
    return F.call_function("luhn_check", c)


def card_ok(card: Column | str, rules: RuleSet | str = "compat") -> Column:
    """Card is present, well formed and passes the rule set's checksum.

    Compat tests the raw value and doubles d2, d4, ..., d16 of its last 16
    digits. Appending a '0' shifts the parity of the standard check, so
    ``luhn_check(last16 || '0')`` computes exactly that variant.
    Standard strips white space and '-' and runs the real Luhn check.
    """
    r = rule_set(rules)
    if r.strip_card:
        value = nz(strip_card_separators(card))
        return F.when(full_match(value, r.card_pattern), luhn(value)).otherwise(F.lit(False))
    value = nz(card)
    checked = F.concat(F.substring(value, -16, 16), F.lit("0")) if r.even_position_checksum else value
    return F.when(full_match(value, r.card_pattern), luhn(checked)).otherwise(F.lit(False))


def cvv_ok(cvv: Column | str, rules: RuleSet | str = "compat") -> Column:
    return full_match(cvv, rule_set(rules).cvv_pattern)


def address_ok(address: Column | str, rules: RuleSet | str = "compat") -> Column:
    return full_match(address, rule_set(rules).address_pattern)


def present(c: Column | str) -> Column:
    """Not NULL and not ''; a value of only spaces counts as present."""
    return nz(c) != ""


def zip_ok(zip_code: Column | str, rules: RuleSet | str = "compat") -> Column:
    return full_match(zip_code, rule_set(rules).zip_pattern)


def expiry_ok(
    expiration: Column | str,
    as_of: _dt.date | str | Column | None = None,
    rules: RuleSet | str = "compat",
) -> Column:
    """Expiry is well formed and not past ``as_of``, one date for all rows or
    a date column.

    Months are compared as ``year * 12 + month`` integers, so no date is
    parsed and nothing can throw. Compat treats the card as valid only up to
    day 1 of its month (first of month >= as_of); standard through the last
    day of the month.
    """
    r = rule_set(rules)
    day = as_of if isinstance(as_of, Column) else F.lit(resolve_as_of(as_of))
    value = nz(expiration)
    month = F.substring(value, 1, 2).try_cast("int")
    year = F.substring(value, 4, 2).try_cast("int")
    card_month = (F.lit(2000) + year) * 12 + month
    as_of_month = F.year(day) * 12 + F.month(day)
    in_date = card_month >= as_of_month
    if not r.expiry_through_month_end:
        in_date = in_date & ((card_month > as_of_month) | (F.day(day) == 1))
    return F.when(full_match(value, r.expiry_pattern, dotall=True), in_date).otherwise(F.lit(False))


def phone_ok(phone: Column | str, rules: RuleSet | str = "compat") -> Column:
    """Phone, after removing dashes, is a ten-digit number."""
    return full_match(remove_dashes(nz(phone)), rule_set(rules).phone_pattern)


def gate_checks(
    as_of: _dt.date | str | Column | None = None, rules: RuleSet | str = "compat", prefix: str = ""
) -> dict[str, Column]:
    """The seven gate checks over the transaction columns, in gate order."""
    r = rule_set(rules)
    p = prefix
    return {
        "card": card_ok(f"{p}card", r),
        "cvv": cvv_ok(f"{p}cvv", r),
        "address": address_ok(f"{p}billing_address", r),
        "state": present(f"{p}billing_state"),
        "country": present(f"{p}billing_country"),
        "zip": zip_ok(f"{p}billing_zip", r),
        "expiry": expiry_ok(f"{p}expiration", as_of, r),
    }


def fail_reason(checks: dict[str, Column]) -> Column:
    """Name of the first failed check in gate order; NULL when all pass."""
    expr = None
    for name in GATE_CHECKS:
        cond = ~checks[name]
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def name_points(rules: RuleSet | str = "compat", name: Column | str = "name_on_card") -> Column:
    return F.when(present(name), F.lit(rule_set(rules).name_points)).otherwise(F.lit(0))


def phone_points(rules: RuleSet | str = "compat", phone: Column | str = "phone") -> Column:
    r = rule_set(rules)
    return F.when(phone_ok(phone, r), F.lit(r.phone_points)).otherwise(F.lit(0))


def email_points(rules: RuleSet | str = "compat", email: Column | str = "email") -> Column:
    return F.when(present(email), F.lit(rule_set(rules).email_points)).otherwise(F.lit(0))


def country_mismatch_points(
    rules: RuleSet | str = "compat",
    shipping_country: Column | str = "shipping_country",
    billing_country: Column | str = "billing_country",
) -> Column:
    """Penalty when a shipping country is given and differs, case-sensitively."""
    ship, bill = nz(shipping_country), nz(billing_country)
    return F.when((ship != "") & (ship != bill), F.lit(rule_set(rules).country_mismatch_points)).otherwise(
        F.lit(0)
    )


def base_points(rules: RuleSet | str = "compat") -> Column:
    """Score of a transaction that passes the gate, before any profile data."""
    r = rule_set(rules)
    return (
        F.lit(r.base_score)
        + name_points(r)
        + phone_points(r)
        + email_points(r)
        + country_mismatch_points(r)
    )


def credit_points(credit: Column | str, rules: RuleSet | str = "compat") -> Column:
    """0 to 5 points by credit-score band; NULL earns 0."""
    r = rule_set(rules)
    c = col_of(credit)
    expr = F.when(c.between(550, 850), F.lit(5))
    if r.credit_above_850_points != 4:
        expr = expr.when(c > 850, F.lit(r.credit_above_850_points))
    for low, points in CREDIT_BANDS:
        expr = expr.when(c >= low, F.lit(points))
    return expr.otherwise(F.lit(0))


def apply_history(
    score: Column,
    chargeback_count: Column | str,
    criminal_count: Column | str,
    fraud_count: Column | str,
    rules: RuleSet | str = "compat",
) -> Column:
    """Subtract the chargeback and criminal penalties, then halve (integer
    division rounding down) when the card has past fraud."""
    r = rule_set(rules)
    s = (
        score
        + F.when(F.coalesce(col_of(chargeback_count), F.lit(0)) > 0, F.lit(r.chargeback_penalty)).otherwise(0)
        + F.when(F.coalesce(col_of(criminal_count), F.lit(0)) > 0, F.lit(r.criminal_penalty)).otherwise(0)
    )
    return F.when(F.coalesce(col_of(fraud_count), F.lit(0)) > 0, F.floor(s / 2).cast("int")).otherwise(s)
