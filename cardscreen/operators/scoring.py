"""Scoring: the gate, the points, the extended score and their per-part views.

All scoring is one projection over a transaction table or stream: no shuffle,
no Python. A failed gate check gives score 0 and names ``fail_reason``;
otherwise the score starts at 80 and gains or loses points. ``is_valid`` is
``score >= 80``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.functions import checks as C
from cardscreen.functions.text import nz
from cardscreen.rules import RuleSet, resolve_as_of, rule_set


def score_transactions(
    txns: DataFrame,
    as_of: _dt.date | str | None = None,
    rules: RuleSet | str = "compat",
) -> DataFrame:
    """Add ``score``, ``is_valid`` and ``fail_reason`` to a transaction table.

    Works unchanged on a stream. All input columns are kept.
    """
    r = rule_set(rules)
    day = resolve_as_of(as_of)
    reason = C.fail_reason(C.gate_checks(day, r))
    return (
        txns.withColumn("fail_reason", reason)
        .withColumn("score", F.when(F.col("fail_reason").isNull(), C.base_points(r)).otherwise(F.lit(0)))
        .withColumn("is_valid", F.col("score") >= F.lit(r.valid_threshold))
    )


def gate_and_base(
    txns: DataFrame,
    as_of: _dt.date | str | Column | None = None,
    rules: RuleSet | str = "compat",
) -> DataFrame:
    """Add ``fail_reason`` and ``base_score`` (the score a transaction earns on
    its own fields if it passes the gate). Lets a job narrow the rows to key,
    card and these two columns before joining profiles. ``as_of`` may be a date
    column, to judge each payment on a day of its own."""
    r = rule_set(rules)
    return txns.withColumn("fail_reason", C.fail_reason(C.gate_checks(as_of, r))).withColumn(
        "base_score", C.base_points(r)
    )


def extended_from_base(prescored: DataFrame, rules: RuleSet | str = "compat") -> DataFrame:
    """Finish the extended score from ``fail_reason``, ``base_score``,
    ``card_known``, ``credit`` and the three history counts.

    A gate failure scores 0. Otherwise, for a known card only: add the credit
    points, subtract the chargeback and criminal penalties, and halve (integer
    division) when the card has past fraud.
    """
    r = rule_set(rules)
    base = F.col("base_score")
    extended = C.apply_history(
        base + C.credit_points("credit", r), "chargeback_count", "criminal_count", "fraud_count", r
    )
    passed = F.when(F.coalesce(F.col("card_known"), F.lit(False)), extended).otherwise(base)
    return prescored.withColumn(
        "score", F.when(F.col("fail_reason").isNull(), passed).otherwise(F.lit(0))
    ).withColumn("is_valid", F.col("score") >= F.lit(r.valid_threshold))


def score_extended(
    enriched: DataFrame,
    as_of: _dt.date | str | None = None,
    rules: RuleSet | str = "compat",
) -> DataFrame:
    """The full intended score of an enriched transaction (transaction columns
    plus ``card_known``, ``credit`` and the three history counts)."""
    return extended_from_base(gate_and_base(enriched, as_of, rules), rules).drop("base_score")


def basic_gate(txns: DataFrame, as_of: _dt.date | str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Pass/fail gate and first failed check under both rule sets."""
    day = resolve_as_of(as_of)
    compat = C.fail_reason(C.gate_checks(day, "compat"))
    standard = C.fail_reason(C.gate_checks(day, "standard"))
    return txns.select(
        *keep,
        compat.isNull().alias("gate_ok_compat"),
        compat.alias("fail_reason_compat"),
        standard.isNull().alias("gate_ok_standard"),
        standard.alias("fail_reason_standard"),
    )


def identity_points(txns: DataFrame, keep: Sequence[str] = (), rules: RuleSet | str = "compat") -> DataFrame:
    """Five points each for a name on the card, a ten-digit phone and an email."""
    r = rule_set(rules)
    return txns.select(
        *keep,
        C.name_points(r).alias("name_points"),
        C.phone_points(r).alias("phone_points"),
        C.email_points(r).alias("email_points"),
    )


def country_mismatch(txns: DataFrame, keep: Sequence[str] = (), rules: RuleSet | str = "compat") -> DataFrame:
    """-5 when a shipping country is given and differs from billing, exactly."""
    return txns.select(*keep, C.country_mismatch_points(rules).alias("points"))


def credit_points(cardholders: DataFrame) -> DataFrame:
    """Credit-band points of each cardholder under both rule sets.

    Expects loaded cardholders (``credit`` already an integer or NULL).
    """
    return cardholders.select(
        "id",
        "card_id",
        "credit",
        C.credit_points("credit", "compat").alias("points_compat"),
        C.credit_points("credit", "standard").alias("points_standard"),
    )


def score_card_portfolio(
    profiles: DataFrame, as_of: _dt.date | str | None = None, rules: RuleSet | str = "compat"
) -> DataFrame:
    """Score every card on file from its own stored record.

    The profile is turned into a transaction (holder name as first, space,
    last; billing fields from the billing address on file; shipping country
    from the address on file) and scored with the extended rules as a known
    card.
    """
    as_txn = profiles.select(
        "card_id",
        F.concat(nz("first_name"), F.lit(" "), nz("last_name")).alias("name_on_card"),
        nz("card").alias("card"),
        nz("cvv").alias("cvv"),
        nz("expiration").alias("expiration"),
        nz("phone").alias("phone"),
        nz("email").alias("email"),
        nz("bill_address").alias("billing_address"),
        nz("bill_city").alias("billing_city"),
        nz("bill_state").alias("billing_state"),
        nz("bill_zip").alias("billing_zip"),
        nz("bill_country").alias("billing_country"),
        nz("ship_country").alias("shipping_country"),
        F.lit(True).alias("card_known"),
        "credit",
        "fraud_count",
        "criminal_count",
        "chargeback_count",
    )
    return score_extended(as_txn, as_of, rules).select("card_id", "score", "is_valid", "fail_reason")
